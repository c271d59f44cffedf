"""Planar union of polygon parts, used to dissolve and repair shapes.

Each part covers the points enclosed by an odd number of its rings (so a bow-tie ring
covers its two triangles and a ring inside another is a hole); the result covers the
union of all parts, with overlaps counted once.

Method: positions are snapped to an integer grid (``GRID`` steps per degree, about a
millimetre), every edge is split where it meets another, and each distinct piece is
kept when the union covers exactly one of its sides. Side coverage is an exact
integer ray-parity test, so touching and shared edges need no tolerance. The kept
pieces, directed with the interior on their left, are stitched into rings; rings
turning counter-clockwise are outer boundaries and the others are holes.

Spark groups the shapes and calls this once per group on numpy arrays; groups are
kept small by dissolving in stages (see ``zoneweave.operators.dissolve``).
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

GRID = 1e8
_BLOCK = 2_000_000


def _edges(parts, origin, scale):
    segs, owner = [], []
    for p, rings in enumerate(parts):
        for ring in rings:
            q = np.rint((np.asarray(ring, dtype=np.float64) - origin) * scale).astype(np.int64)
            if len(q) < 2:
                continue
            e = np.hstack([q[:-1], q[1:]])
            e = e[(e[:, 0] != e[:, 2]) | (e[:, 1] != e[:, 3])]
            segs.append(e)
            owner.append(np.full(len(e), p, dtype=np.int64))
    if not segs:
        return np.zeros((0, 4), np.int64), np.zeros(0, np.int64)
    return np.vstack(segs), np.concatenate(owner)


def _candidate_pairs(e):
    """Index pairs of edges whose bounding boxes overlap, by a sweep on min x."""
    n = len(e)
    minx = np.minimum(e[:, 0], e[:, 2])
    maxx = np.maximum(e[:, 0], e[:, 2])
    miny = np.minimum(e[:, 1], e[:, 3])
    maxy = np.maximum(e[:, 1], e[:, 3])
    order = np.argsort(minx, kind="stable")
    sminx = minx[order]
    hi = np.searchsorted(sminx, maxx[order], side="right")
    lo = np.arange(n) + 1
    cnt = np.maximum(hi - lo, 0)
    out_i, out_j = [], []
    start = 0
    while start < n:
        stop = start
        total = 0
        while stop < n and (total + cnt[stop] <= _BLOCK or stop == start):
            total += cnt[stop]
            stop += 1
        c = cnt[start:stop]
        if c.sum():
            rows = np.repeat(np.arange(start, stop), c)
            first = np.cumsum(c) - c
            within = np.arange(c.sum()) - np.repeat(first, c)
            cols = lo[rows] + within
            i, j = order[rows], order[cols]
            ok = (miny[i] <= maxy[j]) & (miny[j] <= maxy[i])
            out_i.append(i[ok])
            out_j.append(j[ok])
        start = stop
    if not out_i:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(out_i), np.concatenate(out_j)


def _cross(ax, ay, bx, by):
    return ax * by - ay * bx


def _split(e):
    """Split edges wherever they cross or touch another edge."""
    i, j = _candidate_pairs(e)
    pts_edge, pts_x, pts_y = [], [], []
    if len(i):
        px, py = e[i, 0], e[i, 1]
        rx, ry = e[i, 2] - px, e[i, 3] - py
        qx, qy = e[j, 0], e[j, 1]
        sx, sy = e[j, 2] - qx, e[j, 3] - qy
        o1 = np.sign(_cross(rx, ry, qx - px, qy - py))
        o2 = np.sign(_cross(rx, ry, qx + sx - px, qy + sy - py))
        o3v = _cross(sx, sy, px - qx, py - qy)
        o4v = _cross(sx, sy, px + rx - qx, py + ry - qy)
        o3, o4 = np.sign(o3v), np.sign(o4v)
        proper = (o1 * o2 < 0) & (o3 * o4 < 0)
        if proper.any():
            t = o3v[proper] / (o3v[proper] - o4v[proper]).astype(np.float64)
            x = np.rint(px[proper] + t * rx[proper]).astype(np.int64)
            y = np.rint(py[proper] + t * ry[proper]).astype(np.int64)
            for idx in (i[proper], j[proper]):
                pts_edge.append(idx)
                pts_x.append(x)
                pts_y.append(y)

        def on_interior(ex, ey, dx, dy, tx, ty, collinear):
            d = (tx - ex) * dx + (ty - ey) * dy
            return collinear & (d > 0) & (d < dx * dx + dy * dy)

        # An endpoint of one edge lying inside the other splits the other there.
        for ok, idx, tx, ty in (
            (on_interior(px, py, rx, ry, qx, qy, o1 == 0), i, qx, qy),
            (on_interior(px, py, rx, ry, qx + sx, qy + sy, o2 == 0), i, qx + sx, qy + sy),
            (on_interior(qx, qy, sx, sy, px, py, o3 == 0), j, px, py),
            (on_interior(qx, qy, sx, sy, px + rx, py + ry, o4 == 0), j, px + rx, py + ry),
        ):
            if ok.any():
                pts_edge.append(idx[ok])
                pts_x.append(tx[ok])
                pts_y.append(ty[ok])
    n = len(e)
    all_edge = np.concatenate([np.arange(n), np.arange(n)] + pts_edge)
    all_x = np.concatenate([e[:, 0], e[:, 2]] + pts_x)
    all_y = np.concatenate([e[:, 1], e[:, 3]] + pts_y)
    dx = (e[:, 2] - e[:, 0])[all_edge]
    dy = (e[:, 3] - e[:, 1])[all_edge]
    param = (all_x - e[all_edge, 0]) * dx + (all_y - e[all_edge, 1]) * dy
    order = np.lexsort((param, all_edge))
    ed, xs, ys = all_edge[order], all_x[order], all_y[order]
    same = ed[1:] == ed[:-1]
    seg = np.stack([xs[:-1], ys[:-1], xs[1:], ys[1:]], axis=1)[same]
    src = ed[:-1][same]
    keep = (seg[:, 0] != seg[:, 2]) | (seg[:, 1] != seg[:, 3])
    return seg[keep], src[keep]


def _canonical(seg):
    swap = (seg[:, 0] > seg[:, 2]) | ((seg[:, 0] == seg[:, 2]) & (seg[:, 1] > seg[:, 3]))
    c = seg.copy()
    c[swap] = seg[swap][:, [2, 3, 0, 1]]
    return c


def _odd_rows(rows, parts, nparts):
    """Rows that have at least one part with an odd count among (row, part) pairs."""
    if len(rows) == 0:
        return np.zeros(0, np.int64)
    keys, counts = np.unique(rows * nparts + parts, return_counts=True)
    return np.unique(keys[counts % 2 == 1] // nparts)


def _upward_hits(qx2, qy2, qid, edges, edge_uid):
    """Crossings of upward rays from doubled query points with edges.

    Returns (query index, edge index) pairs; an edge is skipped for the query whose
    own piece it is. Queries are swept in x order, each block tested only against
    edges whose x-span overlaps it, so spread-out groups cost far less than all pairs.
    """
    ex0, ey0, ex1, ey1 = edges[:, 0], edges[:, 1], edges[:, 2], edges[:, 3]
    dx, dy = ex1 - ex0, ey1 - ey0
    lo_e = 2 * np.minimum(ex0, ex1)
    hi_e = 2 * np.maximum(ex0, ex1)
    eorder = np.argsort(lo_e, kind="stable")
    lo_sorted = lo_e[eorder]
    qorder = np.argsort(qx2, kind="stable")
    rows_out, cols_out = [], []
    start = 0
    m = len(qorder)
    while start < m:
        stop = min(m, start + 512)
        q = qorder[start:stop]
        qlo, qhi = qx2[q[0]], qx2[q[-1]]
        cand = eorder[: np.searchsorted(lo_sorted, qhi, side="right")]
        cand = cand[hi_e[cand] > qlo]
        if len(cand) and len(q) * len(cand) > _BLOCK:
            stop = start + max(1, _BLOCK // len(cand))
            q = qorder[start:stop]
        if len(cand):
            mx, my = qx2[q][:, None], qy2[q][:, None]
            cx0, cy0, cdx, cdy = ex0[cand], ey0[cand], dx[cand], dy[cand]
            spans = ((2 * cx0 <= mx) & (mx < 2 * (cx0 + cdx))) | ((2 * (cx0 + cdx) <= mx) & (mx < 2 * cx0))
            up = (2 * cy0 - my) * cdx + (mx - 2 * cx0) * cdy
            hit = spans & np.where(cdx > 0, up > 0, up < 0)
            hit &= edge_uid[cand][None, :] != qid[q][:, None]
            r, c = np.nonzero(hit)
            rows_out.append(q[r])
            cols_out.append(cand[c])
        start = stop
    if not rows_out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(rows_out), np.concatenate(cols_out)


def _boundary(seg, owner, nparts):
    """Distinct pieces lying on the union boundary, directed with the interior on the left."""
    canon = _canonical(seg)
    uniq, inv = np.unique(canon, axis=0, return_inverse=True)
    inv = inv.reshape(-1)
    m = len(uniq)
    mx = uniq[:, 0] + uniq[:, 2]
    my = uniq[:, 1] + uniq[:, 3]
    vertical = uniq[:, 0] == uniq[:, 2]
    ids = np.arange(m)
    # Non-vertical pieces: ray upwards. Vertical pieces: ray eastwards, which is the
    # upward test with the axes swapped.
    nv, v = ids[~vertical], ids[vertical]
    r1, c1 = _upward_hits(mx[nv], my[nv], nv, canon, inv)
    r2, c2 = _upward_hits(my[v], mx[v], v, canon[:, [1, 0, 3, 2]], inv)
    hr = np.concatenate([nv[r1], v[r2]])
    hp = owner[np.concatenate([c1, c2])]
    # Upper (or east) side: covered when some part is crossed an odd number of times.
    side_a = np.zeros(m, bool)
    side_a[_odd_rows(hr, hp, nparts)] = True
    # Lower (or west) side: the piece itself also counts, once per copy in each part.
    side_b = np.zeros(m, bool)
    side_b[_odd_rows(np.concatenate([hr, inv]), np.concatenate([hp, owner]), nparts)] = True
    keep = side_a != side_b
    u, a, vert = uniq[keep], side_a[keep], vertical[keep]
    # Canonical pieces run west to east (or south to north when vertical).
    forward = np.where(vert, ~a, a)
    return np.where(forward[:, None], u, u[:, [2, 3, 0, 1]])


def _stitch(directed):
    starts = [tuple(p) for p in directed[:, :2].tolist()]
    ends = [tuple(p) for p in directed[:, 2:].tolist()]
    outgoing = defaultdict(list)
    for k, s in enumerate(starts):
        outgoing[s].append(k)
    used = [False] * len(starts)
    rings = []
    for first in range(len(starts)):
        if used[first]:
            continue
        ring = [starts[first]]
        k = first
        while True:
            used[k] = True
            end = ends[k]
            ring.append(end)
            if end == starts[first]:
                break
            options = [c for c in outgoing[end] if not used[c]]
            if not options:
                break
            if len(options) == 1:
                k = options[0]
                continue
            ix, iy = end[0] - starts[k][0], end[1] - starts[k][1]
            best, best_turn = options[0], -math.inf
            for c in options:
                ox, oy = ends[c][0] - end[0], ends[c][1] - end[1]
                turn = math.atan2(ix * oy - iy * ox, ix * ox + iy * oy)
                if turn > best_turn:
                    best, best_turn = c, turn
            k = best
        if len(ring) >= 4 and ring[0] == ring[-1]:
            rings.append(_drop_collinear(np.asarray(ring, dtype=np.int64)))
    return [r for r in rings if len(r) >= 4]


def _drop_collinear(ring):
    pts = ring[:-1]
    prev = np.roll(pts, 1, axis=0)
    nxt = np.roll(pts, -1, axis=0)
    turn = _cross(pts[:, 0] - prev[:, 0], pts[:, 1] - prev[:, 1], nxt[:, 0] - pts[:, 0], nxt[:, 1] - pts[:, 1])
    pts = pts[turn != 0]
    if len(pts) < 3:
        return np.zeros((0, 2), np.int64)
    return np.vstack([pts, pts[:1]])


def _signed_area2(ring):
    x, y = ring[:, 0].astype(np.float64), ring[:, 1].astype(np.float64)
    return float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]))


def _contains(ring, px2, py2):
    """Whether the doubled point (px2/2, py2/2) lies inside the integer ring (ray parity)."""
    x0, y0, x1, y1 = ring[:-1, 0], ring[:-1, 1], ring[1:, 0], ring[1:, 1]
    spans = ((2 * y0 <= py2) & (py2 < 2 * y1)) | ((2 * y1 <= py2) & (py2 < 2 * y0))
    dy, dx = y1 - y0, x1 - x0
    right = (2 * x0 - px2) * dy + (py2 - 2 * y0) * dx
    hits = spans & np.where(dy > 0, right > 0, right < 0)
    return bool(np.count_nonzero(hits) % 2)


def union_parts(parts, scale=GRID):
    """Union of polygon parts given as lists of closed ``(n, 2)`` lon/lat rings.

    Returns a list of polygons, each ``[outer, hole, ...]`` of closed ``(n, 2)``
    float arrays; an empty list when nothing is covered.
    """
    coords = [np.asarray(r, dtype=np.float64) for rings in parts for r in rings if len(r)]
    if not coords:
        return []
    origin = np.floor(np.min(np.vstack(coords), axis=0))
    e, owner = _edges(parts, origin, scale)
    if len(e) == 0:
        return []
    seg, src = _split(e)
    directed = _boundary(seg, owner[src], len(parts))
    rings = _stitch(directed)
    outers, holes = [], []
    for r in rings:
        a = _signed_area2(r)
        if a > 0:
            outers.append((a, r))
        elif a < 0:
            holes.append(r)
    polygons = [[r] for _, r in outers]
    for h in holes:
        px2, py2 = h[0, 0] + h[1, 0], h[0, 1] + h[1, 1]
        best, best_area = None, math.inf
        for k, (a, r) in enumerate(outers):
            if a < best_area and _contains(r, px2, py2):
                best, best_area = k, a
        if best is not None:
            polygons[best].append(h)
    return [[r.astype(np.float64) / scale + origin for r in poly] for poly in polygons]
