"""Dissolve and repair polygon shapes on Spark.

Spark does the grouping and the shuffles; each group's overlay runs once in a Python
worker over Arrow buffers (``zoneweave.functions.overlay``). Union is associative, so
a group is dissolved in two stages: first per key and spatial cell, so that a key
holding a large share of all shapes is spread over many tasks, then per key over the
much smaller partial results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from zoneweave.functions import overlay
from zoneweave.functions.geometry import bounding_box
from zoneweave.functions.overlay import union_parts
from zoneweave.session import ship_with_udfs

# Python workers receive this code with the UDF itself, so executors need no install.
ship_with_udfs(overlay.__name__, __name__)

#: Parts further apart than this, in degrees, cannot meet on the overlay's grid.
GAP = 4e-8
_OUT = pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))


def _parents(arr: pa.Array) -> np.ndarray:
    return pc.list_parent_indices(arr).to_numpy(zero_copy_only=False)


def separate(boxes: np.ndarray) -> list[np.ndarray]:
    """Split boxes (low x, low y, high x, high y) into groups that a vertical or horizontal gap parts."""
    done, open_ = [], [(np.arange(len(boxes)), 0, 0)]
    while open_:
        group, axis, tried = open_.pop()
        if len(group) == 1 or tried == 2:
            done.append(group)
            continue
        group = group[np.argsort(boxes[group, axis], kind="stable")]
        reach = np.maximum.accumulate(boxes[group, axis + 2])
        cuts = np.flatnonzero(boxes[group[1:], axis] > reach[:-1] + GAP) + 1
        open_ += [(part, 1 - axis, 0 if len(cuts) else tried + 1) for part in np.split(group, cuts)]
    return done


def _merge_valid(parts: list[list[np.ndarray]]) -> list[list[np.ndarray]]:
    """The union of valid polygons; only those that may touch go through the overlay."""
    boxes = np.array([[*ring[0].min(axis=0), *ring[0].max(axis=0)] for ring in parts])
    out = []
    for group in separate(boxes) if parts else []:
        out += [parts[group[0]]] if len(group) == 1 else union_parts([parts[i] for i in group])
    return out


def _union_batch(groups: pa.Array, union=union_parts) -> pa.Array:
    """For each row (a list of shapes), the union of all their polygons."""
    if isinstance(groups, pa.ChunkedArray):
        groups = groups.combine_chunks()
    shapes = groups.flatten()
    polys = shapes.flatten()
    rings = polys.flatten()
    positions = rings.flatten()
    coords = positions.flatten().to_numpy(zero_copy_only=False)
    row_of_shape = _parents(groups)
    shape_of_poly = _parents(shapes)
    poly_of_ring = _parents(polys)
    ring_of_pos = _parents(rings)
    pos_len = pc.list_value_length(positions).to_numpy(zero_copy_only=False)
    pos_start = np.concatenate([[0], np.cumsum(pos_len)])
    ring_pos_count = np.bincount(ring_of_pos, minlength=len(rings))
    ring_start = np.concatenate([[0], np.cumsum(ring_pos_count)])
    ring_ids_of_poly = np.split(np.arange(len(rings)), np.cumsum(np.bincount(poly_of_ring, minlength=len(polys)))[:-1])
    polys_of_shape = np.split(np.arange(len(polys)), np.cumsum(np.bincount(shape_of_poly, minlength=len(shapes)))[:-1])
    shapes_of_row = np.split(np.arange(len(shapes)), np.cumsum(np.bincount(row_of_shape, minlength=len(groups)))[:-1])
    valid = groups.is_valid().to_numpy(zero_copy_only=False)

    def ring_coords(r):
        a, b = ring_start[r], ring_start[r + 1]
        lo, hi = pos_start[a], pos_start[b]
        return coords[lo:hi].reshape(-1, 2)

    out = []
    for row in range(len(groups)):
        shape_ids = shapes_of_row[row] if len(shapes_of_row) > row else []
        if not valid[row] or len(shape_ids) == 0:
            out.append(None)
            continue
        parts = [
            [ring_coords(r) for r in ring_ids_of_poly[p]]
            for s in shape_ids
            for p in polys_of_shape[s]
        ]
        result = union(parts)
        out.append([[ring.tolist() for ring in poly] for poly in result])
    return pa.array(out, type=_OUT)


@arrow_udf(ArrayType(ArrayType(ArrayType(ArrayType(DoubleType())))))
def union_shapes(groups: pa.Array) -> pa.Array:
    """Arrow UDF: union of a list of shapes; NULL for a NULL or empty list."""
    return _union_batch(groups)


@arrow_udf(ArrayType(ArrayType(ArrayType(ArrayType(DoubleType())))))
def merge_shapes(groups: pa.Array) -> pa.Array:
    """Arrow UDF: union of a list of valid shapes, without touching parts that stand alone."""
    return _union_batch(groups, _merge_valid)


def repair_shape(shape: Column) -> Column:
    """Make one shape valid: each part covers the points enclosed by an odd number of
    its rings, and overlapping parts count once (a bow-tie gives its two triangles)."""
    return union_shapes(F.when(shape.isNotNull(), F.array(shape)))


def _cell(shape: Column, degrees: float) -> Column:
    box = bounding_box(shape)
    return F.concat_ws(
        ":",
        F.floor(box.min_x / degrees).cast("string"),
        F.floor(box.min_y / degrees).cast("string"),
    )


def dissolve(df: DataFrame, keys: list[str], shape_col: str, out_col: str = "shape",
             cell_levels: tuple[float, ...] = (0.01, 0.1), parallelism: int | None = None,
             lists: dict[str, str] | None = None, sums: dict[str, str] | None = None,
             counts: list[str] | None = None) -> DataFrame:
    """Union of the shapes of each key group, with other per-group aggregates carried along.

    One row per key group; ``out_col`` is the union of its non-NULL shapes, NULL when
    it has none. ``lists`` collects columns (NULLs skipped, unordered), ``sums`` adds
    them (NULL when all are NULL) and ``counts`` counts rows, all in the same passes,
    so the input is read once. NULL keys form a group of their own.

    Union is associative, so it runs as a hierarchy: first per key and cell of
    ``cell_levels[0]`` degrees (by each shape's south-west corner), then per key and
    coarser cell for each further level, and last per key. A key holding a large
    share of all shapes is thereby spread over many tasks, and no single overlay
    merges more than the partial results of one coarser cell. Grouped shapes are few
    bytes but much CPU, so adaptive execution would pack them into a handful of tasks;
    an explicit repartition (which adaptive coalescing leaves alone) spreads each
    overlay stage over ``parallelism`` tasks, by default the default parallelism.
    """
    lists, sums, counts = lists or {}, sums or {}, counts or []
    n = parallelism or df.sparkSession.sparkContext.defaultParallelism
    shape = F.col(shape_col)
    level = (
        df.withColumn("_cell", _cell(shape, cell_levels[0]))
        .groupBy(*keys, "_cell")
        .agg(
            # Copies of a shape add nothing to a union; the set drops them map-side.
            F.collect_set(shape).alias("_shapes"),
            *[F.collect_list(c).alias(name) for name, c in lists.items()],
            *[F.sum(c).alias(name) for name, c in sums.items()],
            *[F.count(F.lit(1)).alias(name) for name in counts],
        )
        .repartition(n)
        .withColumn("_part", union_shapes(F.when(F.size("_shapes") > 0, F.col("_shapes"))))
        .drop("_shapes", "_cell")
    )
    merges = [
        *[F.flatten(F.collect_list(name)).alias(name) for name in lists],
        *[F.sum(name).alias(name) for name in sums],
        *[F.sum(name).alias(name) for name in counts],
    ]
    for degrees in [*cell_levels[1:], None]:
        group = keys if degrees is None else [*keys, "_cell"]
        staged = level if degrees is None else level.withColumn("_cell", _cell(F.col("_part"), degrees))
        merged = (
            staged.groupBy(*group)
            .agg(F.collect_list("_part").alias("_parts"), *merges)
            .repartition(n)
        )
        many = F.size("_parts") > 1
        part = F.coalesce(merge_shapes(F.when(many, F.col("_parts"))), F.get(F.col("_parts"), 0))
        level = merged.withColumn("_part", part).drop("_parts", *(["_cell"] if degrees else []))
    return level.withColumnRenamed("_part", out_col)
