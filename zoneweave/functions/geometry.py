"""Polygon shapes as nested arrays, read from and written to WKT with built-in functions.

A shape is ``array<array<array<array<double>>>>``: polygons, each a list of rings
(the first the outer boundary, the rest holes), each a closed list of
``[longitude, latitude]`` positions in degrees. ``POLYGON`` and ``MULTIPOLYGON``
text, and either keyword followed by ``EMPTY``, are readable; anything else is not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zoneweave.functions.text import col_of
from zoneweave.specs import EARTH_RADIUS_M

SHAPE_TYPE = "array<array<array<array<double>>>>"
_POLYGON_JSON = "array<array<array<string>>>"
_MULTI_JSON = "array<array<array<array<string>>>>"

_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
# The body runs to the last character that is neither space nor a line's end. It is searched for
# from the end of the text: from the front, each character would be tried as the last one.
_KEYWORD = r"(?is)^\s*+(MULTIPOLYGON|POLYGON)\s*+(.*[^\s\x85\x{2028}\x{2029}])\s*$"


def _body_json(body: Column) -> Column:
    """Rewrite the parenthesised WKT body as JSON with each number quoted."""
    quoted = F.regexp_replace(body, rf"({_NUM})\s+({_NUM})", '["$1","$2"]')
    return F.translate(quoted, "()", "[]")


def _only_structure(js: Column) -> Column:
    """True when nothing but brackets, commas and spaces lies outside the quoted numbers."""
    return F.regexp_replace(js, r'"[^"]*"', "").rlike(r"^[\[\],\s]*$")


def _read_body(js: Column, keyword: Column) -> Column:
    """The nested positions of a body; NULL unless the JSON ends where its brackets close.

    Read on its own, a value would be taken up to its last bracket and the rest ignored.
    As a field of an object the rest makes the whole invalid.
    """
    field = F.concat(F.lit('{"v":'), js, F.lit("}"))
    return F.when(keyword == "POLYGON", F.array(F.from_json(field, f"v {_POLYGON_JSON}")["v"])).when(
        keyword == "MULTIPOLYGON", F.from_json(field, f"v {_MULTI_JSON}")["v"]
    )


def _to_doubles(nested: Column, depth: int) -> Column:
    """Cast the quoted numbers of a nested string array to doubles."""
    if depth == 0:
        return nested.try_cast("double")
    return F.transform(nested, lambda x: _to_doubles(x, depth - 1))


def _well_formed(shape: Column) -> Column:
    """Every position has two numbers; every ring has at least four positions and is closed."""
    def ring_ok(r):
        return (
            (F.size(r) >= 4)
            & F.forall(r, lambda p: (F.size(p) == 2) & p[0].isNotNull() & p[1].isNotNull())
            & (F.element_at(r, 1) == F.element_at(r, -1))
        )

    return (F.size(shape) >= 1) & F.forall(shape, lambda poly: (F.size(poly) >= 1) & F.forall(poly, ring_ok))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a Column function) as a bound variable.

    Catalyst inlines a projected column into every expression that uses it, so an
    expensive value used several times would be computed several times; binding it
    as a lambda variable of a one-element ``transform`` computes it once.
    """
    return F.get(F.transform(F.array(value), body), 0)


def parse_wkt(c: str | Column) -> Column:
    """Shape of WKT text; NULL for NULL text and for text that is not a readable polygon.

    Each step (keyword and body extraction, JSON rewrite, JSON parse, number casts,
    structure check) is evaluated once per row.
    """
    t = col_of(c)

    def from_parts(p):
        js = _body_json(p.body)
        raw = (
            F.when(~p.body.startswith("(") | ~_only_structure(js), F.lit(None).cast(_MULTI_JSON)).otherwise(_read_body(js, p.kw))
        )
        converted = let(raw, lambda r: _to_doubles(r, 4))
        return (
            F.when(F.upper(p.body) == "EMPTY", F.array().cast(SHAPE_TYPE))
            .otherwise(let(converted, lambda g: F.when(_well_formed(g), g)))
        )

    parts = F.when(
        t.rlike(_KEYWORD),
        F.struct(
            F.upper(F.regexp_extract(t, _KEYWORD, 1)).alias("kw"),
            F.regexp_extract(t, _KEYWORD, 2).alias("body"),
        ),
    )
    return let(parts, lambda p: F.when(p.isNotNull(), from_parts(p)))


def with_shape(df, wkt_col: str, out_col: str = "shape"):
    """Add ``out_col``, the shape of WKT column ``wkt_col`` (see :func:`parse_wkt`).

    The steps are separate projections that stay separate in the optimized plan, so
    they run in generated code, once per row.
    """
    t = F.col(wkt_col)
    kw, body, js, raw, num = "_wkt_kw", "_wkt_body", "_wkt_js", "_wkt_raw", "_wkt_num"
    staged = (
        df.withColumn(kw, F.upper(F.regexp_extract(t, _KEYWORD, 1)))
        .withColumn(body, F.when(t.rlike(_KEYWORD), F.regexp_extract(t, _KEYWORD, 2)))
        .withColumn(js, F.when(F.col(body).startswith("("), _body_json(F.col(body))))
        .withColumn(
            raw,
            F.when(_only_structure(F.col(js)), _read_body(F.col(js), F.col(kw))),
        )
        .withColumn(num, _to_doubles(F.col(raw), 4))
    )
    is_empty = F.upper(F.col(body)) == "EMPTY"
    shape = F.when(is_empty, F.array().cast(SHAPE_TYPE)).when(_well_formed(F.col(num)), F.col(num))
    return staged.withColumn(out_col, shape).drop(kw, body, js, raw, num)


def _ring_excess(ring: Column) -> Column:
    """Signed spherical excess of a closed lon/lat ring, in steradians."""
    def edge(acc, i):
        lon1 = F.radians(ring[i][0])
        lon2 = F.radians(ring[i + 1][0])
        t1 = F.tan(F.radians(ring[i][1]) / 2)
        t2 = F.tan(F.radians(ring[i + 1][1]) / 2)
        return acc + 2 * F.atan2(F.tan((lon2 - lon1) / 2) * (t1 + t2), 1 + t1 * t2)

    return F.aggregate(F.sequence(F.lit(0), F.size(ring) - 2), F.lit(0.0), edge)


def shape_area(c: str | Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Area in square metres on a sphere: outer rings minus holes, parts summed; EMPTY is 0.

    Runs as built-in higher-order functions, so no row leaves the JVM.
    """
    def poly_area(poly):
        outer = F.abs(_ring_excess(poly[0]))
        holes = F.aggregate(
            F.slice(poly, 2, F.greatest(F.size(poly) - 1, F.lit(0))),
            F.lit(0.0),
            lambda acc, r: acc + F.abs(_ring_excess(r)),
        )
        return outer - holes

    shape = col_of(c)
    return F.aggregate(shape, F.lit(0.0), lambda acc, p: acc + poly_area(p)) * (radius * radius)


def _fmt(x: Column) -> Column:
    return F.round(x, 9).cast("string")


def shape_to_wkt(c: str | Column) -> Column:
    """WKT of a shape: POLYGON for one part, MULTIPOLYGON for several, MULTIPOLYGON EMPTY for none."""
    shape = col_of(c)

    def ring_text(r):
        return F.concat(
            F.lit("("),
            F.array_join(F.transform(r, lambda p: F.concat_ws(" ", _fmt(p[0]), _fmt(p[1]))), ", "),
            F.lit(")"),
        )

    def poly_text(p):
        return F.concat(F.lit("("), F.array_join(F.transform(p, ring_text), ", "), F.lit(")"))

    parts = F.transform(shape, poly_text)
    return (
        F.when(shape.isNull(), F.lit(None).cast("string"))
        .when(F.size(shape) == 0, F.lit("MULTIPOLYGON EMPTY"))
        .when(F.size(shape) == 1, F.concat(F.lit("POLYGON "), parts[0]))
        .otherwise(F.concat(F.lit("MULTIPOLYGON ("), F.array_join(parts, ", "), F.lit(")")))
    )


def bounding_box(c: str | Column) -> Column:
    """``struct(min_x, min_y, max_x, max_y)`` of a shape's positions; NULL for EMPTY or NULL."""
    pts = F.flatten(F.flatten(col_of(c)))
    xs = F.transform(pts, lambda p: p[0])
    ys = F.transform(pts, lambda p: p[1])
    return F.when(
        F.size(pts) > 0,
        F.struct(
            F.array_min(xs).alias("min_x"),
            F.array_min(ys).alias("min_y"),
            F.array_max(xs).alias("max_x"),
            F.array_max(ys).alias("max_y"),
        ),
    )
