"""Typing raw all-text tables by a declared ``{name, type}`` field list."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneweave.functions.text import parse_boolean, parse_double, parse_integer, parse_timestamp

# Declared type -> Spark type of the typed column.
SPARK_TYPES = {
    "STRING": "string",
    "INTEGER": "bigint",
    "FLOAT": "double",
    "NUMERIC": "decimal(38,9)",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp",
}


def _convert(c: Column, declared: str) -> Column:
    kind = declared.upper()
    if kind == "STRING":
        return c.cast("string")
    if kind == "INTEGER":
        return parse_integer(c)
    if kind == "FLOAT":
        return parse_double(c)
    if kind == "NUMERIC":
        return F.trim(c).try_cast("decimal(38,9)")
    if kind == "BOOLEAN":
        return parse_boolean(c)
    if kind == "TIMESTAMP":
        return parse_timestamp(c)
    raise ValueError(f"unknown declared type {declared!r}")


def load_declared_fields(path: str) -> list[tuple[str, str]]:
    """Read a declared schema file: a JSON list of ``{"mode", "name", "type"}`` objects."""
    with open(path, encoding="utf-8") as fh:
        return [(f["name"], f["type"]) for f in json.load(fh)]


def apply_declared_schema(df: DataFrame, fields: list[tuple[str, str]],
                          keep_undeclared: bool = False) -> DataFrame:
    """One ``select``: every declared field in its declared type, in declared order.

    Text that does not convert gives NULL, never an error; declared fields absent
    from ``df`` are typed NULLs. With ``keep_undeclared``, other columns follow as text.
    """
    present = set(df.columns)
    cols = [
        (_convert(F.col(f"`{name}`"), kind) if name in present
         else F.lit(None).cast(SPARK_TYPES[kind.upper()])).alias(name)
        for name, kind in fields
    ]
    if keep_undeclared:
        declared = {name for name, _ in fields}
        cols += [F.col(f"`{c}`") for c in df.columns if c not in declared]
    return df.select(*cols)
