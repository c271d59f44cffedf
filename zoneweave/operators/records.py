"""Current records: the newest version of each CRM record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneweave.functions.text import parse_integer
from zoneweave.session import materialize


def current_records(raw: DataFrame, key: str = "dcp_projectid",
                    version: str = "versionnumber") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` read as an integer.

    Rows equal in key and version are copies, so ties are harmless. The reduction is
    an aggregate, not a window: each task first keeps only its newest row per key,
    so a key with millions of re-appended copies never reaches one task whole.
    """
    cols = raw.columns
    rank = F.struct(F.coalesce(parse_integer(version), F.lit(-1)).alias("v"))
    return (
        raw.groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), rank).alias("_row"))
        .select("_row.*")
    )


def merge_current(current: DataFrame | None, batch: DataFrame, key: str = "dcp_projectid",
                  version: str = "versionnumber") -> DataFrame:
    """Upsert a batch of raw rows into a current table by ``key``.

    A stored row is replaced only by a higher version; merging the same batch again,
    or batches in another order or split, gives the same table.
    """
    rows = batch if current is None else current.unionByName(batch)
    return current_records(rows, key, version)


def sample_rows(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, reproducibly.

    Rows are ranked by a hash of ``key`` and ``seed``, so the same input, n and seed
    give the same rows under any partitioning. Each task keeps only its ``n`` best
    rows before the final merge, so no task ever holds more than ``n`` rows per input
    partition.
    """
    return df.orderBy(F.xxhash64(F.col(key), F.lit(seed)), F.col(key)).limit(n)


def order_output(df: DataFrame, keys: list[tuple[str, bool]]) -> DataFrame:
    """Order a table for a sink: ``(column, descending)`` pairs, NULLs first when ascending."""
    return df.orderBy(*[F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_first() for c, desc in keys])


def number_rows(ordered: DataFrame, folder: str) -> DataFrame:
    """Store a sorted table in a new ``folder`` and return it with each row's 0-based ``position``.

    A row's id tells its partition and its place there, so only the partition sizes, one
    narrow row each, are added up in a single task.
    """
    stored = materialize(ordered.withColumn("_id", F.monotonically_increasing_id()), folder)
    placed = stored.withColumns(
        {"_part": F.shiftright("_id", 33), "_place": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))}
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")
    starts = sizes.select("_part", before.alias("_start"))
    numbered = placed.join(starts, on="_part").withColumn("position", F.col("_start") + F.col("_place"))
    return numbered.select(*ordered.columns, "position")
