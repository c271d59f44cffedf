"""Dated snapshots: each dataset and tier stored by version, one version replaced at a time.

Layout: ``<root>/<dataset>/<tier>/version=<version>/``. Versions are text
('05d' stays '05d'), so reads never infer them from folder names.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zoneweave.sources.generations import current_generation, make_current, new_generation

TIERS = ("crm", "internal", "visible")
LATEST = "latest"


def default_version(today: datetime.date | None = None) -> str:
    """The run date as YYYYMMDD."""
    return (today or datetime.date.today()).strftime("%Y%m%d")


def _tier_path(root: str, dataset: str, tier: str) -> str:
    if tier not in TIERS:
        raise ValueError(f"unknown tier {tier!r}; expected one of {TIERS}")
    return f"{root.rstrip('/')}/{dataset}/{tier}"


def write_snapshot(df: DataFrame, root: str, dataset: str, version: str, tier: str) -> str:
    """Store ``df`` as ``version`` of the dataset's tier, replacing only that version; returns its folder.

    An empty table replaces a full one. Until the whole table is stored, readers get the
    earlier one. Of several writers of one version the last to finish wins, whole.
    """
    path = f"{_tier_path(root, dataset, tier)}/version={version}"
    folder = new_generation(path)
    df.write.parquet(folder)
    make_current(df.sparkSession, path, folder)
    return folder


def read_snapshot(spark: SparkSession, root: str, dataset: str, version: str, tier: str,
                  schema: StructType) -> DataFrame:
    """Read one pinned version, with ``version`` as text; no rows if it was never stored."""
    folder = current_generation(spark, f"{_tier_path(root, dataset, tier)}/version={version}")
    rows = spark.read.schema(schema).parquet(folder) if folder else spark.createDataFrame([], schema)
    return rows.withColumn("version", F.lit(version).cast("string"))


def publish_latest(df: DataFrame, root: str, dataset: str, version: str, tier: str = "visible") -> None:
    """Store the public tier under ``version``, and let ``latest`` show it too.

    ``latest`` shows the greatest version published so far, as text, in whatever order
    several writers finish. It refers to the stored version and holds no copy.
    """
    folder = write_snapshot(df, root, dataset, version, tier)
    make_current(df.sparkSession, f"{_tier_path(root, dataset, tier)}/version={LATEST}", folder, rank=version)


def version_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that two versions of a table hold a different number of times, with that difference.

    ``before`` without the removed copies and with the added ones is ``after``. Both
    versions go through one aggregate, which compares NULLs as equal.
    """
    counted = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    net = counted.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
    return net.select(
        F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change"),
        F.abs("_n").alias("copies"),
        *before.columns,
    )
