"""Reading landed tables and replacing stored ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, source: str, where: str | None = None) -> DataFrame:
    """Read a catalog table or a Parquet path, optionally filtered.

    The filter is part of the plan, so Catalyst pushes it into the scan.
    """
    if "/" in source:
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    return df.where(where) if where else df


def append_table(df: DataFrame, target: str) -> None:
    """Append rows to a Parquet table by column name, creating it on first use."""
    df.write.mode("append").option("mergeSchema", "true").parquet(target)


def replace_table(df: DataFrame, target: str, namespace: str | None = None) -> None:
    """Replace a table in full.

    ``target`` is a path, or a table name inside ``namespace`` (created on demand;
    ``-`` becomes ``_`` as catalog names do not allow it).
    """
    if namespace is None and "/" in target:
        df.write.mode("overwrite").parquet(target)
        return
    spark = df.sparkSession
    name = target
    if namespace:
        namespace = namespace.replace("-", "_")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
        name = f"`{namespace}`.`{target}`"
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
