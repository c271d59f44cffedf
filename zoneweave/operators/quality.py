"""Data checks. Each returns the offending rows, so an empty result passes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows with a NULL in ``column``."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` occurring on more than one row; NULL is ignored."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Tuples of ``columns`` occurring on more than one row; NULLs group together."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


@dataclass(frozen=True)
class Check:
    kind: str
    model: str
    columns: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.model}:{','.join(self.columns)}"

    def failures(self, table: DataFrame) -> DataFrame:
        if self.kind == "not_null":
            return check_not_null(table, self.columns[0])
        if self.kind == "unique":
            return check_unique(table, self.columns[0])
        if self.kind == "unique_combination":
            return check_unique_combination(table, list(self.columns))
        raise ValueError(f"unknown check kind {self.kind!r}")


def run_checks(spark: SparkSession, tables: dict[str, DataFrame], checks: list[Check],
               failures_root: str, parallelism: int = 8) -> DataFrame:
    """Run every check, store its failing rows as a table of its own and report counts.

    A failing check is reported, not raised. Checks are independent Spark jobs, so
    they are submitted concurrently and share the cluster. ``failures_root`` must be a
    new folder; nothing already there is replaced.
    """
    def run(check: Check):
        path = f"{failures_root.rstrip('/')}/{check.name.replace(':', '__').replace(',', '_')}"
        seen = Observation(check.name)
        failures = check.failures(tables[check.model]).observe(seen, F.count(F.lit(1)).alias("rows"))
        failures.write.mode("errorifexists").parquet(path)
        return check.name, seen.get["rows"]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, checks))
    return spark.createDataFrame(
        [(name, n, n == 0) for name, n in results],
        "check_name string, failing_rows bigint, passed boolean",
    )
