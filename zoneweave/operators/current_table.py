"""A stored current table that raw extracts are merged into.

Merging keeps, per key, the row with the highest version, so merges commute and a repeated
batch changes nothing. Rows lie in buckets by a hash of their key, and a merge rewrites only
the buckets that its batch touches. Each merge stores a new generation, which lists where
every bucket lies, and makes it current when it is complete; a merge that stops half-way
leaves the earlier one in place. If another merge was faster, it is repeated on the outcome of
that one, so neither is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneweave.operators.records import merge_current
from zoneweave.sources.generations import NOTHING, Commit, CommitConflict, last_commit, make_current, new_generation

#: Buckets of a new table; one that exists keeps the number it was made with.
BUCKETS = 32


class CurrentTable:
    def __init__(self, path: str, key: str = "dcp_projectid", version: str = "versionnumber",
                 spark: SparkSession | None = None, buckets: int = BUCKETS):
        self.path = path.rstrip("/")
        self.key = key
        self.version = version
        self.spark = spark or SparkSession.getActiveSession()
        self.buckets = buckets

    def _stored(self, commit: Commit) -> tuple[DataFrame | None, list[str | None]]:
        """An empty table with the columns of a commit, and the folder of each bucket that has rows."""
        if commit is NOTHING:
            return None, [None] * self.buckets
        folder = f"{self.path}/{commit.folder}"
        listed = self.spark.read.parquet(f"{folder}/buckets").orderBy("bucket").collect()
        return self.spark.read.parquet(f"{folder}/columns"), [row.folder for row in listed]

    def _rows(self, columns: DataFrame, folders: list[str | None]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders if folder]
        return self.spark.read.schema(columns.schema).parquet(*paths) if paths else columns

    def _bucket(self, n: int) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key).cast("string")), F.lit(n)).cast("int")

    def read(self) -> DataFrame | None:
        """The current rows; None before the first merge."""
        columns, folders = self._stored(last_commit(self.spark, self.path))
        return None if columns is None else self._rows(columns, folders)

    def merge(self, batch: DataFrame) -> None:
        """Upsert ``batch`` by key."""
        while True:
            try:
                return self._merge(batch, last_commit(self.spark, self.path))
            except CommitConflict:
                continue

    def _merge(self, batch: DataFrame, before: Commit) -> None:
        columns, folders = self._stored(before)
        bucket = self._bucket(len(folders))
        touched = [row.bucket for row in batch.select(bucket.alias("bucket")).distinct().collect()]
        current = None if columns is None else self._rows(columns, [folders[i] for i in touched])
        merged = merge_current(current, batch, self.key, self.version)

        folder = new_generation(self.path)
        # Rebalancing splits large buckets over several tasks and files.
        placed = merged.withColumn("_bucket", bucket).hint("rebalance", "_bucket")
        placed.write.partitionBy("_bucket").parquet(f"{folder}/rows")
        merged.limit(0).write.parquet(f"{folder}/columns")
        for i in touched:
            folders[i] = f"{folder.rsplit('/', 1)[1]}/rows/_bucket={i}"
        listed = self.spark.createDataFrame(list(enumerate(folders)), "bucket int, folder string")
        listed.coalesce(1).write.parquet(f"{folder}/buckets")
        make_current(self.spark, self.path, folder, after=before)
