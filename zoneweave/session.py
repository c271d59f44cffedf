"""Session settings and shared storage locations."""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: adaptive execution (runtime broadcast choice, skew-join
# splitting, partition coalescing), UTC for timestamp text, and small batches for Python
# workers: decoded there, long page bodies take many times the room of their text.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. Only a local-mode session
    without the setting gets a fresh private folder, as in tests.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="zoneweave-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/zoneweave/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and read it back, cutting its lineage.

    Used where one result feeds several writes or later stages, so that a lost
    executor recomputes from the stored table rather than from the raw inputs. The
    write fails rather than replace anything already at ``path``.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def ship_with_udfs(*module_names: str) -> None:
    """Serialize the named modules' functions by value inside the UDFs that use them."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
