"""Parcel outlines stored as parsed shapes, in buckets by release and lot key.

Reading outlines from text is the costliest step over the largest table, and most jobs need
the same ones. So they are parsed and measured once per state of the parcel table. The stored
table is bucketed and sorted by the keys that lots are matched on: a join with it moves the
lots only.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneweave.functions.geometry import SHAPE_TYPE, shape_area, with_shape
from zoneweave.sources.generations import current_generation, make_current, new_generation

KEYS = ("pluto_version", "bbl")
COLUMNS = f"pluto_version STRING, bbl STRING, shape {SHAPE_TYPE}, area DOUBLE, readable BOOLEAN"
#: About how much outline text goes into one bucket.
BUCKET_BYTES = 256 << 20


def parcel_shapes(unified: DataFrame) -> DataFrame:
    """Each parcel row with its shape and area; ``readable`` is false where the text is no polygon."""
    shaped = with_shape(unified.select(*KEYS, "wkt"), "wkt", "shape")
    return shaped.select(*KEYS, "shape", shape_area("shape").alias("area"), (F.col("wkt").isNull() | F.col("shape").isNotNull()).alias("readable"))


def stored_parcel_shapes(spark: SparkSession, unified: DataFrame, path: str, state: str, size: int) -> DataFrame:
    """The shapes of ``unified``, stored under ``path`` unless that was done for the same ``state`` of its files.

    ``size`` is the number of bytes of the files, from which the number of buckets follows.
    """
    folder = current_generation(spark, path, state)
    if folder is None:
        # The folder's name tells the number of buckets to later sessions.
        buckets = 8 + size // BUCKET_BYTES
        folder = f"{new_generation(path)}/buckets-{buckets}"
        dealt = parcel_shapes(unified).repartition(buckets, *KEYS)
        dealt.write.bucketBy(buckets, *KEYS).sortBy(*KEYS).option("path", folder).format("parquet").saveAsTable(_name(folder))
        make_current(spark, path, folder, made_from=state)
    buckets = folder.rsplit("-", 1)[1]
    keys = ", ".join(KEYS)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_name(folder)} ({COLUMNS}) USING parquet "
        f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{folder}'"
    )
    return spark.table(_name(folder))


def _name(folder: str) -> str:
    """The session's name for the table in ``folder``: only a table with a name keeps its buckets."""
    return f"parcel_shapes_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
