"""How long review milestones take."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneweave.functions.text import trim_unicode


def current_milestones(records: DataFrame) -> DataFrame:
    """The newest record of each milestone id; records without an id are left out.

    ``records`` are typed milestone records with the extract, page and position they were
    read from, which decide between records of equal version.
    """
    newest = F.struct("versionnumber", "extract_id", "page_no", "position")
    kept = F.struct("dcp_name", "dcp_actualstartdate", "dcp_actualenddate", "dcp_legalduration")
    return (
        records.where(F.col("dcp_projectmilestoneid").isNotNull())
        .groupBy("dcp_projectmilestoneid")
        .agg(F.max_by(kept, newest).alias("_row"))
        .select("dcp_projectmilestoneid", "_row.*")
    )


def milestone_durations(milestones: DataFrame) -> DataFrame:
    """Per milestone name: how many there are, how many finished, and in how many days.

    A milestone is finished if it has both dates and did not end before it started. The
    percentiles are values that occur, not means between two of them.
    """
    days = F.date_diff(F.to_date("dcp_actualenddate"), F.to_date("dcp_actualstartdate"))
    rows = milestones.select(
        trim_unicode("dcp_name").alias("milestone"), F.when(days >= 0, days).alias("days"), "dcp_legalduration"
    )

    def percentile(share: float, name: str):
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY days)").cast("bigint").alias(name)

    return rows.groupBy("milestone").agg(
        F.count(F.lit(1)).alias("milestone_count"),
        F.count("days").alias("finished_count"),
        percentile(0.5, "median_days"),
        percentile(0.9, "p90_days"),
        F.count_if(F.col("days") > F.col("dcp_legalduration")).alias("over_legal_count"),
    )
