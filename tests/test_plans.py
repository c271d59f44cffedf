"""Plan shape: built-in expressions only outside the geometry overlay and page decoding,
and scans that read only the columns and rows a job needs."""

import pytest

from zoneweave import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [jobs.public_project_table, jobs.map_project_table, jobs.reference_resolved_projects,
     jobs.option_recoded_lots, jobs.page_chain_audit, jobs.parcel_area_table, jobs.project_lot_geometry_table,
     jobs.geometry_source_summary, jobs.lot_coverage_summary, jobs.amendment_only_projects, jobs.repeated_mart_projects],
)
def test_no_python_in_plan(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_only_dissolve_uses_python(spark, sf001):
    assert "ArrowEvalPython" in plan(jobs.project_lot_rollup_table(spark, sf001))


def test_release_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan(jobs.keyed_release_union(spark, sf001))
    assert "PushedFilters: [In(pluto_version" in text
    lots = plan(jobs.distinct_project_lot_pairs(spark, sf001))
    assert "ReadSchema: struct<dcp_name:string,_dcp_project_value:string,dcp_bblnumber:string>" in lots


def test_lots_join_stored_outlines_without_moving_parcels(spark, sf001):
    """The parcels come sorted from their buckets: no exchange, and no text to parse."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        text = plan(jobs.project_lot_geometry_table(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "wkt" not in text and "Bucketed: true" in text
    above = text[: text.index("Bucketed: true")].splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in above]
    # The lines between the join and its scan of parcels: each is less indented than the next.
    branch, inner = [], depth[-1]
    for line, at in zip(reversed(above[:-1]), reversed(depth[:-1])):
        if at < inner:
            branch.append(line)
            inner = at
        if "Join" in line and at <= inner:
            break
    assert "SortMergeJoin" in branch[-1] and not any("Exchange" in line for line in branch)


@pytest.mark.parametrize("job, scans", [
    (jobs.lot_coverage_summary, 0), (jobs.project_lot_link_table, 0), (jobs.map_project_table, 1), (jobs.option_recoded_projects, 1),
])
def test_option_feeds_are_read_once_at_most(spark, sf001, job, scans):
    """Only jobs that show labels read the feeds."""
    assert plan(job(spark, sf001)).count("option_feeds") == scans
