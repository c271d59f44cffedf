import datetime


from zoneweave.operators.references import (
    audit_references,
    build_id_dictionary,
    flatten_expansions,
    reference_values,
    resolution_stats,
    resolve_long,
    resolve_references,
)
from zoneweave.operators.staging import stage_projects
from zoneweave.specs import RAW_PROJECT_COLUMNS

EXPANSION_SCHEMA = (
    "crm_project_id string, fetched_at timestamp, "
    "dcp_applicant_customer_contact struct<contactid string, fullname string>, "
    "dcp_applicant_customer_account struct<accountid string, name string>, "
    "dcp_leadagencyforenvreview struct<accountid string, name string>, "
    "dcp_CurrentMilestone struct<dcp_projectmilestoneid string, dcp_name string>, "
    "dcp_currentenvironmentmilestone struct<dcp_projectmilestoneid string, dcp_name string>"
)


def project(pid, applicant=None, agency=None, milestone=None, env=None):
    row = dict.fromkeys(RAW_PROJECT_COLUMNS)
    row.update(
        dcp_projectid=pid, dcp_name=f"2020K{pid[-4:]}", versionnumber="1",
        _dcp_applicant_customer_value=applicant, _dcp_leadagencyforenvreview_value=agency,
        _dcp_currentmilestone_value=milestone, _dcp_currentenvironmentmilestone_value=env,
    )
    return row


def setup(spark):
    # Made-up project ids, record ids and names for the test.
    t1, t2 = datetime.datetime(2024, 1, 1), datetime.datetime(2024, 2, 1)
    projects = spark.createDataFrame(
        [
            project("p-0001", applicant="c-1", agency="a-1", milestone="m-1", env="e-1"),
            project("p-0002", applicant="c-1", agency="a-9"),
            project("p-0003", applicant="x-5", milestone="m-1"),
            project("p-0004", applicant="applicant_1"),
        ],
        ",".join(f"`{c}` string" for c in RAW_PROJECT_COLUMNS),
    )
    expansions = spark.createDataFrame(
        [
            # Contact and account both present: the contact wins.
            ("p-0001", t1, ("c-1", "Ada Contact  "), ("acct-1", "Acme LLC"), ("a-1", "Agency One"),
             ("m-1", "MM - Project Readiness"), ("e-1", "Env Start  ")),
            # Re-fetched later: only the latest document counts.
            ("p-0001", t2, ("c-1", "Ada Contact  "), None, ("a-1", "Agency One"),
             ("m-1", "MM - Project Readiness"), ("e-1", "Env Start  ")),
            # Dangling agency: the document lacks it.
            ("p-0002", t1, None, ("c-1", "Acme Account"), None, None, None),
            # Mismatch: the document names another record than the row.
            ("p-0003", t1, ("c-7", "Someone Else"), None, None, None, None),
        ],
        EXPANSION_SCHEMA,
    )
    return projects, expansions


def test_resolution_prefers_own_document_then_dictionary(spark):
    projects, expansions = setup(spark)
    refs = flatten_expansions(expansions)
    values = reference_values(projects)
    long = resolve_long(values, refs, build_id_dictionary(values, refs))
    out = {r.crm_project_id: r for r in resolve_references(stage_projects(projects), long).collect()}
    assert out["p-0001"].primary_applicant == "Ada Contact  "
    assert out["p-0001"].current_envmilestone == "Env Start  "
    assert out["p-0002"].primary_applicant == "Acme Account"
    assert out["p-0002"].ceqr_leadagency == "a-9"
    assert out["p-0003"].primary_applicant == "Someone Else"
    assert out["p-0003"].current_milestone == "MM - Project Readiness"
    assert out["p-0004"].primary_applicant == "applicant_1"
    assert out["p-0004"].current_milestone is None


def test_resolution_does_not_depend_on_partitioning(spark):
    projects, expansions = setup(spark)
    results = []
    for parts in (1, 3, 7):
        p = projects.repartition(parts)
        e = expansions.repartition(parts)
        refs = flatten_expansions(e)
        values = reference_values(p)
        long = resolve_long(values, refs, build_id_dictionary(values, refs))
        results.append(sorted(resolve_references(stage_projects(p), long).collect()))
    assert results[0] == results[1] == results[2]


def test_stats_and_audit(spark):
    projects, expansions = setup(spark)
    refs = flatten_expansions(expansions)
    values = reference_values(projects)
    long = resolve_long(values, refs, build_id_dictionary(values, refs))
    stats = {r.field: r for r in resolution_stats(long).collect()}
    app = stats["primary_applicant"]
    assert (app.rows, app.non_null, app.own_resolved, app.dictionary_resolved, app.unresolved) == (4, 4, 3, 0, 1)
    assert (app.distinct_resolved_ids, app.reuses) == (2, 1)
    audit = {(r.crm_project_id, r.field): r.kind for r in audit_references(values, refs, expansions).collect()}
    assert audit[("p-0002", "ceqr_leadagency")] == "dangling"
    assert audit[("p-0003", "primary_applicant")] == "mismatch"
    assert audit[("p-0004", "primary_applicant")] == "unfetched"
    assert ("p-0001", "primary_applicant") not in audit


def test_id_dictionary_replaces_known_ids_per_field(spark):
    from zoneweave.operators.references import apply_id_dictionary

    # Made-up ids and names for the test.
    dictionary = spark.createDataFrame(
        [("primary_applicant", "c-1", "Ada"), ("ceqr_leadagency", "c-1", "Agency")], "field string, id string, name string"
    )
    df = spark.createDataFrame([("c-1", "c-1"), ("c-9", None)], "primary_applicant string, ceqr_leadagency string")
    got = sorted(apply_id_dictionary(df, dictionary, {"primary_applicant": "primary_applicant",
                                                      "ceqr_leadagency": "ceqr_leadagency"}).collect())
    assert [tuple(r) for r in got] == [("Ada", "Agency"), ("c-9", None)]


def test_resolution_sends_no_rows_through_the_driver(spark):
    projects, expansions = setup(spark)
    refs = flatten_expansions(expansions)
    values = reference_values(projects)
    out = resolve_references(stage_projects(projects), resolve_long(values, refs, build_id_dictionary(values, refs)))
    out.collect()
    text = out._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in text and "Broadcast" not in text
