from pyspark.sql import Row

from zoneweave.operators.options import flatten_option_sets, option_coverage_gaps, recode_options


def feeds(spark, picklists, statuses):
    def defs(entries):
        return [
            Row(LogicalName=field, OptionSet=Row(Options=[
                Row(Value=code, Label=Row(LocalizedLabels=[Row(Label=l, LanguageCode=1033) for l in labels]))
                for code, labels in options
            ]))
            for field, options in entries
        ]

    schema = (
        "feed string, fetched_at timestamp, value array<struct<LogicalName string, OptionSet struct<Options "
        "array<struct<Value bigint, Label struct<LocalizedLabels array<struct<Label string, LanguageCode bigint>>>>>>>>"
    )
    import datetime

    t = datetime.datetime(2024, 1, 1)
    return spark.createDataFrame([("statuses", t, defs(statuses)), ("picklists", t, defs(picklists))], schema)


def test_later_definition_replaces_whole_field_and_last_code_wins(spark):
    f = feeds(
        spark,
        picklists=[
            ("statuscode", [(1, ["Old Active"]), (2, ["Old Inactive"])]),
            ("dcp_borough", [(7, ["Bronx"]), (8, ["Brooklyn"]), (7, ["Bronx (later)"]), (9, [])]),
        ],
        statuses=[("statuscode", [(1, ["Active", "ACTIVO"])])],
    )
    got = {(r.field, r.code): r.label for r in flatten_option_sets(f).collect()}
    assert got == {
        ("statuscode", 1): "Active",
        ("dcp_borough", 7): "Bronx (later)",
        ("dcp_borough", 8): "Brooklyn",
        ("dcp_borough", 9): None,
    }


def test_recode_cuts_suffix_keeps_unknown_and_null(spark):
    f = feeds(spark, picklists=[("dcp_borough", [(7, ["Bronx"]), (9, [])])], statuses=[])
    labels = flatten_option_sets(f)
    df = spark.createDataFrame([("7.0",), ("7",), ("5",), (None,), ("9",)], "b string")
    got = [r.b for r in recode_options(df, labels, {"b": "dcp_borough"}).collect()]
    assert got == ["Bronx", "Bronx", "5", None, "9"]


def test_recode_options_with_many_labels(spark):
    labels = spark.range(30_000).selectExpr("'dcp_borough' AS field", "id AS code", "concat('label ', id) AS label")
    df = spark.createDataFrame([("29999.0",), ("30000",), (None,)], "b string")
    got = {r.b for r in recode_options(df, labels, {"b": "dcp_borough"}).collect()}
    assert got == {"label 29999", "30000", None}


def test_coverage_gaps(spark):
    f = feeds(spark, picklists=[("dcp_borough", [(7, ["Bronx"])])], statuses=[("statuscode", [])])
    gaps = option_coverage_gaps(f, ["dcp_borough", "statuscode", "dcp_easeis"])
    assert [r.field for r in gaps.collect()] == ["dcp_easeis"]
