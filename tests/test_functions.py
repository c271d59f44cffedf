import datetime

import pytest
from pyspark.errors import PySparkException

from zoneweave.functions.dates import iso_year, parse_mixed_date
from zoneweave.functions.keys import build_bbl
from zoneweave.functions.text import integer_text, parse_boolean, parse_integer, strip_decimal_suffix, trim_unicode


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        (None, None),
        ("10/11/12", datetime.date(2012, 10, 11)),
        ("10/11/12 1:1:1", datetime.date(2012, 10, 11)),
        ("2018-10-26 12:00:00.0000000011", datetime.date(2018, 10, 26)),
        ("2019-03-04T05:00:00Z", datetime.date(2019, 3, 4)),
        ("3/4/2019", datetime.date(2019, 3, 4)),
        ("03/04/19", datetime.date(2019, 3, 4)),
        ("3/4/19 5:0:0", datetime.date(2019, 3, 4)),
        ("2019-03-04 05:00:00.0000000", datetime.date(2019, 3, 4)),
        ("2020-01-01T23:00:00-05:00", datetime.date(2020, 1, 1)),
        ("  2021-06-30  ", datetime.date(2021, 6, 30)),
    ],
)
def test_mixed_dates(spark, text, expected):
    assert one(spark, parse_mixed_date("v"), text) == expected


def test_unreadable_date_fails_the_job(spark):
    with pytest.raises(PySparkException):
        one(spark, parse_mixed_date("v"), "next tuesday")
    assert one(spark, parse_mixed_date("v", strict=False), "next tuesday") is None


@pytest.mark.parametrize(
    "day, year",
    [(datetime.date(2021, 1, 1), 2020), (datetime.date(2018, 12, 31), 2019), (datetime.date(2019, 6, 1), 2019)],
)
def test_iso_year(spark, day, year):
    assert one(spark, iso_year("v"), day, "v date") == year


@pytest.mark.parametrize(
    "text, value",
    [("3012340056.0", 3012340056), ("0012345", 12345), ("12.5", None), ("abc", None), (None, None), (" 7 ", 7)],
)
def test_parse_integer(spark, text, value):
    assert one(spark, parse_integer("v"), text) == value


def test_integer_text_and_suffix(spark):
    assert one(spark, integer_text("v"), "3012340056.0") == "3012340056"
    assert one(spark, strip_decimal_suffix("v"), "717170003.0") == "717170003"
    assert one(spark, strip_decimal_suffix("v"), "717170003") == "717170003"
    assert one(spark, strip_decimal_suffix("v"), None) is None


def test_boolean_and_trim(spark):
    assert one(spark, parse_boolean("v"), "TRUE") is True
    assert one(spark, parse_boolean("v"), "false") is False
    assert one(spark, parse_boolean("v"), "yes") is None
    assert one(spark, trim_unicode("v"), "\t c180000zmk  ") == "c180000zmk"


@pytest.mark.parametrize(
    "parts, bbl",
    [(("1", "402", "1"), "1004020001"), (("5", "1234567", "12345"), "5123451234"), ((None, "1", "1"), None)],
)
def test_build_bbl(spark, parts, bbl):
    df = spark.createDataFrame([parts], "b string, k string, l string")
    assert df.select(build_bbl("b", "k", "l").alias("r")).first()["r"] == bbl


def test_text_that_only_resembles_a_value_gives_null(spark):
    from zoneweave.functions.text import parse_double, parse_integer, parse_timestamp

    rows = [("12:30:00",), ("1.5d",), ("5.0000000001",), ("5.00",), ("NaN",)]
    df = spark.createDataFrame(rows, "t string").select(
        "t", parse_integer("t").alias("i"), parse_double("t").alias("d"), parse_timestamp("t").alias("ts")
    )
    got = {r.t: (r.i, r.d, r.ts) for r in df.collect()}
    assert got["12:30:00"] == got["1.5d"] == got["NaN"] == (None, None, None)
    assert got["5.0000000001"] == (None, 5.0000000001, None)
    assert got["5.00"] == (5, 5.0, None)
