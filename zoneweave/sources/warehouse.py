"""Loading exported text files into tables whose column types follow from the content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?"

# Column types in order of preference, each with the form its text must have as a whole.
# A value must also convert, so 2019-02-30 is no date.
FORMS = {
    "boolean": "(?i)(true|false)",
    "bigint": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "date": _DATE,
    "timestamp": f"{_DATE}[T ]{_TIME}",
}


def fitting_types(column: Column) -> Column:
    """The types of ``FORMS`` that a value fits, as one bit each in their order; NULL for no value."""
    bits = [
        F.when(column.rlike(rf"\A(?:{form})\z") & column.try_cast(kind).isNotNull(), 1 << bit).otherwise(0)
        for bit, (kind, form) in enumerate(FORMS.items())
    ]
    return F.when(column.isNotNull(), sum(bits[1:], bits[0]))


def detect_types(texts: DataFrame) -> list[tuple[str, str, int]]:
    """Name, type and number of values of each column, decided by all rows in one pass.

    The type is the first of ``FORMS`` that every value fits, else string; a column
    without values is string.
    """
    measured = [
        F.struct(F.bit_and(fitting_types(F.col(f"`{name}`"))).alias("fits"), F.count(f"`{name}`").alias("values"))
        for name in texts.columns
    ]
    found = texts.agg(F.array(*measured).alias("columns")).first()["columns"]
    return [
        (name, next((kind for bit, kind in enumerate(FORMS) if (of.fits or 0) >> bit & 1), "string"), of["values"])
        for name, of in zip(texts.columns, found)
    ]


def with_types(texts: DataFrame, types: list[tuple[str, str, int]]) -> DataFrame:
    """The table with each column in its detected type."""
    return texts.select(*[F.col(f"`{name}`").cast(kind).alias(name) for name, kind, _ in types])
