"""Dates written in the mixed formats of the CRM export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zoneweave.functions.text import col_of, trim_unicode

# 'YYYY-MM-DD', optionally 'T' or a space and a time with fraction and zone.
ISO_DATE = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ]\d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?)?$"
)
# 'M/D/YYYY' or 'M/D/YY', optionally a space and a time.
US_DATE = (
    r"^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})"
    r"(?: \d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d+)?)?(?: ?[AaPp][Mm])?)?$"
)


def parse_mixed_date(c: str | Column, century: int = 2000, strict: bool = True) -> Column:
    """Parse mixed-format date text down to a date, without any zone shift.

    ISO text gives the date as written (``2020-01-01T23:00:00-05:00`` is 2020-01-01).
    Slash dates are month first, and a two-digit year means ``century + YY``.
    NULL stays NULL. Other text fails the job when ``strict``, else gives NULL.
    """
    t = trim_unicode(col_of(c))
    iso = F.make_date(
        F.regexp_extract(t, ISO_DATE, 1).cast("int"),
        F.regexp_extract(t, ISO_DATE, 2).cast("int"),
        F.regexp_extract(t, ISO_DATE, 3).cast("int"),
    )
    y = F.regexp_extract(t, US_DATE, 3)
    year = F.when(F.length(y) == 2, F.lit(century) + y.cast("int")).otherwise(y.cast("int"))
    us = F.make_date(
        year,
        F.regexp_extract(t, US_DATE, 1).cast("int"),
        F.regexp_extract(t, US_DATE, 2).cast("int"),
    )
    parsed = F.when(t.rlike(ISO_DATE), iso).when(t.rlike(US_DATE), us)
    if not strict:
        return F.when(t.rlike(ISO_DATE) | t.rlike(US_DATE), parsed)
    return F.when(
        col_of(c).isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparsable date: "), col_of(c))).cast("date"),
    ).otherwise(parsed)


def iso_year(c: str | Column) -> Column:
    """ISO 8601 week-numbering year: 2021-01-01 gives 2020 and 2018-12-31 gives 2019."""
    return F.extract(F.lit("YEAROFWEEK"), col_of(c)).cast("int")
