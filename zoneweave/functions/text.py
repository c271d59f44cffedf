"""Text cleanup and typed parsing of raw CRM text, as built-in Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space at either end of a string.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_decimal_suffix(c: str | Column) -> Column:
    """Text before the first '.', so '717170003.0' gives '717170003'; NULL stays NULL."""
    return F.substring_index(col_of(c), ".", 1)


def trim_unicode(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind, tabs and no-break spaces included."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def parse_integer(c: str | Column) -> Column:
    """Integer text to bigint: '3012340056.0' gives 3012340056, '0012345' gives 12345.

    A fraction must be all zeros. Text that is not an integer gives NULL, never an error.
    """
    text = F.trim(col_of(c))
    return F.when(text.rlike(r"^[-+]?\d+(\.0*)?$"), F.substring_index(text, ".", 1).try_cast("bigint"))


def parse_double(c: str | Column) -> Column:
    """Number text to double; anything else gives NULL."""
    text = F.trim(col_of(c))
    # The cast alone would also take '1.5d' and 'NaN'.
    return F.when(text.rlike(r"^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$"), text.try_cast("double"))


def parse_boolean(c: str | Column) -> Column:
    """'true'/'false' in any case to boolean; anything else gives NULL."""
    t = F.lower(F.trim(col_of(c)))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def parse_timestamp(c: str | Column) -> Column:
    """ISO timestamp text to a timestamp in the session zone (UTC); bad text gives NULL."""
    text = F.trim(col_of(c))
    # The cast alone would read a time without a date as today's.
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}([T ]|$)"), text.try_cast("timestamp"))


def integer_text(c: str | Column) -> Column:
    """Integer text in canonical form, so a key stored as '3012340056.0' compares equal to '3012340056'."""
    return parse_integer(c).cast("string")
