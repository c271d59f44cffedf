"""Tax-lot keys (BBL: borough 1 digit, block 5, lot 4)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zoneweave.functions.text import col_of


def build_bbl(borough: str | Column, block: str | Column, lot: str | Column) -> Column:
    """Borough, block left-padded with '0' to 5 and lot to 4 characters.

    Longer parts are cut to 5 and 4 characters; any NULL part gives NULL.
    """
    return F.concat(
        col_of(borough).cast("string"),
        F.lpad(col_of(block).cast("string"), 5, "0"),
        F.lpad(col_of(lot).cast("string"), 4, "0"),
    )
