"""Owner ranges written as ``low-high`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly two whole numbers joined by one '-'.
RANGE_PATTERN = r"\A([0-9]+)-([0-9]+)\z"


def _size(digits: Column) -> Column:
    """A whole number of any length as a value that sorts by size."""
    plain = F.regexp_replace(digits, r"\A0+", "")
    return F.struct(F.length(plain).alias("length"), plain.alias("digits"))


def range_bounds(c) -> tuple[Column, Column]:
    """(low, high), which sort like the numbers; both null unless the text is exactly ``digits-digits``."""
    col = F.col(c) if isinstance(c, str) else c
    ok = col.rlike(RANGE_PATTERN)
    low, high = (F.when(ok, _size(F.regexp_extract(col, RANGE_PATTERN, i))) for i in (1, 2))
    return low, high
