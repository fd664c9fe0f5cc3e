"""Strict parsing of release dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd with exactly four, two and two ASCII digits and nothing around them.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """The date when the whole text is a real calendar date in ``fmt``, else null.

    The shape check keeps one-digit months, padded text and signed years out; the
    strict parser rejects impossible dates such as 2019-02-30.
    """
    col = F.col(c) if isinstance(c, str) else c
    parsed = F.try_to_date(col, fmt)
    if fmt == "yyyy-MM-dd":
        return F.when(col.rlike(ISO_DATE_PATTERN), parsed)
    return parsed


def release_year(c, fmt: str = "yyyy-MM-dd") -> Column:
    return F.year(strict_date(c, fmt)).cast("int")


def leading_chars(c, n: int = 4) -> Column:
    """First ``n`` characters, with no validation ('TBA' stays 'TBA')."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring(col, 1, n)
