"""Descriptive reports over the catalogue.

Counting reports aggregate with partial (map-side) aggregation, so a hot key such as
one studio owning a large share of the rows is combined inside each task before the
shuffle.  Sorting happens only on aggregated results; top-k uses a bounded
``TakeOrderedAndProject`` rather than a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.functions.bands import band
from gamelens.functions.dates import leading_chars
from gamelens.functions.owners import range_bounds
from gamelens.functions.ratings import ratio, ratio_or
from gamelens.functions.tokens import LIST_SEPARATOR, split_tokens
from gamelens.schema import NO_NEGATIVE_EFFICIENCY, PRICE_EDGES, PRICE_LABELS


def explode_tokens(df: DataFrame, col: str, out: str, sep: str = LIST_SEPARATOR, keep=()) -> DataFrame:
    """One row per token of ``col`` (exact text, empty tokens kept); null lists give none."""
    return df.select(*keep, F.explode(split_tokens(col, sep)).alias(out))


def tag_counts(df: DataFrame, col: str, out: str, sep: str = LIST_SEPARATOR) -> DataFrame:
    """Occurrences of each token of a list column, most common first, ties by token."""
    return (
        explode_tokens(df, col, out, sep)
        .groupBy(out)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last(out))
    )


def tag_mean(df: DataFrame, col: str, value: str, out: str, key_out: str, sep: str = LIST_SEPARATOR) -> DataFrame:
    """Mean of ``value`` over every token occurrence of ``col``, highest first."""
    return (
        explode_tokens(df, col, key_out, sep, keep=(value,))
        .groupBy(key_out)
        .agg(F.avg(value).alias(out))
        .orderBy(F.desc_nulls_last(out), F.asc_nulls_last(key_out))
    )


def band_counts(
    df: DataFrame,
    col: str = "price",
    out: str = "price_range",
    edges=PRICE_EDGES,
    labels=PRICE_LABELS,
    null_label: str | None = None,
) -> DataFrame:
    """Rows per band of ``col``; only non-empty bands appear."""
    return (
        df.select(band(col, edges, labels, null_label).alias(out))
        .groupBy(out)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def group_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per exact value of ``key`` (null is a group), most rows first."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last(key))
    )


def group_mean(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Mean of the non-null ``value`` per exact ``key``, highest first, nulls last."""
    return (
        df.groupBy(key)
        .agg(F.avg(value).alias(out))
        .orderBy(F.desc_nulls_last(out), F.asc_nulls_last(key))
    )


def year_counts(df: DataFrame, col: str = "release_date", out: str = "year", width: int = 4) -> DataFrame:
    """Rows per leading ``width`` characters of ``col``, unvalidated; null is a group."""
    return (
        df.select(leading_chars(col, width).alias(out))
        .groupBy(out)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last(out))
    )


def with_ratio(
    df: DataFrame,
    num: str,
    den: str,
    out: str,
    on_zero: float | None = None,
    keep=("name",),
) -> DataFrame:
    """``keep`` columns, both operands and ``num / den``.

    Without ``on_zero`` the ratio is null for a zero divisor; with it, a zero divisor
    gives ``on_zero`` whatever the numerator is.
    """
    value = ratio(num, den) if on_zero is None else ratio_or(num, den, on_zero)
    return df.select(*keep, num, den, value.alias(out))


def top_by_range(
    df: DataFrame,
    col: str = "owners",
    k: int = 10,
    order: str = "text",
    cols=("name", "owners"),
    tie: str = "name",
) -> DataFrame:
    """The ``k`` rows with the greatest ``low-high`` range.

    ``order="text"`` compares the text code point by code point; ``"numeric"``
    compares the parsed lower and then upper bound, with unparsable values last.
    Remaining ties go to ``tie`` ascending, nulls last.
    """
    if order == "text":
        keys = [F.desc_nulls_last(col)]
    elif order == "numeric":
        low, high = range_bounds(col)
        keys = [low.desc_nulls_last(), high.desc_nulls_last()]
    else:
        raise ValueError(f"unknown order {order!r}")
    return df.orderBy(*keys, F.asc_nulls_last(tie)).limit(k).select(*cols)


def flagged(df: DataFrame, flag: str = "english", value=1, cols=("name",)) -> DataFrame:
    """``cols`` of the rows whose ``flag`` equals ``value``; null flags are left out."""
    return df.where(F.col(flag) == F.lit(value)).select(*cols)


def owner_playtime(df: DataFrame) -> DataFrame:
    return df.select("name", "owners", "average_playtime")


def achievement_ratings(df: DataFrame) -> DataFrame:
    return df.select("name", "achievements", "positive_ratings", "negative_ratings")


def rating_ratio(df: DataFrame) -> DataFrame:
    """positive / negative per game; null without negative ratings."""
    return with_ratio(df, "positive_ratings", "negative_ratings", "ratio")


def rating_efficiency(df: DataFrame, on_zero: float = NO_NEGATIVE_EFFICIENCY) -> DataFrame:
    """positive / negative per game, ``on_zero`` without negative ratings."""
    return with_ratio(df, "positive_ratings", "negative_ratings", "efficiency", on_zero=on_zero)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a report in its order (a bounded top-k, not a full sort)."""
    return df.limit(n)
