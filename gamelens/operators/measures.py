"""Derived measures added to catalogue rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.functions import ratings
from gamelens.schema import POPULARITY_THRESHOLD, RATING_TIERS, WORST_TIER


def with_total(df: DataFrame, cols=("positive_ratings", "negative_ratings"), out: str = "total_ratings") -> DataFrame:
    return df.withColumn(out, ratings.total(*cols))


def with_share(df: DataFrame, pos: str = "positive_ratings", neg: str = "negative_ratings", out: str = "rating_ratio") -> DataFrame:
    """positive / (positive + negative); null when the total is 0 or a count is null."""
    return df.withColumn(out, ratings.positive_share(pos, neg))


def with_tier(df: DataFrame, col: str = "rating_ratio", out: str = "rating_category", tiers=RATING_TIERS, worst: str = WORST_TIER) -> DataFrame:
    return df.withColumn(out, ratings.tier(col, tiers, worst))


def with_popularity_label(
    df: DataFrame, pos: str = "positive_ratings", neg: str = "negative_ratings", out: str = "label", threshold: float = POPULARITY_THRESHOLD
) -> DataFrame:
    return df.withColumn(out, ratings.popularity_label(pos, neg, threshold))


def to_double(df: DataFrame, cols) -> DataFrame:
    """Cast columns to double; text that is not a number becomes null."""
    return df.withColumns({c: F.col(c).try_cast("double") for c in cols})
