"""Approximate catalogue and feed statistics for very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamelens.operators import sketches as K
from gamelens.operators.reports import explode_tokens
from gamelens.operators.snapshots import utc_day
from gamelens.plans.features import genre_rows
from gamelens.sources.tables import read_listings, read_snapshots

PRICE_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct developer names."""
    return K.approx_distinct(read_listings(spark, data_dir), "developer", "developers")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated price quartiles and the 90th and 99th percentiles."""
    return K.approx_quantiles(read_listings(spark, data_dir), "price", PRICE_QUANTILES, "price")


def approx_playtime_median_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median average playtime per lower-case genre."""
    rows = genre_rows(read_listings(spark, data_dir), keep=("average_playtime",))
    return K.approx_group_median(rows, "genre", "average_playtime", "median_playtime")


def approx_top_tags(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Estimated twenty most frequent user tags with their counts."""
    tags = explode_tokens(read_listings(spark, data_dir), "steamspy_tags", "tag")
    return K.approx_top_items(tags, "tag", k, "tag")


def approx_daily_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listings crawled per UTC day."""
    crawls = read_snapshots(spark, data_dir).select(utc_day("crawled_at").alias("day"), "appid")
    return K.approx_distinct(crawls, "appid", "listings", by=("day",))
