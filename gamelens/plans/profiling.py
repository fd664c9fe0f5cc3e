"""Profiles and audits of the listings, before and after cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.operators import cleaning as C
from gamelens.operators import profiling as P
from gamelens.plans.cleaning import CLEAN_CATALOG_SQL, RULES
from gamelens.schema import LISTING_COLUMNS
from gamelens.sources.tables import read_listings


def describe_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min and max of every listings column."""
    return P.describe_columns(read_listings(spark, data_dir).select(*LISTING_COLUMNS))


_NUMERIC_COLUMNS = {
    "appid", "english", "required_age", "achievements", "positive_ratings",
    "negative_ratings", "average_playtime", "median_playtime", "price",
}


def _describe_sql() -> str:
    parts = []
    for c in LISTING_COLUMNS:
        if c in _NUMERIC_COLUMNS:
            parts.append(
                f"SELECT '{c}' AS \"column\", count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
                f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, min(CAST({c} AS DOUBLE)) AS min_number, "
                f"max(CAST({c} AS DOUBLE)) AS max_number, CAST(NULL AS VARCHAR) AS min_text, "
                f"CAST(NULL AS VARCHAR) AS max_text FROM listings"
            )
        else:
            parts.append(
                f"SELECT '{c}', count({c}), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), "
                f"CAST(NULL AS DOUBLE), min({c}), max({c}) FROM listings"
            )
    return "\nUNION ALL ".join(parts)


DESCRIBE_CATALOG_SQL = _describe_sql()


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per listings column, in one scan."""
    return P.null_counts(read_listings(spark, data_dir).select(*LISTING_COLUMNS))


NULL_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) - count({c}) AS null_count FROM listings" for c in LISTING_COLUMNS
)


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playtimes below 0 and above 100000 minutes, in the raw and the cleaned catalogue."""
    listings = read_listings(spark, data_dir)
    lo, hi = RULES.playtime_bounds
    raw = P.out_of_range_counts(listings, RULES.playtime_column, lo, hi)
    clean = P.out_of_range_counts(C.clean_catalog(listings, RULES), RULES.playtime_column, lo, hi)
    return raw.select(F.lit("raw").alias("stage"), "*").unionByName(clean.select(F.lit("clean").alias("stage"), "*"))


OUTLIER_COUNTS_SQL = f"""
SELECT 'raw' AS stage, count(*) FILTER (WHERE average_playtime < 0) AS below,
       count(*) FILTER (WHERE average_playtime > 100000) AS above
FROM listings
UNION ALL
SELECT 'clean', count(*) FILTER (WHERE average_playtime < 0), count(*) FILTER (WHERE average_playtime > 100000)
FROM ({CLEAN_CATALOG_SQL})
"""


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum and maximum price of the cleaned catalogue."""
    return P.value_summary(C.clean_catalog(read_listings(spark, data_dir), RULES), RULES.price_column)


PRICE_SUMMARY_SQL = f"""
SELECT avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM ({CLEAN_CATALOG_SQL})
"""


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column before and after cleaning."""
    listings = read_listings(spark, data_dir).select(*LISTING_COLUMNS)
    cleaned = C.clean_catalog(listings, RULES)
    return P.null_audit(listings, cleaned, LISTING_COLUMNS)


NULL_AUDIT_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", (SELECT count(*) - count({c}) FROM listings) AS nulls_before, "
    f"(SELECT count(*) - count({c}) FROM ({CLEAN_CATALOG_SQL})) AS nulls_after"
    for c in LISTING_COLUMNS
)
