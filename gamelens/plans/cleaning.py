"""Cleaning steps and derived measures over the listings, one job per step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamelens.operators import cleaning as C
from gamelens.operators import measures as M
from gamelens.schema import CleaningRules
from gamelens.sources.tables import read_listings

RULES = CleaningRules()

# The surviving copy of each (appid, name): the smallest row, columns compared in
# table order with nulls first.
DEDUPED_LISTINGS_SQL = """
SELECT * EXCLUDE (copy_rank) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY appid, name
    ORDER BY release_date NULLS FIRST, english NULLS FIRST, developer NULLS FIRST,
             publisher NULLS FIRST, platforms NULLS FIRST, required_age NULLS FIRST,
             categories NULLS FIRST, genres NULLS FIRST, steamspy_tags NULLS FIRST,
             achievements NULLS FIRST, positive_ratings NULLS FIRST, negative_ratings NULLS FIRST,
             average_playtime NULLS FIRST, median_playtime NULLS FIRST, owners NULLS FIRST,
             price NULLS FIRST) AS copy_rank
  FROM listings)
WHERE copy_rank = 1
"""

# Release year: only a real calendar date written exactly yyyy-MM-dd.
_YEAR_SQL = """CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
     THEN CAST(year(try_strptime(release_date, '%Y-%m-%d')) AS INTEGER) END"""

CLEAN_CATALOG_SQL = f"""
WITH d AS ({DEDUPED_LISTINGS_SQL}),
c AS (
  SELECT appid, name, release_date, english,
         coalesce(developer, 'Unknown') AS developer,
         coalesce(publisher, 'Unknown') AS publisher,
         coalesce(platforms, 'windows') AS platforms,
         coalesce(required_age, 0) AS required_age,
         categories, genres, steamspy_tags, achievements,
         CASE WHEN positive_ratings BETWEEN -2147483648 AND 2147483647
              THEN CAST(positive_ratings AS INTEGER) ELSE 0 END AS positive_ratings,
         CASE WHEN negative_ratings BETWEEN -2147483648 AND 2147483647
              THEN CAST(negative_ratings AS INTEGER) ELSE 0 END AS negative_ratings,
         CASE WHEN average_playtime > 100000 THEN CAST(100000 AS DOUBLE)
              WHEN average_playtime < 0 THEN CAST(0 AS DOUBLE)
              ELSE CAST(average_playtime AS DOUBLE) END AS average_playtime,
         median_playtime, owners,
         CASE WHEN price >= 0 THEN price ELSE CAST(0 AS DOUBLE) END AS price,
         {_YEAR_SQL} AS release_year
  FROM d
  WHERE appid IS NOT NULL AND name IS NOT NULL)
SELECT * FROM c WHERE release_year BETWEEN 1990 AND 2023
"""


def dedupe_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One listing per (appid, name) pair; null keys compare equal."""
    return C.dedupe(read_listings(spark, data_dir), RULES.keys)


DEDUPE_KEYS_SQL = DEDUPED_LISTINGS_SQL


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that have both an appid and a name."""
    return C.drop_missing(read_listings(spark, data_dir), RULES.keys)


DROP_NULL_KEYS_SQL = "SELECT * FROM listings WHERE appid IS NOT NULL AND name IS NOT NULL"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with no null in any column and no NaN price."""
    return C.drop_missing(read_listings(spark, data_dir))


DROP_INCOMPLETE_SQL = """
SELECT * FROM listings
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(price)
"""


def fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """A missing required age becomes 0."""
    return C.fill_missing(read_listings(spark, data_dir), RULES.numeric_defaults)


FILL_NUMERIC_SQL = "SELECT * REPLACE (coalesce(required_age, 0) AS required_age) FROM listings"


def fill_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """A missing developer or publisher becomes 'Unknown'."""
    return C.fill_missing(read_listings(spark, data_dir), RULES.text_defaults)


FILL_TEXT_SQL = """
SELECT * REPLACE (coalesce(developer, 'Unknown') AS developer, coalesce(publisher, 'Unknown') AS publisher)
FROM listings
"""


def coerce_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both rating counts as 32-bit ints; missing or out-of-range values become 0."""
    return C.coerce_int(read_listings(spark, data_dir), RULES.rating_columns)


COERCE_RATINGS_SQL = """
SELECT * REPLACE (
  CASE WHEN positive_ratings BETWEEN -2147483648 AND 2147483647 THEN CAST(positive_ratings AS INTEGER) ELSE 0 END AS positive_ratings,
  CASE WHEN negative_ratings BETWEEN -2147483648 AND 2147483647 THEN CAST(negative_ratings AS INTEGER) ELSE 0 END AS negative_ratings)
FROM listings
"""


def sanitize_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative or missing prices become 0.0; NaN is kept."""
    return C.non_negative(read_listings(spark, data_dir), RULES.price_column)


SANITIZE_PRICE_SQL = """
SELECT * REPLACE (CASE WHEN price >= 0 THEN price ELSE CAST(0 AS DOUBLE) END AS price) FROM listings
"""


def clamp_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average playtime clamped to [0, 100000] minutes, as a double."""
    lo, hi = RULES.playtime_bounds
    return C.clamp(read_listings(spark, data_dir), RULES.playtime_column, lo, hi)


CLAMP_PLAYTIME_SQL = """
SELECT * REPLACE (
  CASE WHEN average_playtime > 100000 THEN CAST(100000 AS DOUBLE)
       WHEN average_playtime < 0 THEN CAST(0 AS DOUBLE)
       ELSE CAST(average_playtime AS DOUBLE) END AS average_playtime)
FROM listings
"""


def parse_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds release_year from a strictly parsed yyyy-MM-dd release date."""
    return C.with_year(read_listings(spark, data_dir))


PARSE_RELEASE_YEAR_SQL = f"SELECT *, {_YEAR_SQL} AS release_year FROM listings"


def filter_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings released from 1990 to 2023 inclusive."""
    lo, hi = RULES.year_bounds
    return C.keep_between(C.with_year(read_listings(spark, data_dir)), RULES.year_column, lo, hi)


FILTER_YEAR_RANGE_SQL = f"""
SELECT * FROM (SELECT *, {_YEAR_SQL} AS release_year FROM listings)
WHERE release_year BETWEEN 1990 AND 2023
"""


def default_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """A missing platforms list becomes 'windows'."""
    return C.fill_missing(read_listings(spark, data_dir), RULES.platform_default)


DEFAULT_PLATFORM_SQL = "SELECT * REPLACE (coalesce(platforms, 'windows') AS platforms) FROM listings"


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cleaning chain over the listings."""
    return C.clean_catalog(read_listings(spark, data_dir), RULES)


# --- derived measures ---------------------------------------------------------------

_KEYS = ("appid", "name")


def total_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """positive + negative ratings per listing."""
    df = read_listings(spark, data_dir).select(*_KEYS, "positive_ratings", "negative_ratings")
    return M.with_total(df)


TOTAL_RATINGS_SQL = """
SELECT appid, name, positive_ratings, negative_ratings, positive_ratings + negative_ratings AS total_ratings
FROM listings
"""


def positive_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of positive ratings among all ratings per listing."""
    df = read_listings(spark, data_dir).select(*_KEYS, "positive_ratings", "negative_ratings")
    return M.with_share(df)


POSITIVE_SHARE_SQL = """
SELECT appid, name, positive_ratings, negative_ratings,
       CAST(positive_ratings AS DOUBLE) / NULLIF(positive_ratings + negative_ratings, 0) AS rating_ratio
FROM listings
"""


def rating_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """One of six rating tiers per listing, by its positive share."""
    df = M.with_tier(M.with_share(read_listings(spark, data_dir)))
    return df.select(*_KEYS, "rating_ratio", "rating_category")


RATING_CATEGORY_SQL = """
WITH s AS (
  SELECT appid, name,
         CAST(positive_ratings AS DOUBLE) / NULLIF(positive_ratings + negative_ratings, 0) AS rating_ratio
  FROM listings)
SELECT appid, name, rating_ratio,
       CASE WHEN rating_ratio >= 0.95 THEN '好评如潮' WHEN rating_ratio >= 0.80 THEN '特别好评'
            WHEN rating_ratio >= 0.70 THEN '多半好评' WHEN rating_ratio >= 0.40 THEN '褒贬不一'
            WHEN rating_ratio >= 0.20 THEN '多半差评' ELSE '差评如潮' END AS rating_category
FROM s
"""


def popularity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when a listing has over ten positive ratings per negative one, else 0."""
    df = read_listings(spark, data_dir).select(*_KEYS, "positive_ratings", "negative_ratings")
    return M.with_popularity_label(df)


POPULARITY_LABEL_SQL = """
SELECT appid, name, positive_ratings, negative_ratings,
       CAST(coalesce(CAST(positive_ratings AS DOUBLE) / NULLIF(negative_ratings, 0) > 10, false) AS INTEGER) AS label
FROM listings
"""


def cast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """price and achievements as doubles, for modelling."""
    df = read_listings(spark, data_dir).select(*_KEYS, "price", "achievements")
    return M.to_double(df, ["price", "achievements"])


CAST_FEATURES_SQL = """
SELECT appid, name, CAST(price AS DOUBLE) AS price, CAST(achievements AS DOUBLE) AS achievements FROM listings
"""
