"""Batch analytics over the crawl feed, and the catalogue refresh from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.operators import snapshots as S
from gamelens.operators.sequences import runs_in_order
from gamelens.plans.features import genre_rows
from gamelens.sources.tables import read_listings, read_snapshots
from gamelens.workspace import job_folder

MEASURES = ["positive_ratings", "negative_ratings", "average_playtime", "median_playtime", "owners", "price"]

_DISTINCT_KEYED_SQL = "SELECT DISTINCT * FROM listing_snapshots WHERE appid IS NOT NULL"


def rating_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in rating counts between consecutive crawls of each listing."""
    snaps = read_snapshots(spark, data_dir).select("snapshot_id", "appid", "crawled_at", "positive_ratings", "negative_ratings")
    lagged = S.with_previous(snaps, ["snapshot_id", "positive_ratings", "negative_ratings"])
    return lagged.where(F.col("prev_snapshot_id").isNotNull()).select(
        "snapshot_id", "appid", "crawled_at",
        (F.col("positive_ratings") - F.col("prev_positive_ratings")).alias("positive_delta"),
        (F.col("negative_ratings") - F.col("prev_negative_ratings")).alias("negative_delta"),
    )


RATING_DELTAS_SQL = f"""
WITH d AS ({_DISTINCT_KEYED_SQL}),
w AS (
  SELECT snapshot_id, appid, crawled_at,
         positive_ratings - lag(positive_ratings) OVER o AS positive_delta,
         negative_ratings - lag(negative_ratings) OVER o AS negative_delta,
         lag(snapshot_id) OVER o AS prev_id
  FROM d WINDOW o AS (PARTITION BY appid ORDER BY crawled_at, snapshot_id))
SELECT snapshot_id, appid, crawled_at, positive_delta, negative_delta FROM w WHERE prev_id IS NOT NULL
"""


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawls whose price differs from the listing's previous crawl."""
    snaps = read_snapshots(spark, data_dir).select("snapshot_id", "appid", "crawled_at", "price")
    lagged = S.with_previous(snaps, ["snapshot_id", "price"])
    return lagged.where(S.changed(F.col("prev_price"), F.col("price"), numeric=True)).select(
        "snapshot_id", "appid", "crawled_at", F.col("prev_price").alias("old_price"), F.col("price").alias("new_price")
    )


PRICE_CHANGE_EVENTS_SQL = f"""
WITH d AS ({_DISTINCT_KEYED_SQL}),
w AS (
  SELECT snapshot_id, appid, crawled_at, lag(price) OVER o AS old_price, price AS new_price
  FROM d WINDOW o AS (PARTITION BY appid ORDER BY crawled_at, snapshot_id))
SELECT * FROM w
WHERE old_price IS NOT NULL AND new_price IS NOT NULL AND NOT isnan(old_price) AND NOT isnan(new_price)
  AND old_price <> new_price
"""


def owners_band_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawls whose owner range text differs from the listing's previous crawl."""
    snaps = read_snapshots(spark, data_dir).select("snapshot_id", "appid", "crawled_at", "owners")
    lagged = S.with_previous(snaps, ["snapshot_id", "owners"])
    return lagged.where(S.changed(F.col("prev_owners"), F.col("owners"))).select(
        "snapshot_id", "appid", "crawled_at", F.col("prev_owners").alias("old_owners"), F.col("owners").alias("new_owners")
    )


OWNERS_BAND_CHANGES_SQL = f"""
WITH d AS ({_DISTINCT_KEYED_SQL}),
w AS (
  SELECT snapshot_id, appid, crawled_at, lag(owners) OVER o AS old_owners, owners AS new_owners
  FROM d WINDOW o AS (PARTITION BY appid ORDER BY crawled_at, snapshot_id))
SELECT * FROM w WHERE old_owners IS NOT NULL AND new_owners IS NOT NULL AND old_owners <> new_owners
"""


def price_history(crawls: DataFrame) -> DataFrame:
    """Every period in which a listing's crawls show one price, numbered in time order.

    Crawls without an appid or a price are passed over and do not break a period.
    """
    priced = crawls.where(F.col("appid").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price")).select(
        "snapshot_id", "appid", "crawled_at", F.when(F.col("price") == 0, 0.0).otherwise(F.col("price")).alias("price")
    )
    periods = runs_in_order(S.distinct_snapshots(priced), "appid", S.ORDER, "price")
    following = periods.select("appid", (F.col("position") - 1).alias("position"), F.col("start").alias("next_crawled_at"))
    return periods.join(following, ["appid", "position"], "left").select(
        "appid", "position", "price", F.col("start").alias("first_crawled_at"), F.col("end").alias("last_crawled_at"),
        "next_crawled_at", F.col("rows").alias("crawls"),
    )


def price_history_by_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's successive prices, to measure how long and how deep its sales are."""
    return price_history(read_snapshots(spark, data_dir))


PRICE_HISTORY_BY_LISTING_SQL = """
WITH d AS (SELECT DISTINCT snapshot_id, appid, crawled_at, price FROM listing_snapshots
           WHERE appid IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)),
c AS (SELECT *, CASE WHEN price = lag(price) OVER o THEN 0 ELSE 1 END AS opens
      FROM d WINDOW o AS (PARTITION BY appid ORDER BY crawled_at, snapshot_id)),
p AS (SELECT *, sum(opens) OVER (PARTITION BY appid ORDER BY crawled_at, snapshot_id) AS position FROM c),
g AS (SELECT appid, CAST(position AS BIGINT) AS position, min(price) AS price, min(crawled_at) AS first_crawled_at,
             max(crawled_at) AS last_crawled_at, count(*) AS crawls
      FROM p GROUP BY ALL)
SELECT appid, position, price, first_crawled_at, last_crawled_at,
       lead(first_crawled_at) OVER (PARTITION BY appid ORDER BY position) AS next_crawled_at, crawls
FROM g
"""


def genre_rating_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres by the positive ratings their games gained between their first and last crawl."""
    crawls = read_snapshots(spark, data_dir).where("appid is not null and positive_ratings is not null")
    order = F.struct("crawled_at", "snapshot_id")
    growth = F.max_by("positive_ratings", order) - F.min_by("positive_ratings", order)
    games = crawls.groupBy("appid").agg(growth.alias("growth"))
    genres = genre_rows(read_listings(spark, data_dir), keep=("appid",)).distinct()
    by_genre = genres.join(games, "appid").groupBy("genre").agg(F.count("*").alias("games"), F.sum("growth").alias("growth"))
    return by_genre.orderBy(F.desc("growth"), "genre")


GENRE_RATING_GROWTH_SQL = """
WITH games AS (
  SELECT appid, arg_max(positive_ratings, (crawled_at, snapshot_id)) - arg_min(positive_ratings, (crawled_at, snapshot_id)) AS growth
  FROM listing_snapshots WHERE appid IS NOT NULL AND positive_ratings IS NOT NULL GROUP BY appid),
genres AS (
  SELECT DISTINCT appid, t.genre FROM listings, unnest(list_filter(string_split(lower(genres), ';'), lambda x: x <> '')) AS t(genre))
SELECT genre, count(*) AS games, CAST(sum(growth) AS BIGINT) AS growth
FROM genres JOIN games USING (appid) GROUP BY genre ORDER BY growth DESC, genre
"""


def crawl_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games that only the catalogue or only the crawl feed knows."""
    listed = read_listings(spark, data_dir).where("appid is not null").select("appid", F.lit(True).alias("listed")).distinct()
    crawled = read_snapshots(spark, data_dir).where("appid is not null").groupBy("appid").agg(
        F.count_distinct("snapshot_id").alias("crawls"), F.max("crawled_at").alias("last_crawled_at")
    )
    both = listed.join(crawled, "appid", "full").where("listed is null or crawls is null")
    missing_from = F.when(F.col("listed"), "feed").otherwise("catalogue")
    return both.select("appid", missing_from.alias("missing_from"), F.coalesce("crawls", F.lit(0)).alias("crawls"), "last_crawled_at")


CRAWL_COVERAGE_GAPS_SQL = """
WITH crawled AS (
  SELECT appid, count(DISTINCT snapshot_id) AS crawls, max(crawled_at) AS last_crawled_at
  FROM listing_snapshots WHERE appid IS NOT NULL GROUP BY appid),
listed AS (SELECT DISTINCT appid FROM listings WHERE appid IS NOT NULL)
SELECT appid, 'feed' AS missing_from, 0 AS crawls, NULL AS last_crawled_at FROM listed WHERE appid NOT IN (SELECT appid FROM crawled)
UNION ALL
SELECT appid, 'catalogue', crawls, last_crawled_at FROM crawled WHERE appid NOT IN (SELECT appid FROM listed)
"""


def daily_rating_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing and UTC day: first and last positive count and the growth between."""
    snaps = read_snapshots(spark, data_dir).where(
        F.col("appid").isNotNull() & F.col("positive_ratings").isNotNull()
    ).select("snapshot_id", "appid", "crawled_at", "positive_ratings")
    crawls = S.distinct_snapshots(snaps).withColumn("day", S.utc_day("crawled_at"))
    point = F.struct("crawled_at", "snapshot_id", "positive_ratings")
    daily = crawls.groupBy("appid", "day").agg(
        F.count(F.lit(1)).alias("crawls"),
        F.min(point).alias("first"),
        F.max(point).alias("last"),
    )
    return daily.select(
        "appid", "day", "crawls",
        F.col("first.positive_ratings").alias("first_positive"),
        F.col("last.positive_ratings").alias("last_positive"),
        (F.col("last.positive_ratings") - F.col("first.positive_ratings")).alias("growth"),
    )


DAILY_RATING_GROWTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM listing_snapshots WHERE appid IS NOT NULL AND positive_ratings IS NOT NULL)
SELECT appid, CAST(timezone('UTC', crawled_at) AS DATE) AS day, count(*) AS crawls,
       first(positive_ratings ORDER BY crawled_at, snapshot_id) AS first_positive,
       last(positive_ratings ORDER BY crawled_at, snapshot_id) AS last_positive,
       last(positive_ratings ORDER BY crawled_at, snapshot_id) - first(positive_ratings ORDER BY crawled_at, snapshot_id) AS growth
FROM d GROUP BY appid, day
"""


def refreshed_catalog(listings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Listings with each game's latest crawled figures (a null figure keeps the listing's)."""
    latest = S.latest_per_key(snapshots.select("appid", "crawled_at", "snapshot_id", *MEASURES), "appid")
    return S.refresh(listings, latest, MEASURES)


def catalog_refresh_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the refreshed listings table to the job folder and return it."""
    out = f"{job_folder(spark, 'catalog_refresh_merge', data_dir)}/listings"
    refreshed_catalog(read_listings(spark, data_dir), read_snapshots(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


_LATEST_SQL = """
SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY appid ORDER BY crawled_at DESC, snapshot_id DESC) AS r
  FROM listing_snapshots WHERE appid IS NOT NULL) WHERE r = 1
"""

CATALOG_REFRESH_MERGE_SQL = f"""
WITH s AS ({_LATEST_SQL})
SELECT l.appid, l.name, l.release_date, l.english, l.developer, l.publisher, l.platforms, l.required_age,
       l.categories, l.genres, l.steamspy_tags, l.achievements,
       coalesce(s.positive_ratings, l.positive_ratings) AS positive_ratings,
       coalesce(s.negative_ratings, l.negative_ratings) AS negative_ratings,
       coalesce(s.average_playtime, l.average_playtime) AS average_playtime,
       coalesce(s.median_playtime, l.median_playtime) AS median_playtime,
       coalesce(s.owners, l.owners) AS owners,
       coalesce(s.price, l.price) AS price
FROM listings l LEFT JOIN s ON l.appid = s.appid
"""


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appids held by two or more listings: rows, distinct names and distinct versions.

    Three grouped aggregations, each combined map-side: whole rows, then (appid,
    name), then appid.  Grouping treats null as a value and normalises NaN.
    """
    listings = read_listings(spark, data_dir).where(F.col("appid").isNotNull())
    versions = listings.groupBy(*listings.columns).agg(F.count(F.lit(1)).alias("n"))
    names = versions.groupBy("appid", "name").agg(F.count(F.lit(1)).alias("v"), F.sum("n").alias("n"))
    per_app = names.groupBy("appid").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("names"), F.sum("v").alias("versions")
    )
    return per_app.where(F.col("rows") > 1).select(
        "appid", F.col("rows").cast("long"), F.col("names").cast("long"), F.col("versions").cast("long")
    )


DUPLICATE_LISTINGS_SQL = """
WITH v AS (SELECT appid, name, count(*) AS n FROM listings WHERE appid IS NOT NULL GROUP BY ALL),
d AS (SELECT DISTINCT * FROM listings WHERE appid IS NOT NULL),
dv AS (SELECT appid, count(*) AS versions FROM d GROUP BY appid),
a AS (SELECT appid, CAST(sum(n) AS BIGINT) AS rows, count(*) AS names FROM v GROUP BY appid)
SELECT a.appid, a.rows, a.names, dv.versions FROM a JOIN dv USING (appid) WHERE a.rows > 1
"""


def refreshed_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen catalogue reports over the listings refreshed with each game's
    latest crawl, saved as CSV folders under the job folder; one row per report."""
    from gamelens.plans.reports import run_reports

    refreshed = refreshed_catalog(read_listings(spark, data_dir), read_snapshots(spark, data_dir))
    return run_reports(refreshed, job_folder(spark, "refreshed_report_suite", data_dir))


def _refreshed_suite_sql() -> str:
    from gamelens.plans.reports import REPORT_SUITE_SQL

    body = REPORT_SUITE_SQL.replace("listings", "refreshed")
    return f"WITH refreshed AS ({CATALOG_REFRESH_MERGE_SQL})\n{body}"


REFRESHED_REPORT_SUITE_SQL = _refreshed_suite_sql()
