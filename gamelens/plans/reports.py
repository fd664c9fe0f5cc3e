"""The catalogue reports, and the suite that runs and saves all thirteen of them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.functions.ratings import positive_share, tier
from gamelens.operators import reports as R
from gamelens.sources.csv import READ_OPTIONS, write_csv
from gamelens.sources.tables import read_listings
from gamelens.workspace import job_folder


# --- the thirteen reports -----------------------------------------------------------

def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many times each genre token appears, most common first."""
    return R.tag_counts(read_listings(spark, data_dir), "genres", "genre")


GENRE_COUNTS_SQL = """
SELECT t.genre, count(*) AS count
FROM listings, unnest(string_split(listings.genres, ';')) AS t(genre)
GROUP BY t.genre
ORDER BY count DESC, t.genre
"""


def platform_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many times each platform token appears, most common first."""
    return R.tag_counts(read_listings(spark, data_dir), "platforms", "platform")


PLATFORM_COUNTS_SQL = """
SELECT t.platform, count(*) AS count
FROM listings, unnest(string_split(listings.platforms, ';')) AS t(platform)
GROUP BY t.platform
ORDER BY count DESC, t.platform
"""


def rating_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game's positive-to-negative rating ratio."""
    return R.rating_ratio(read_listings(spark, data_dir))


RATING_RATIO_SQL = """
SELECT name, positive_ratings, negative_ratings,
       CAST(positive_ratings AS DOUBLE) / NULLIF(negative_ratings, 0) AS ratio
FROM listings
"""


def price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games per price band: up to 10, above 10 up to 50, everything else."""
    return R.band_counts(read_listings(spark, data_dir))


PRICE_RANGES_SQL = """
SELECT CASE WHEN price <= 10 THEN '0-10' WHEN price <= 50 THEN '10-50' ELSE '50+' END AS price_range,
       count(*) AS count
FROM listings
GROUP BY 1
"""


def developer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games per developer, most prolific first."""
    return R.group_counts(read_listings(spark, data_dir), "developer")


DEVELOPER_COUNTS_SQL = """
SELECT developer, count(*) AS count
FROM listings
GROUP BY developer
ORDER BY count DESC, developer NULLS LAST
"""


def owner_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game's owner range beside its average playtime."""
    return R.owner_playtime(read_listings(spark, data_dir))


OWNER_PLAYTIME_SQL = "SELECT name, owners, average_playtime FROM listings"


def rating_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """positive / negative ratings, or 100000 when a game has no negative ratings."""
    return R.rating_efficiency(read_listings(spark, data_dir))


RATING_EFFICIENCY_SQL = """
SELECT name, positive_ratings, negative_ratings,
       CASE WHEN negative_ratings = 0 THEN CAST(100000 AS DOUBLE)
            ELSE CAST(positive_ratings AS DOUBLE) / negative_ratings END AS efficiency
FROM listings
"""


def release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games per leading four characters of the release date text."""
    return R.year_counts(read_listings(spark, data_dir))


RELEASE_YEARS_SQL = """
SELECT substring(release_date, 1, 4) AS year, count(*) AS count
FROM listings
GROUP BY 1
ORDER BY count DESC, year NULLS LAST
"""


def top_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten games with the greatest owner range, compared as text."""
    return R.top_by_range(read_listings(spark, data_dir), order="text")


TOP_OWNERS_SQL = """
SELECT name, owners FROM listings
ORDER BY owners DESC NULLS LAST, name ASC NULLS LAST
LIMIT 10
"""


def top_owners_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten games with the greatest owner range, compared by its numeric bounds."""
    return R.top_by_range(read_listings(spark, data_dir), order="numeric")


TOP_OWNERS_NUMERIC_SQL = """
WITH b AS (
  SELECT name, owners,
         CASE WHEN regexp_full_match(owners, '[0-9]+-[0-9]+')
              THEN CAST(regexp_extract(owners, '^([0-9]+)-', 1) AS DECIMAL(38,0)) END AS lo,
         CASE WHEN regexp_full_match(owners, '[0-9]+-[0-9]+')
              THEN CAST(regexp_extract(owners, '-([0-9]+)$', 1) AS DECIMAL(38,0)) END AS hi
  FROM listings)
SELECT name, owners FROM b
ORDER BY lo DESC NULLS LAST, hi DESC NULLS LAST, name ASC NULLS LAST
LIMIT 10
"""


def developer_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price per developer, most expensive first."""
    return R.group_mean(read_listings(spark, data_dir), "developer", "price", "avg_price")


DEVELOPER_AVG_PRICE_SQL = """
SELECT developer, avg(price) AS avg_price
FROM listings
GROUP BY developer
ORDER BY avg_price DESC NULLS LAST, developer NULLS LAST
"""


def english_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the games that support English."""
    return R.flagged(read_listings(spark, data_dir))


ENGLISH_GAMES_SQL = "SELECT name FROM listings WHERE english = 1"


def category_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price per store category token, most expensive first."""
    return R.tag_mean(read_listings(spark, data_dir), "categories", "price", "avg_price", "category")


CATEGORY_AVG_PRICE_SQL = """
SELECT t.category, avg(listings.price) AS avg_price
FROM listings, unnest(string_split(listings.categories, ';')) AS t(category)
GROUP BY t.category
ORDER BY avg_price DESC NULLS LAST, t.category
"""


def achievement_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game's number of achievements beside its rating counts."""
    return R.achievement_ratings(read_listings(spark, data_dir))


ACHIEVEMENT_RATINGS_SQL = """
SELECT name, achievements, positive_ratings, negative_ratings FROM listings
"""


# --- further catalogue reports ------------------------------------------------------

def steamspy_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many times each user tag appears, most common first."""
    return R.tag_counts(read_listings(spark, data_dir), "steamspy_tags", "tag")


STEAMSPY_TAG_COUNTS_SQL = """
SELECT t.tag, count(*) AS count
FROM listings, unnest(string_split(listings.steamspy_tags, ';')) AS t(tag)
GROUP BY t.tag
ORDER BY count DESC, t.tag
"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many times each store category appears, most common first."""
    return R.tag_counts(read_listings(spark, data_dir), "categories", "category")


CATEGORY_COUNTS_SQL = """
SELECT t.category, count(*) AS count
FROM listings, unnest(string_split(listings.categories, ';')) AS t(category)
GROUP BY t.category
ORDER BY count DESC, t.category
"""


def rating_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games in each of the six rating tiers."""
    listings = read_listings(spark, data_dir)
    return (
        listings.select(tier(positive_share()).alias("rating_category"))
        .groupBy("rating_category")
        .agg(F.count(F.lit(1)).alias("count"))
    )


RATING_TIER_COUNTS_SQL = """
WITH s AS (
  SELECT CAST(positive_ratings AS DOUBLE) / NULLIF(positive_ratings + negative_ratings, 0) AS r
  FROM listings)
SELECT CASE WHEN r >= 0.95 THEN '好评如潮' WHEN r >= 0.80 THEN '特别好评'
            WHEN r >= 0.70 THEN '多半好评' WHEN r >= 0.40 THEN '褒贬不一'
            WHEN r >= 0.20 THEN '多半差评' ELSE '差评如潮' END AS rating_category,
       count(*) AS count
FROM s GROUP BY 1
"""


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the genre report in its order, as shown before saving."""
    return R.preview(genre_counts(spark, data_dir), n)


PREVIEW_SQL = """
SELECT t.genre, count(*) AS count
FROM listings, unnest(string_split(listings.genres, ';')) AS t(genre)
GROUP BY t.genre
ORDER BY count DESC, t.genre
LIMIT 20
"""


# --- the suite ----------------------------------------------------------------------

# Report name -> (builder over the listings DataFrame, single file).  The name is also
# the folder the report is saved in.  Reports whose size is bounded whatever the data
# (bands, years, top ten) are saved as one part file; the others, whose names and tags are
# free text, keep their parallelism, in sorted part-file order.
REPORTS = {
    "genre_counts": (lambda df: R.tag_counts(df, "genres", "genre"), False),
    "platform_counts": (lambda df: R.tag_counts(df, "platforms", "platform"), False),
    "rating_ratio": (R.rating_ratio, False),
    "price_ranges": (lambda df: R.band_counts(df), True),
    "developer_counts": (lambda df: R.group_counts(df, "developer"), False),
    "owner_playtime": (R.owner_playtime, False),
    "rating_efficiency": (R.rating_efficiency, False),
    "release_years": (lambda df: R.year_counts(df), True),
    "top_owners": (lambda df: R.top_by_range(df, order="text"), True),
    "developer_avg_price": (lambda df: R.group_mean(df, "developer", "price", "avg_price"), False),
    "english_games": (lambda df: R.flagged(df), False),
    "category_avg_price": (lambda df: R.tag_mean(df, "categories", "price", "avg_price", "category"), False),
    "achievement_ratings": (R.achievement_ratings, False),
}

# Columns the thirteen reports read; the suite caches only these.
REPORT_INPUT_COLUMNS = (
    "name", "release_date", "english", "developer", "platforms", "categories", "genres",
    "achievements", "positive_ratings", "negative_ratings", "average_playtime", "owners", "price",
)


def per_game_counts() -> dict:
    """Row counts of the per-game reports, as aggregates over the suite's input."""
    rows = F.count(F.lit(1))
    return {
        "rating_ratio": rows,
        "owner_playtime": rows,
        "rating_efficiency": rows,
        "english_games": F.count_if(F.col("english") == 1),
        "achievement_ratings": rows,
    }


def run_reports(listings: DataFrame, out_dir: str, parallel: int = 4) -> DataFrame:
    """Build all thirteen reports from one cached read and save each as CSV.

    The input's report columns are cached and materialised by one aggregate that also
    yields the per-game reports' row counts.  The thirteen writes are independent
    jobs and are submitted from ``parallel`` driver threads, so small reports do not
    queue behind large ones.  Each goes to ``out_dir/<report>``, replacing earlier
    output; the other reports are counted from the files just written.  A
    rerun after a stop rewrites every folder, leaving thirteen complete, identical
    folders.  Returns one row per report: ``report, row_count``.
    """
    spark = listings.sparkSession
    out_dir = out_dir.rstrip("/")
    source = listings.select(*REPORT_INPUT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)

    aggregates = per_game_counts()

    def save(item):
        name, (build, single_file) = item
        report = build(source)
        write_csv(report, f"{out_dir}/{name}", single_file=single_file)
        if name in aggregates:
            return name, None
        schema = ", ".join(f"`{c}` string" for c in report.columns)
        return name, spark.read.options(**READ_OPTIONS, multiLine="true").schema(schema).csv(f"{out_dir}/{name}").count()

    try:
        row = source.agg(*[c.alias(n) for n, c in aggregates.items()]).first()
        counts = {n: int(row[n]) for n in aggregates}
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            for name, n in pool.map(save, REPORTS.items()):
                if n is not None:
                    counts[name] = n
    finally:
        source.unpersist()
    return spark.createDataFrame([(n, counts[n]) for n in REPORTS], "report string, row_count bigint")


def report_suite(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the thirteen reports over the listings and save them in ``out_dir``, or else under the job folder."""
    return run_reports(read_listings(spark, data_dir), out_dir or job_folder(spark, "report_suite", data_dir))


REPORT_SUITE_SQL = """
SELECT 'genre_counts' AS report, (SELECT count(DISTINCT t.g) FROM listings, unnest(string_split(listings.genres, ';')) AS t(g)) AS row_count
UNION ALL SELECT 'platform_counts', (SELECT count(DISTINCT t.g) FROM listings, unnest(string_split(listings.platforms, ';')) AS t(g))
UNION ALL SELECT 'rating_ratio', (SELECT count(*) FROM listings)
UNION ALL SELECT 'price_ranges', (SELECT count(DISTINCT CASE WHEN price <= 10 THEN 1 WHEN price <= 50 THEN 2 ELSE 3 END) FROM listings)
UNION ALL SELECT 'developer_counts', (SELECT count(*) FROM (SELECT DISTINCT developer FROM listings))
UNION ALL SELECT 'owner_playtime', (SELECT count(*) FROM listings)
UNION ALL SELECT 'rating_efficiency', (SELECT count(*) FROM listings)
UNION ALL SELECT 'release_years', (SELECT count(*) FROM (SELECT DISTINCT substring(release_date, 1, 4) FROM listings))
UNION ALL SELECT 'top_owners', (SELECT least(count(*), 10) FROM listings)
UNION ALL SELECT 'developer_avg_price', (SELECT count(*) FROM (SELECT DISTINCT developer FROM listings))
UNION ALL SELECT 'english_games', (SELECT count(*) FROM listings WHERE english = 1)
UNION ALL SELECT 'category_avg_price', (SELECT count(DISTINCT t.g) FROM listings, unnest(string_split(listings.categories, ';')) AS t(g))
UNION ALL SELECT 'achievement_ratings', (SELECT count(*) FROM listings)
"""


def publisher_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games per publisher, most prolific first (null is a group)."""
    return R.group_counts(read_listings(spark, data_dir), "publisher")


PUBLISHER_COUNTS_SQL = """
SELECT publisher, count(*) AS count
FROM listings
GROUP BY publisher
ORDER BY count DESC, publisher NULLS LAST
"""


def developer_counts_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games per developer with names trimmed and lower-cased, so spelling variants of
    one studio ('Quillmoth Interactive', ' quillmoth interactive') count together."""
    listings = read_listings(spark, data_dir)
    names = listings.select(F.lower(F.trim(F.col("developer"))).alias("developer"))
    return R.group_counts(names, "developer")


DEVELOPER_COUNTS_NORMALIZED_SQL = """
SELECT lower(trim(developer)) AS developer, count(*) AS count
FROM listings
GROUP BY 1
ORDER BY count DESC, developer NULLS LAST
"""
