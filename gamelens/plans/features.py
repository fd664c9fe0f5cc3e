"""Feature encodings of the listings, and the feature-preparation export job."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.operators import cleaning as C
from gamelens.operators import features as FE
from gamelens.operators import measures as M
from gamelens.operators import profiling as P
from gamelens.plans.cleaning import RULES
from gamelens.sources.csv import read_catalog_csv, stringify, write_csv
from gamelens.sources.tables import read_listings
from gamelens.workspace import job_folder

_LOWER_TOKENS_SQL = "list_filter(string_split(lower(genres), ';'), lambda x: x <> '')"


def tokenize_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's genres as lower-case tokens, empty ones removed."""
    df = read_listings(spark, data_dir).select("appid", "name", "genres")
    return FE.tokenize(df, "genres", "genre_tokens").drop("genres")


TOKENIZE_GENRES_SQL = f"SELECT appid, name, {_LOWER_TOKENS_SQL} AS genre_tokens FROM listings"


def genre_rows(listings: DataFrame, keep=("appid", "name")) -> DataFrame:
    """One row per listing and lower-case genre token."""
    return FE.explode_tags(FE.tokenize(listings.select(*keep, "genres"), "genres", "genre").drop("genres"), "genre", "genre")


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listing and lower-case genre token."""
    return genre_rows(read_listings(spark, data_dir))


EXPLODE_GENRES_SQL = f"""
SELECT appid, name, t.genre FROM listings, unnest({_LOWER_TOKENS_SQL}) AS t(genre)
"""


def index_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct platform lists numbered by frequency, most frequent first."""
    return FE.frequency_index(read_listings(spark, data_dir), "platforms", "platforms_index")


INDEX_PLATFORMS_SQL = """
SELECT platforms, count(*) AS frequency,
       CAST(row_number() OVER (ORDER BY count(*) DESC, platforms) - 1 AS DOUBLE) AS platforms_index
FROM listings WHERE platforms IS NOT NULL GROUP BY platforms
"""


def index_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case genre tokens numbered by frequency, most frequent first."""
    return FE.frequency_index(genre_rows(read_listings(spark, data_dir)), "genre", "genre_index")


INDEX_GENRES_SQL = f"""
WITH g AS (SELECT t.genre FROM listings, unnest({_LOWER_TOKENS_SQL}) AS t(genre))
SELECT genre, count(*) AS frequency,
       CAST(row_number() OVER (ORDER BY count(*) DESC, genre) - 1 AS DOUBLE) AS genre_index
FROM g GROUP BY genre
"""


def onehot_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's platform list as a drop-last one-hot array."""
    df = read_listings(spark, data_dir).select("appid", "name", "platforms").where(F.col("platforms").isNotNull())
    enc = FE.fit_one_hot(df, "platforms", "platforms_index", "platforms_vec_v")
    return enc.transform(df).select("appid", "name", "platforms", FE.as_array("platforms_vec_v").alias("platforms_vec"))


ONEHOT_PLATFORMS_SQL = """
WITH idx AS (
  SELECT platforms, row_number() OVER (ORDER BY count(*) DESC, platforms) - 1 AS i
  FROM listings WHERE platforms IS NOT NULL GROUP BY platforms),
k AS (SELECT count(*) AS k FROM idx)
SELECT l.appid, l.name, l.platforms,
       list_transform(range(k.k - 1), lambda j: CAST(CASE WHEN j = idx.i THEN 1 ELSE 0 END AS DOUBLE)) AS platforms_vec
FROM listings l JOIN idx ON l.platforms = idx.platforms CROSS JOIN k
"""


def onehot_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing-genre row's genre as a drop-last one-hot array."""
    rows = genre_rows(read_listings(spark, data_dir))
    enc = FE.fit_one_hot(rows, "genre", "genre_index", "genre_vec_v")
    return enc.transform(rows).select("appid", "name", "genre", FE.as_array("genre_vec_v").alias("genre_vec"))


ONEHOT_GENRES_SQL = f"""
WITH g AS (SELECT appid, name, t.genre FROM listings, unnest({_LOWER_TOKENS_SQL}) AS t(genre)),
idx AS (SELECT genre, row_number() OVER (ORDER BY count(*) DESC, genre) - 1 AS i FROM g GROUP BY genre),
k AS (SELECT count(*) AS k FROM idx)
SELECT g.appid, g.name, g.genre,
       list_transform(range(k.k - 1), lambda j: CAST(CASE WHEN j = idx.i THEN 1 ELSE 0 END AS DOUBLE)) AS genre_vec
FROM g JOIN idx ON g.genre = idx.genre CROSS JOIN k
"""


def assemble_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average playtime as a one-slot vector; listings without a playtime are dropped."""
    df = read_listings(spark, data_dir).select("appid", "name", "average_playtime")
    vec = FE.assembler(["average_playtime"], "playtime_vec_v", "skip").transform(df)
    return vec.select("appid", "name", FE.as_array("playtime_vec_v").alias("playtime_vec"))


ASSEMBLE_SKIP_SQL = """
SELECT appid, name, [CAST(average_playtime AS DOUBLE)] AS playtime_vec FROM listings WHERE average_playtime IS NOT NULL
"""


def playtime_scale(listings: DataFrame, col: str = "average_playtime") -> float:
    """Sample deviation of the non-null playtimes; 0 without two different ones."""
    return listings.agg(F.stddev_samp(F.col(col).cast("double"))).first()[0] or 0.0


def _scaled(col, std: float):
    return F.when(F.col(col).isNotNull(), F.lit(0.0)) if not std else F.col(col).cast("double") / F.lit(std)


def scale_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average playtime divided by its sample deviation, without centring."""
    df = read_listings(spark, data_dir).select("appid", "name", "average_playtime")
    return FE.scaled_scalar(df, "average_playtime", "scaled_playtime").select("appid", "name", "scaled_playtime")


SCALE_PLAYTIME_SQL = """
WITH s AS (SELECT stddev_samp(CAST(average_playtime AS DOUBLE)) AS s FROM listings)
SELECT appid, name,
       CASE WHEN s.s IS NULL OR s.s = 0 THEN CAST(0 AS DOUBLE) ELSE average_playtime / s.s END AS scaled_playtime
FROM listings CROSS JOIN s WHERE average_playtime IS NOT NULL
"""


def assemble_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """[scaled playtime, price, total ratings, platform one-hot...], gaps as NaN."""
    listings = read_listings(spark, data_dir)
    std = playtime_scale(listings)
    df = listings.where(F.col("platforms").isNotNull()).select(
        "appid", "name", "platforms", "price",
        _scaled("average_playtime", std).alias("scaled_playtime"),
        (F.col("positive_ratings") + F.col("negative_ratings")).alias("total_ratings"),
    )
    enc = FE.fit_one_hot(df, "platforms", "platforms_index", "platforms_vec")
    out = FE.assembler(["scaled_playtime", "price", "total_ratings", "platforms_vec"], "raw", "keep").transform(enc.transform(df))
    return out.select("appid", "name", FE.as_array("raw").alias("raw_features"))


ASSEMBLE_KEEP_SQL = """
WITH s AS (SELECT stddev_samp(CAST(average_playtime AS DOUBLE)) AS s FROM listings),
idx AS (
  SELECT platforms, row_number() OVER (ORDER BY count(*) DESC, platforms) - 1 AS i
  FROM listings WHERE platforms IS NOT NULL GROUP BY platforms),
k AS (SELECT count(*) AS k FROM idx)
SELECT l.appid, l.name,
       list_concat(
         [coalesce(CASE WHEN l.average_playtime IS NULL THEN NULL WHEN s.s IS NULL OR s.s = 0 THEN CAST(0 AS DOUBLE) ELSE l.average_playtime / s.s END, 'NaN'::DOUBLE),
          coalesce(l.price, 'NaN'::DOUBLE),
          coalesce(CAST(l.positive_ratings + l.negative_ratings AS DOUBLE), 'NaN'::DOUBLE)],
         list_transform(range(k.k - 1), lambda j: CAST(CASE WHEN j = idx.i THEN 1 ELSE 0 END AS DOUBLE))) AS raw_features
FROM listings l JOIN idx ON l.platforms = idx.platforms CROSS JOIN k CROSS JOIN s
"""


# --- feature preparation export -----------------------------------------------------

def prepare_features(cleaned: DataFrame) -> DataFrame:
    """Derive measures, encode platforms, scale playtime and assemble features.

    Takes the cleaned catalogue.  The platform indexer is fitted before rows without a
    playtime are dropped; the scaler is fitted after.  Returns 28 columns: the 18
    listing columns, release_year, total_ratings, rating_ratio, rating_category,
    label, platformsIndex and the vectors platformsVec, average_playtime_vec,
    scaled_playtime and rawFeatures.
    """
    derived = M.with_popularity_label(M.with_tier(M.with_share(M.with_total(cleaned))))
    platforms = FE.fit_one_hot(derived, "platforms", "platformsIndex", "platformsVec")
    encoded = platforms.transform(derived)
    scale = _scaled("average_playtime", playtime_scale(encoded))
    vectors = FE.assembler(["average_playtime"], "average_playtime_vec", "skip").transform(encoded)
    scaled = FE.assembler(["_scaled"], "scaled_playtime", "skip").transform(vectors.withColumn("_scaled", scale)).drop("_scaled")
    raw = FE.assembler(["scaled_playtime", "price", "total_ratings", "platformsVec"], "rawFeatures", "keep")
    return raw.transform(scaled)


def build_feature_table(listings: DataFrame, out_dir: str) -> DataFrame:
    """Profile the input, export the prepared features as text CSV, return the export.

    Writes ``out_dir/profile`` (per-column statistics), ``out_dir/null_audit`` (nulls
    before and after cleaning) and ``out_dir/table`` (the 28 text columns).  The
    cleaned catalogue is cached once: the audit, both encoder fits and the export all
    read it, and its dedupe is the job's only shuffle of the full table.
    """
    out_dir = out_dir.rstrip("/")
    write_csv(P.describe_columns(listings), f"{out_dir}/profile", single_file=True)
    cleaned = C.clean_catalog(listings, RULES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_csv(P.null_audit(listings, cleaned), f"{out_dir}/null_audit", single_file=True)
        table = stringify(prepare_features(cleaned))
        write_csv(table, f"{out_dir}/table")
    finally:
        cleaned.unpersist()
    return read_catalog_csv(listings.sparkSession, f"{out_dir}/table", schema=table.schema, keep_empty_strings=True, multi_line=True)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, clean, derive, encode, scale and export the catalogue as 28 text columns."""
    out_dir = job_folder(spark, "feature_table", data_dir)
    return build_feature_table(read_listings(spark, data_dir), out_dir)
