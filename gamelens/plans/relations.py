"""What belongs together in the catalogue: similar games, tags that go together, and linked measures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.functions.owners import range_bounds
from gamelens.functions.tokens import trimmed_tokens
from gamelens.operators.ranks import rank_correlation
from gamelens.operators.similarity import similar_items, token_pairs
from gamelens.sources.tables import read_listings


def similar_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each game the ten others whose user tags, over all its listings, are most like its own."""
    listings = read_listings(spark, data_dir).where("appid is not null")
    tags = listings.select("appid", F.explode(trimmed_tokens("steamspy_tags")).alias("tag"))
    games = tags.groupBy(F.col("appid").alias("item")).agg(F.collect_set("tag").alias("tokens"))
    found = similar_items(games, 10)
    return found.select(F.col("item").alias("appid"), F.col("similar").alias("similar_appid"), "similarity", "rank")


def tag_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of user tags on the same listings, with how much oftener than by chance they meet."""
    tagged = read_listings(spark, data_dir).select(trimmed_tokens("steamspy_tags").alias("tokens"))
    return token_pairs(tagged).select(F.col("token_a").alias("tag_a"), F.col("token_b").alias("tag_b"), F.col("rows").alias("games"), "lift")


TAG_ASSOCIATIONS_SQL = """
WITH r AS (
  SELECT row_number() OVER () AS id,
         list_distinct(list_filter(list_transform(string_split(lower(steamspy_tags), ';'), lambda x: trim(x, ' ')), lambda x: x <> '')) AS tags
  FROM listings),
t AS (SELECT id, u.tag FROM r, unnest(tags) AS u(tag)),
c AS (SELECT tag, count(*) AS n FROM t GROUP BY tag),
p AS (SELECT x.tag AS tag_a, y.tag AS tag_b, count(*) AS games FROM t x JOIN t y ON x.id = y.id AND x.tag < y.tag GROUP BY ALL)
SELECT tag_a, tag_b, games, CAST(games AS DOUBLE) * (SELECT count(DISTINCT id) FROM t) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM p JOIN c a ON a.tag = tag_a JOIN c b ON b.tag = tag_b
"""


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlations of ownership with playtime and of achievements with ratings."""
    listings = read_listings(spark, data_dir)
    low, high = range_bounds("owners")
    measures = {"owners": F.when(low.isNotNull(), F.struct(low, high))}
    pairs = [("owners", "average_playtime"), ("achievements", "positive_ratings"), ("achievements", "negative_ratings")]
    found = [
        rank_correlation(listings, *(measures.get(name, F.col(name)) for name in pair)).select(*(F.lit(x).alias(n) for x, n in zip(pair, ("measure_a", "measure_b"))), "*")
        for pair in pairs
    ]
    return reduce(DataFrame.unionAll, found)


def _rank_correlation_sql(name_a: str, name_b: str, a: str) -> str:
    rank = lambda x: f"rank() OVER (ORDER BY {x}) + (count(*) OVER (PARTITION BY {x}) - 1) / 2.0"
    return f"""
SELECT '{name_a}' AS measure_a, '{name_b}' AS measure_b, count(*) AS row_count,
       CASE WHEN count(DISTINCT ra) > 1 AND count(DISTINCT rb) > 1 THEN corr(ra, rb) END AS correlation
FROM (SELECT {rank("a")} AS ra, {rank("b")} AS rb
      FROM (SELECT {a} AS a, {name_b} AS b FROM listings) WHERE a IS NOT NULL AND b IS NOT NULL)"""


_OWNERS_SQL = """CASE WHEN regexp_full_match(owners, '[0-9]+-[0-9]+')
  THEN [CAST(split_part(owners, '-', 1) AS DECIMAL(38, 0)), CAST(split_part(owners, '-', 2) AS DECIMAL(38, 0))] END"""
MEASURE_CORRELATIONS_SQL = "\nUNION ALL".join([
    _rank_correlation_sql("owners", "average_playtime", _OWNERS_SQL),
    _rank_correlation_sql("achievements", "positive_ratings", "achievements"),
    _rank_correlation_sql("achievements", "negative_ratings", "achievements"),
])
