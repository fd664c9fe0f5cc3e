"""Schemas and fixed vocabularies of the catalogue data model."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 18 columns of the catalogue export, in export order.
LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("appid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("english", T.IntegerType()),
        T.StructField("developer", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("platforms", T.StringType()),
        T.StructField("required_age", T.IntegerType()),
        T.StructField("categories", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("steamspy_tags", T.StringType()),
        T.StructField("achievements", T.LongType()),
        T.StructField("positive_ratings", T.LongType()),
        T.StructField("negative_ratings", T.LongType()),
        T.StructField("average_playtime", T.LongType()),
        T.StructField("median_playtime", T.LongType()),
        T.StructField("owners", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)
LISTING_COLUMNS = [f.name for f in LISTINGS_SCHEMA.fields]

# One crawl of one listing, as delivered by the crawl feed.
SNAPSHOTS_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("appid", T.LongType()),
        T.StructField("crawled_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("positive_ratings", T.LongType()),
        T.StructField("negative_ratings", T.LongType()),
        T.StructField("average_playtime", T.LongType()),
        T.StructField("median_playtime", T.LongType()),
        T.StructField("owners", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

# Raw CSV export text, one row per line.
CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Rating tiers by positive share of all ratings, best first: (lower bound, label).
# A share below the last bound, or a missing share, gets WORST_TIER.
RATING_TIERS = (
    (0.95, "好评如潮"),  # overwhelmingly positive
    (0.80, "特别好评"),  # very positive
    (0.70, "多半好评"),  # mostly positive
    (0.40, "褒贬不一"),  # mixed
    (0.20, "多半差评"),  # mostly negative
)
WORST_TIER = "差评如潮"  # overwhelmingly negative

# Price bands: upper edges (inclusive) and labels; anything else, null and NaN included,
# takes the last label.
PRICE_EDGES = (10.0, 50.0)
PRICE_LABELS = ("0-10", "10-50", "50+")

# A game is popular when positive / negative ratings is above this.
POPULARITY_THRESHOLD = 10.0

# Value that rating efficiency takes when a game has no negative ratings.
NO_NEGATIVE_EFFICIENCY = 100000.0


@dataclass(frozen=True)
class CleaningRules:
    """Parameters of the catalogue cleaning chain (see ``operators.cleaning``)."""

    keys: tuple[str, ...] = ("appid", "name")
    numeric_defaults: dict = field(default_factory=lambda: {"required_age": 0})
    text_defaults: dict = field(
        default_factory=lambda: {"developer": "Unknown", "publisher": "Unknown"}
    )
    rating_columns: tuple[str, ...] = ("positive_ratings", "negative_ratings")
    price_column: str = "price"
    playtime_column: str = "average_playtime"
    playtime_bounds: tuple[float, float] = (0.0, 100000.0)
    date_column: str = "release_date"
    date_format: str = "yyyy-MM-dd"
    year_column: str = "release_year"
    year_bounds: tuple[int, int] = (1990, 2023)
    platform_default: dict = field(default_factory=lambda: {"platforms": "windows"})
