"""Crawl-feed operators: redelivery removal, latest state, changes and lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelens.operators.sequences import previous_in_order

ORDER = ["crawled_at", "snapshot_id"]


def distinct_snapshots(df: DataFrame, id_col: str = "snapshot_id") -> DataFrame:
    """One row per snapshot id (redelivered copies are identical rows)."""
    return df.dropDuplicates([id_col])


def latest_per_key(df: DataFrame, key: str = "appid", order=ORDER, cols=None) -> DataFrame:
    """For each non-null key, the row with the greatest ``order`` (ties by later columns).

    A ``max(struct(...))`` aggregate: partial aggregation keeps one candidate per key
    in each task, so a key with a huge number of crawls is reduced before the shuffle.
    """
    cols = [c for c in (cols or df.columns) if c != key]
    keyed = df.where(F.col(key).isNotNull())
    best = keyed.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"v_{c}") for c in cols])).alias("_best"))
    return best.select(key, *[F.col(f"_best.v_{c}").alias(c) for c in cols])


def with_previous(df: DataFrame, values, key: str = "appid", order=ORDER) -> DataFrame:
    """Distinct crawls with non-null key, each with ``prev_<v>`` from the crawl before it."""
    keyed = df.where(F.col(key).isNotNull())
    return previous_in_order(keyed, key, list(order), list(values), distinct_on="snapshot_id")


def changed(prev: Column, cur: Column, numeric: bool = False) -> Column:
    """Both present (and, for numbers, not NaN) and different."""
    cond = prev.isNotNull() & cur.isNotNull() & (prev != cur)
    if numeric:
        cond = cond & ~F.isnan(prev) & ~F.isnan(cur)
    return cond


def late_records(df: DataFrame, limit_hours: int = 24) -> DataFrame:
    """Crawls received more than ``limit_hours`` after they were made."""
    return df.where(is_late(limit_hours)).withColumn("delay_seconds", delay_seconds())


def delay_seconds() -> Column:
    """received_at minus crawled_at in seconds, as a double."""
    return (F.unix_micros("received_at") - F.unix_micros("crawled_at")) / F.lit(1_000_000.0)


def is_late(limit_hours: int = 24) -> Column:
    """Received more than ``limit_hours`` after the crawl (exactly the limit is not late)."""
    return (F.unix_micros("received_at") - F.unix_micros("crawled_at")) > F.lit(limit_hours * 3_600_000_000)


def utc_day(col: str = "crawled_at") -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def refresh(listings: DataFrame, latest: DataFrame, measures, key: str = "appid") -> DataFrame:
    """Listings with ``measures`` taken from the latest crawl where it has a value.

    The latest crawls hold one row per key; the join is left outer, so listings
    without a crawl (or with a null key) pass unchanged and crawls of unknown keys add
    nothing.  Rows without a key skip the join, so they never meet in one task.
    """
    fresh = latest.select(key, *[F.col(m).alias(f"_new_{m}") for m in measures])
    joined = listings.where(F.col(key).isNotNull()).join(fresh, key, "left").unionByName(listings.where(F.col(key).isNull()), allowMissingColumns=True)
    return joined.select(
        *[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in measures else F.col(c) for c in listings.columns]
    )
