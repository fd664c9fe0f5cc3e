"""Crawl-feed analytics: SQL checks and a brute-force check of the skew-safe lag."""

from __future__ import annotations

from pyspark.sql import functions as F

from gamelens.operators.sequences import previous_in_order
from gamelens.operators.snapshots import refresh

import random
from datetime import datetime, timedelta

import pytest

from gamelens.operators.sequences import previous_in_order, runs_in_order
from gamelens.plans import snapshots as P
from tests.conftest import assert_same_rows

CASES = [
    (P.rating_deltas, P.RATING_DELTAS_SQL),
    (P.price_change_events, P.PRICE_CHANGE_EVENTS_SQL),
    (P.owners_band_changes, P.OWNERS_BAND_CHANGES_SQL),
    (P.price_history_by_listing, P.PRICE_HISTORY_BY_LISTING_SQL),
    (P.daily_rating_growth, P.DAILY_RATING_GROWTH_SQL),
    (P.genre_rating_growth, P.GENRE_RATING_GROWTH_SQL),
    (P.crawl_coverage_gaps, P.CRAWL_COVERAGE_GAPS_SQL),
    (P.catalog_refresh_merge, P.CATALOG_REFRESH_MERGE_SQL),
    (P.duplicate_listings, P.DUPLICATE_LISTINGS_SQL),
    (P.refreshed_report_suite, P.REFRESHED_REPORT_SUITE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feed_job_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), sql, mid_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feed_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_previous_row_with_a_hot_key_and_copies(spark, partitions):
    # Made-up crawls: key 1 holds most rows, copies sit next to their originals,
    # and some values are null.
    rng = random.Random(7)
    base = datetime(2026, 6, 1)
    rows = []
    for i in range(600):
        key = 1 if i % 5 else rng.choice([2, 3, 4])
        value = None if i % 37 == 0 else rng.randint(0, 50)
        rows.append((i, key, base + timedelta(minutes=rng.randint(0, 5000)), value))
    rows += [r for r in rows if r[0] % 11 == 0]
    df = spark.createDataFrame(rows, "snapshot_id long, appid long, crawled_at timestamp, v long")
    got = previous_in_order(df, "appid", ["crawled_at", "snapshot_id"], ["snapshot_id", "v"],
                            distinct_on="snapshot_id", partitions=partitions).collect()

    expected = {}
    distinct = sorted(set(rows), key=lambda r: (r[1], r[2], r[0]))
    for prev, cur in zip([None] + distinct[:-1], distinct):
        same = prev is not None and prev[1] == cur[1]
        expected[cur[0]] = (prev[0] if same else None, prev[3] if same else None)
    assert len(got) == len(expected)
    assert {r.snapshot_id: (r.prev_snapshot_id, r.prev_v) for r in got} == expected


def test_refresh_keeps_row_count_and_is_repeatable(spark, odd_dir):
    from gamelens.sources.tables import read_listings, read_snapshots

    listings = read_listings(spark, odd_dir)
    once = P.refreshed_catalog(listings, read_snapshots(spark, odd_dir))
    twice = P.refreshed_catalog(once, read_snapshots(spark, odd_dir))
    assert once.count() == listings.count()
    key = lambda r: tuple(repr(x) for x in r)
    assert sorted(map(key, once.collect())) == sorted(map(key, twice.collect()))


def test_previous_rows_survive_merged_partitions(spark):
    df = spark.range(300).select((F.col("id") % 3).alias("k"), F.col("id").alias("at"), (F.col("id") * 2).alias("v"))
    found = previous_in_order(df, "k", ["at"], ["v"], partitions=7)
    want = sorted((i % 3, i, 2 * i, 2 * (i - 3) if i > 2 else None) for i in range(300))
    for same in (found, found.coalesce(1), found.limit(0).unionAll(found)):
        assert sorted(map(tuple, same.collect())) == want


def test_rows_without_a_key_pass_the_refresh(spark):
    listings = spark.createDataFrame([(1, 5), (None, 7), (None, 7), (2, None)], "appid long, price int")
    latest = spark.createDataFrame([(1, 6), (3, 9)], "appid long, price int")
    assert sorted(map(tuple, refresh(listings, latest, ["price"]).collect()), key=repr) == sorted([(1, 6), (None, 7), (None, 7), (2, None)], key=repr)


def test_runs_of_a_hot_key_cross_ranges(spark):
    rng = random.Random(9)
    rows = [(1 if i % 5 else 2, i, float(rng.randint(0, 3) if i < 300 else 7)) for i in range(900)]
    want = []
    for key in (1, 2):
        position, last = 0, None
        for _, at, value in (r for r in rows if r[0] == key):
            if value != last:
                position, last = position + 1, value
                want.append([key, position, value, at, at, 0])
            want[-1][4:] = [at, want[-1][5] + 1]
    df = spark.createDataFrame(rows, "k long, at long, v double")
    assert sorted(map(list, runs_in_order(df, "k", ["at"], "v").collect())) == want
