"""Approximate statistics checked against exact answers within their stated bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from gamelens.operators.reports import explode_tokens
from gamelens.plans import sketches as P
from gamelens.plans.features import genre_rows
from gamelens.sources.tables import read_listings, read_snapshots
from gamelens.operators.snapshots import utc_day


def test_distinct_developers_within_5_percent(spark, mid_dir):
    est = P.approx_distinct_developers(spark, mid_dir).first().developers
    exact = read_listings(spark, mid_dir).select("developer").where("developer IS NOT NULL").distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def _rank_ok(values, q, v, slack):
    n = len(values)
    target = math.ceil(q * n)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return v in set(values) and (lo - slack <= target <= hi + slack)


def test_price_quantiles_within_rank_bound(spark, odd_dir):
    prices = [r.price for r in read_listings(spark, odd_dir).select("price").collect()
              if r.price is not None and not math.isnan(r.price)]
    got = P.approx_price_quantiles(spark, odd_dir).collect()
    assert [r.quantile for r in got] == list(P.PRICE_QUANTILES)
    for r in got:
        assert _rank_ok(prices, r.quantile, r.price, 0.01 * len(prices))


def test_playtime_medians_within_rank_bound(spark, mid_dir):
    rows = genre_rows(read_listings(spark, mid_dir), keep=("average_playtime",)).where("average_playtime IS NOT NULL")
    groups = {}
    for r in rows.collect():
        groups.setdefault(r.genre, []).append(r.average_playtime)
    got = {r.genre: r.median_playtime for r in P.approx_playtime_median_by_genre(spark, mid_dir).collect()}
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert _rank_ok(vals, 0.5, got[g], 0.01 * len(vals))


def test_top_tags_within_count_bounds(spark, odd_dir):
    tags = explode_tokens(read_listings(spark, odd_dir), "steamspy_tags", "tag")
    exact = {r.tag: r["count"] for r in tags.groupBy("tag").count().collect()}
    n = sum(exact.values())
    got = {r.tag: r["count"] for r in P.approx_top_tags(spark, odd_dir).collect()}
    assert len(got) <= 20
    for tag, c in got.items():
        assert abs(c - exact[tag]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[19]
    for tag, c in exact.items():
        if c > twentieth + 0.002 * n:
            assert tag in got


def test_daily_listings_within_5_percent(spark, mid_dir):
    exact = {
        r.day: r.n
        for r in read_snapshots(spark, mid_dir).select(utc_day("crawled_at").alias("day"), "appid")
        .groupBy("day").agg(F.countDistinct("appid").alias("n")).collect()
    }
    got = {r.day: r.listings for r in P.approx_daily_listings(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n
