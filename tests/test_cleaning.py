"""Cleaning steps and derived measures: SQL checks, boundary rows and chain laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gamelens.operators import cleaning as C
from gamelens.operators import measures as M
from gamelens.plans import cleaning as P
from gamelens.schema import LISTINGS_SCHEMA
from tests.conftest import assert_same_rows

CASES = [
    (P.dedupe_keys, P.DEDUPE_KEYS_SQL),
    (P.drop_null_keys, P.DROP_NULL_KEYS_SQL),
    (P.drop_incomplete, P.DROP_INCOMPLETE_SQL),
    (P.fill_numeric, P.FILL_NUMERIC_SQL),
    (P.fill_text, P.FILL_TEXT_SQL),
    (P.coerce_ratings, P.COERCE_RATINGS_SQL),
    (P.sanitize_price, P.SANITIZE_PRICE_SQL),
    (P.clamp_playtime, P.CLAMP_PLAYTIME_SQL),
    (P.parse_release_year, P.PARSE_RELEASE_YEAR_SQL),
    (P.filter_year_range, P.FILTER_YEAR_RANGE_SQL),
    (P.default_platform, P.DEFAULT_PLATFORM_SQL),
    (P.clean_catalog, P.CLEAN_CATALOG_SQL),
    (P.total_ratings, P.TOTAL_RATINGS_SQL),
    (P.positive_share, P.POSITIVE_SHARE_SQL),
    (P.rating_category, P.RATING_CATEGORY_SQL),
    (P.popularity_label, P.POPULARITY_LABEL_SQL),
    (P.cast_features, P.CAST_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), sql, mid_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def _row(**kw):
    base = {f.name: None for f in LISTINGS_SCHEMA.fields}
    base.update(kw)
    return tuple(base[f.name] for f in LISTINGS_SCHEMA.fields)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rating_boundaries(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = [(0, 0), (50, 0), (95, 5), (101, 10), (100, 10), (80, 20), (70, 30), (40, 60), (20, 80), (19, 81), (None, 3)]
        df = spark.createDataFrame(rows, "positive_ratings long, negative_ratings long")
        out = M.with_popularity_label(M.with_tier(M.with_share(M.with_total(df)))).collect()
        tiers = [r["rating_category"] for r in out]
        labels = [r["label"] for r in out]
        assert tiers == ["差评如潮", "好评如潮", "好评如潮", "特别好评", "特别好评", "特别好评",
                         "多半好评", "褒贬不一", "多半差评", "差评如潮", "差评如潮"]
        assert labels == [0, 0, 1, 1, 0, 0, 0, 0, 0, 0, 0]
        assert out[0]["rating_ratio"] is None and out[1]["rating_ratio"] == 1.0
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cleaning_boundaries(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        texts = spark.createDataFrame([("12",), ("3.7",), ("-4",), ("x",), (None,)], "v string")
        assert [r.v for r in C.coerce_int(texts, ["v"]).collect()] == [12, 3, -4, 0, 0]
        big = spark.createDataFrame([(5,), (3_000_000_000,), (-7,), (None,)], "v long")
        assert [r.v for r in C.coerce_int(big, ["v"]).collect()] == [5, 0, -7, 0]
        prices = spark.createDataFrame([("4.5",), ("-1",), ("free",), (None,)], "price string")
        assert [r.price for r in C.non_negative(prices, "price").collect()] == [4.5, 0.0, 0.0, 0.0]
        nan = spark.createDataFrame([(float("nan"),)], "price double")
        assert C.non_negative(nan, "price").first().price != C.non_negative(nan, "price").first().price
        plays = spark.createDataFrame([(-5,), (100000,), (100001,), (None,), (7,)], "t long")
        assert [r.t for r in C.clamp(plays, "t").collect()] == [0.0, 100000.0, 100000.0, None, 7.0]
        dates = ["1990-01-01", "2023-12-31", "1989-12-31", "2024-01-01", "2019-02-30", "TBA", None, "2016-7-4", " 2017-08-14"]
        d = spark.createDataFrame([(x,) for x in dates], "release_date string")
        kept = [r.release_date for r in C.keep_between(C.with_year(d), "release_year", 1990, 2023).collect()]
        assert kept == ["1990-01-01", "2023-12-31"]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_dedupe_keeps_different_names_and_null_keys_together(spark):
    rows = [
        _row(appid=1, name="a", price=2.0),
        _row(appid=1, name="a", price=1.0),
        _row(appid=1, name="b", price=5.0),
        _row(appid=None, name=None, price=3.0),
        _row(appid=None, name=None, price=4.0),
    ]
    df = spark.createDataFrame(rows, LISTINGS_SCHEMA)
    out = {(r.appid, r.name): r.price for r in C.dedupe(df, ["appid", "name"]).collect()}
    assert out == {(1, "a"): 1.0, (1, "b"): 5.0, (None, None): 3.0}


def test_dedupe_survivor_does_not_depend_on_partitioning(spark, odd_dir):
    from gamelens.sources.tables import read_listings

    df = read_listings(spark, odd_dir)
    a = C.dedupe(df.repartition(3), ["appid", "name"]).collect()
    b = C.dedupe(df.repartition(11, "price"), ["appid", "name"]).collect()
    key = lambda r: tuple(repr(x) for x in r)
    assert sorted(a, key=key) == sorted(b, key=key)


def test_clean_chain_laws_and_idempotence(spark, odd_dir):
    from gamelens.sources.tables import read_listings

    once = C.clean_catalog(read_listings(spark, odd_dir))
    once = once.persist()
    n = once.count()
    assert once.select("appid", "name").distinct().count() == n
    bad = once.where(
        ~F.col("release_year").between(1990, 2023)
        | F.col("required_age").isNull() | F.col("developer").isNull() | F.col("publisher").isNull()
        | F.col("platforms").isNull() | F.col("positive_ratings").isNull() | F.col("price").isNull()
        | (F.col("price") < 0) | (F.col("average_playtime") > 100000) | (F.col("average_playtime") < 0)
    )
    assert bad.count() == 0
    twice = C.clean_catalog(once.drop("release_year")).collect()
    key = lambda r: tuple(repr(x) for x in r)
    assert sorted(map(key, twice)) == sorted(map(key, once.collect()))
    once.unpersist()
