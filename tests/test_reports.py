"""Reports: checked against their SQL over the test tables and on hand-made rows."""

from __future__ import annotations

import pytest

from gamelens.operators import reports as R
from gamelens.plans import reports as P
from tests.conftest import assert_same_rows

CASES = [
    (P.genre_counts, P.GENRE_COUNTS_SQL),
    (P.platform_counts, P.PLATFORM_COUNTS_SQL),
    (P.rating_ratio, P.RATING_RATIO_SQL),
    (P.price_ranges, P.PRICE_RANGES_SQL),
    (P.developer_counts, P.DEVELOPER_COUNTS_SQL),
    (P.owner_playtime, P.OWNER_PLAYTIME_SQL),
    (P.rating_efficiency, P.RATING_EFFICIENCY_SQL),
    (P.release_years, P.RELEASE_YEARS_SQL),
    (P.top_owners, P.TOP_OWNERS_SQL),
    (P.top_owners_numeric, P.TOP_OWNERS_NUMERIC_SQL),
    (P.developer_avg_price, P.DEVELOPER_AVG_PRICE_SQL),
    (P.english_games, P.ENGLISH_GAMES_SQL),
    (P.category_avg_price, P.CATEGORY_AVG_PRICE_SQL),
    (P.achievement_ratings, P.ACHIEVEMENT_RATINGS_SQL),
    (P.steamspy_tag_counts, P.STEAMSPY_TAG_COUNTS_SQL),
    (P.category_counts, P.CATEGORY_COUNTS_SQL),
    (P.rating_tier_counts, P.RATING_TIER_COUNTS_SQL),
    (P.preview, P.PREVIEW_SQL),
    (P.publisher_counts, P.PUBLISHER_COUNTS_SQL),
    (P.developer_counts_normalized, P.DEVELOPER_COUNTS_NORMALIZED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), sql, mid_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


ORDERED = [
    (P.genre_counts, P.GENRE_COUNTS_SQL),
    (P.developer_counts, P.DEVELOPER_COUNTS_SQL),
    (P.release_years, P.RELEASE_YEARS_SQL),
    (P.top_owners, P.TOP_OWNERS_SQL),
    (P.top_owners_numeric, P.TOP_OWNERS_NUMERIC_SQL),
    (P.preview, P.PREVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_report_order(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir, ordered=True)


def test_tag_counts_keeps_case_spaces_and_empty_tokens(spark):
    df = spark.createDataFrame([("A;;a;A",), (None,), ("",), (" A;",)], "genres string")
    got = {r["genre"]: r["count"] for r in R.tag_counts(df, "genres", "genre").collect()}
    assert got == {"A": 2, "a": 1, "": 3, " A": 1}


def test_price_bands_edges(spark):
    rows = [(-1.0,), (0.0,), (10.0,), (10.01,), (50.0,), (50.01,), (None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "price double")
    bands = {r["price_range"]: r["count"] for r in R.band_counts(df).collect()}
    assert bands == {"0-10": 3, "10-50": 2, "50+": 3}


def test_release_year_text(spark):
    df = spark.createDataFrame([("2019-01-05",), ("TBA",), (None,), (" 2017-08-14",), ("Mar 5, 2018",)], "release_date string")
    got = {r["year"]: r["count"] for r in R.year_counts(df).collect()}
    assert got == {"2019": 1, "TBA": 1, None: 1, " 201": 1, "Mar ": 1}


def test_top_by_range_text_and_numeric(spark):
    df = spark.createDataFrame(
        [("a", "8"), ("b", "5000-9000"), ("c", "10000-20000"), ("d", None), ("e", "20000 - 50000")],
        "name string, owners string",
    )
    text = [r["name"] for r in R.top_by_range(df, k=10, order="text").collect()]
    numeric = [r["name"] for r in R.top_by_range(df, k=10, order="numeric").collect()]
    assert text == ["a", "b", "e", "c", "d"]
    assert numeric[:2] == ["c", "b"]
    assert set(numeric[2:]) == {"a", "d", "e"}


def test_ratio_reports_on_boundaries(spark):
    rows = [(0, 0), (50, 0), (95, 5), (100, 10), (None, 0), (3, None)]
    df = spark.createDataFrame([("g",) + r for r in rows], "name string, positive_ratings long, negative_ratings long")
    ratio = [r["ratio"] for r in R.rating_ratio(df).collect()]
    eff = [r["efficiency"] for r in R.rating_efficiency(df).collect()]
    assert ratio == [None, None, 19.0, 10.0, None, None]
    assert eff == [100000.0, 100000.0, 19.0, 10.0, 100000.0, None]


def test_group_mean_nan_and_null(spark):
    df = spark.createDataFrame(
        [("x", 1.0), ("x", 3.0), ("y", None), ("z", float("nan")), ("z", 1.0), (None, 5.0)],
        "developer string, price double",
    )
    got = R.group_mean(df, "developer", "price", "avg_price").collect()
    assert [r["developer"] for r in got][-1] == "y"
    vals = {r["developer"]: r["avg_price"] for r in got}
    assert vals["x"] == 2.0 and vals["y"] is None and vals[None] == 5.0
    assert vals["z"] != vals["z"]


def test_top_k_is_planned_without_full_sort(spark, small_dir):
    plan = P.top_owners(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_report_suite_writes_thirteen_folders_that_read_back(spark, odd_dir):
    import os
    import tempfile

    from gamelens.sources.csv import read_catalog_csv
    from gamelens.sources.tables import read_listings

    out = tempfile.mkdtemp(prefix="suite-")
    listings = read_listings(spark, odd_dir)
    counts = {r.report: r.row_count for r in P.run_reports(listings, out).collect()}
    assert set(counts) == set(P.REPORTS) and len(counts) == 13
    key = lambda r: tuple(repr(x) for x in r)
    for name, (build, _) in P.REPORTS.items():
        expected = build(listings)
        back = read_catalog_csv(spark, os.path.join(out, name), schema=expected.schema, keep_empty_strings=True)
        got_rows, exp_rows = back.collect(), expected.collect()
        assert len(got_rows) == counts[name] == len(exp_rows), name
        if name == "top_owners":
            assert [tuple(r) for r in got_rows] == [tuple(r) for r in exp_rows]
        assert sorted(got_rows, key=key) == sorted(exp_rows, key=key), name
    again = {r.report: r.row_count for r in P.run_reports(listings, out).collect()}
    assert again == counts
