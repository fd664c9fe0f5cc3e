"""Physical plans: no Python in the SQL-stated jobs, pruned scans, pushed filters."""

from __future__ import annotations

import pytest

from gamelens.plans import cleaning, csv, features, profiling, reports, sketches

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF")

JOBS = [
    reports.genre_counts, reports.rating_ratio, reports.price_ranges, reports.developer_counts,
    reports.release_years, reports.top_owners, reports.top_owners_numeric, reports.developer_avg_price,
    reports.english_games, reports.category_avg_price, reports.rating_tier_counts,
    cleaning.clean_catalog, cleaning.dedupe_keys, cleaning.parse_release_year, cleaning.rating_category,
    profiling.describe_catalog, profiling.null_counts, profiling.null_audit,
    features.tokenize_genres, features.index_genres, features.explode_genres,
    csv.csv_reject_counts, csv.stringify_columns,
    sketches.approx_top_tags, sketches.approx_price_quantiles,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(reports.genre_counts(spark, small_dir))
    read = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "genres" in read and "price" not in read and "developer" not in read


def test_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(reports.english_games(spark, small_dir))
    assert "PushedFilters: [IsNotNull(english), EqualTo(english,1)]" in plan


def test_null_key_filter_is_pushed_below_the_dedupe(spark, small_dir):
    plan = _plan(cleaning.clean_catalog(spark, small_dir))
    scan = plan[plan.index("FileScan parquet"):].split("\n")[0]
    assert "IsNotNull(appid)" in scan and "IsNotNull(name)" in scan


def test_tag_counts_aggregate_before_the_shuffle(spark, small_dir):
    plan = _plan(reports.genre_counts(spark, small_dir))
    assert "partial_count" in plan
