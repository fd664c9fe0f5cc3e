"""Profiles and audits against their SQL, and the one-scan plan of null counts."""

from __future__ import annotations

import pytest

from gamelens.operators import profiling as OP
from gamelens.plans import profiling as P
from tests.conftest import assert_same_rows

CASES = [
    (P.describe_catalog, P.DESCRIBE_CATALOG_SQL),
    (P.null_counts, P.NULL_COUNTS_SQL),
    (P.outlier_counts, P.OUTLIER_COUNTS_SQL),
    (P.price_summary, P.PRICE_SUMMARY_SQL),
    (P.null_audit, P.NULL_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), sql, mid_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_null_counts_scan_once(spark, small_dir):
    plan = P.null_counts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_describe_edge_values(spark):
    df = spark.createDataFrame(
        [(1.0, "b", None), (float("nan"), "a", None), (3.0, None, 7)], "x double, s string, one int"
    )
    rows = {r["column"]: r for r in OP.describe_columns(df).collect()}
    assert rows["x"]["count"] == 3 and rows["x"]["min_number"] == 1.0
    assert rows["x"]["max_number"] != rows["x"]["max_number"]
    assert rows["s"]["min_text"] == "a" and rows["s"]["max_text"] == "b" and rows["s"]["mean"] is None
    assert rows["one"]["count"] == 1 and rows["one"]["stddev"] is None and rows["one"]["mean"] == 7.0
