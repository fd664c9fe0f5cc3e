"""Properties over generated rows: sums, idempotence and partition independence."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gamelens.operators import cleaning as C
from gamelens.operators import reports as R
from gamelens.operators.model import split_side
from gamelens.operators.sequences import previous_in_order
from gamelens.schema import LISTINGS_SCHEMA

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

prices = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([10.0, 50.0, -1.0, 0.0]),
                   st.floats(min_value=-100, max_value=1000, allow_nan=False))
tokens = st.lists(st.sampled_from(["A", "a", " A", "", "Indie", "RPG"]), min_size=0, max_size=4)
lists = st.one_of(st.none(), tokens.map(";".join))


@SETTINGS
@given(st.lists(prices, min_size=1, max_size=40))
def test_band_counts_sum_to_rows(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "price double")
    assert sum(r["count"] for r in R.band_counts(df).collect()) == len(values)


@SETTINGS
@given(st.lists(lists, min_size=1, max_size=30))
def test_tag_counts_sum_to_tokens(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "genres string")
    expected = sum(len(v.split(";")) for v in values if v is not None)
    assert sum(r["count"] for r in R.tag_counts(df, "genres", "genre").collect()) == expected


row = st.tuples(
    st.sampled_from([None, 10, 20]), st.sampled_from([None, "a", "b"]),
    st.sampled_from([None, "2019-01-05", "1989-12-31", "TBA", "2019-02-30"]),
    st.sampled_from([None, -5, 50, 200000]), st.sampled_from([None, -1.0, 5.0, float("nan")]),
    st.sampled_from([None, 3_000_000_000, 7]),
)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25))
def test_cleaning_is_idempotent(spark, rows):
    full = []
    for appid, name, date, play, price, pos in rows:
        base = {f.name: None for f in LISTINGS_SCHEMA.fields}
        base.update(appid=appid, name=name, release_date=date, average_playtime=play, price=price, positive_ratings=pos)
        full.append(tuple(base[f.name] for f in LISTINGS_SCHEMA.fields))
    df = spark.createDataFrame(full, LISTINGS_SCHEMA)
    once = C.clean_catalog(df)
    twice = C.clean_catalog(once.drop("release_year"))
    key = lambda r: tuple(repr(x) for x in r)
    assert sorted(map(key, once.collect())) == sorted(map(key, twice.collect()))  # as text, where NaN equals NaN


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=10**6)), min_size=1, max_size=50),
       st.integers(min_value=1, max_value=6))
def test_split_depends_only_on_the_key(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "appid long")
    a = {r.appid: r.side for r in df.select("appid", split_side().alias("side")).collect()}
    b = df.repartition(parts).select("appid", split_side().alias("side")).collect()
    assert all(a[r.appid] == r.side for r in b)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 500), st.one_of(st.none(), st.integers(0, 9))),
                min_size=1, max_size=60),
       st.integers(min_value=1, max_value=5))
def test_previous_row_matches_brute_force(spark, items, parts):
    base = datetime(2026, 6, 1)
    rows = [(i, k, base + timedelta(minutes=t), v) for i, (k, t, v) in enumerate(items)]
    df = spark.createDataFrame(rows, "snapshot_id long, appid long, crawled_at timestamp, v long")
    got = {r.snapshot_id: r.prev_v for r in previous_in_order(df, "appid", ["crawled_at", "snapshot_id"], ["v"], partitions=parts).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[2], r[0]))
    expected = {}
    for prev, cur in zip([None] + ordered[:-1], ordered):
        expected[cur[0]] = prev[3] if prev is not None and prev[1] == cur[1] else None
    assert got == expected
    assert not any(isinstance(v, float) and math.isnan(v) for v in got.values())


texts = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\\\t;é名')), max_size=8))


@SETTINGS
@given(st.lists(st.tuples(texts, texts, st.one_of(st.none(), st.floats(allow_infinity=False))), min_size=1, max_size=20))
def test_written_csv_reads_back_and_ingests_exactly(spark, rows):
    import glob
    import os
    import tempfile

    from pyspark.sql import types as T

    from gamelens.sources import csv_lines as L
    from gamelens.sources.csv import read_catalog_csv, write_csv

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("a", T.StringType()),
                           T.StructField("b", T.StringType()), T.StructField("x", T.DoubleType())])
    data = [(i,) + r for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, schema)
    out = os.path.join(tempfile.mkdtemp(prefix="prop-csv-"), "t")
    write_csv(df, out, single_file=True)
    key = lambda r: r[0]
    back = sorted(read_catalog_csv(spark, out, schema=schema, keep_empty_strings=True).collect(), key=key)
    same = lambda u, v: (u != u and v != v) or u == v
    assert len(back) == len(data)
    for got, exp in zip(back, data):
        assert all(same(g, e) for g, e in zip(got, exp)), (got, exp)

    part = glob.glob(os.path.join(out, "part-*.csv"))[0]
    with open(part, encoding="utf-8") as fh:
        lines = fh.read().split("\n")
    if lines and lines[-1] == "":
        lines = lines[:-1]
    table = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no int, line string")
    classified = L.classify(table, schema)
    assert classified.where("kind = 'quarantined'").count() == 0
    ingested = sorted(L.typed_records(classified, schema).collect(), key=key)
    for got, exp in zip(ingested, data):
        assert all(same(g, e) for g, e in zip(got, exp)), (got, exp)
