"""Similar games, tags that go together and rank correlations, against SQL and brute force."""

from __future__ import annotations

import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gamelens.operators.numbering import number_rows, running_total
from gamelens.operators.ranks import rank_correlation
from gamelens.operators.similarity import similar_items
from gamelens.plans import relations as P
from gamelens.sources.tables import read_listings
from gamelens.workspace import checkpoint_root
from tests.conftest import assert_same_rows

CASES = [(P.tag_associations, P.TAG_ASSOCIATIONS_SQL), (P.measure_correlations, P.MEASURE_CORRELATIONS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_relation_matches_sql(spark, mid_dir, odd_dir, job, sql):
    for folder in (mid_dir, odd_dir):
        assert_same_rows(job(spark, folder), sql, folder)


def nearest(sets: dict[int, set], count: int) -> dict[int, list[tuple]]:
    """The most similar others of every item that has tokens."""
    found = {}
    for item, own in sets.items():
        others = ((-len(own & x) / len(own | x), other) for other, x in sets.items() if other != item and own & x)
        found[item] = [(other, -s) for s, other in sorted(others)[:count]]
    return found


def check(found, sets: dict[int, set], count: int) -> float:
    """Checks what holds for every suggestion; returns the share of the best possible similarity."""
    got, best = defaultdict(list), nearest(sets, count)
    for r in sorted(found, key=lambda r: (r.item, r.rank)):
        got[r.item].append((r.similar, r.similarity))
        assert r.similar != r.item and r.similarity == len(sets[r.item] & sets[r.similar]) / len(sets[r.item] | sets[r.similar])
        assert r.rank == len(got[r.item])
    for item, others in best.items():
        assert len(got[item]) == len(others) == len({x for x, _ in got[item]})
        assert got[item] == sorted(got[item], key=lambda x: (-x[1], x[0]))
    return sum(s for x in got.values() for _, s in x) / sum(s for x in best.values() for _, s in x)


def test_similar_games_are_nearly_the_most_similar(spark, small_dir):
    tags = defaultdict(set)
    for r in read_listings(spark, small_dir).where("appid is not null").select("appid", "steamspy_tags").collect():
        tags[r.appid] |= {x.strip(" ") for x in (r.steamspy_tags or "").lower().split(";")} - {""}
    found = P.similar_games(spark, small_dir).withColumnRenamed("appid", "item").withColumnRenamed("similar_appid", "similar")
    assert check(found.collect(), {k: v for k, v in tags.items() if v}, 10) >= 0.9


def test_common_rare_and_equal_token_sets(spark):
    rng = random.Random(6)
    sets = {i: {"common"} | {f"t{rng.randint(0, 60)}" for _ in range(rng.randint(0, 5))} for i in range(1500)}
    sets |= {2000 + i: {"same", "set"} for i in range(300)} | {3000: {"alone"}, 3001: {"pair", "t1"}, 3002: {"pair"}} | {4000 + i: {"rare", f"own{i}", f"more{i}"} for i in range(14)}
    items = spark.createDataFrame([(i, list(x)) for i, x in sets.items()] + [(5000, [])], "item long, tokens array<string>")
    assert check(similar_items(items).collect(), sets, 10) >= 0.9
    assert similar_items(items.where("item = 5000")).count() == 0


def test_similar_items_take_little_disk(spark):
    sets = spark.range(20_000).select(F.col("id").alias("item"), F.array(*[(F.xxhash64("id", F.lit(i)) % 50).cast("string") for i in range(6)]).alias("tokens"))
    root = Path(checkpoint_root(spark))
    used = lambda: sum(x.stat().st_size for x in root.rglob("*") if x.is_file())
    before = used()
    assert similar_items(sets.withColumn("tokens", F.array_distinct("tokens"))).count() == 200_000
    assert used() - before < 200 * 20_000


def test_rank_correlation_with_ties_and_constant_measures(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 9), rng.choice([None, 1, 2, 3]), 4) for _ in range(200)] + [(None, 1, 4)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    known = [(a, b) for a, b, _ in rows if a is not None and b is not None]
    rank = lambda values: [sum(x < v for x in values) + (sum(x == v for x in values) + 1) / 2 for v in values]
    ra, rb = (rank([x[i] for x in known]) for i in (0, 1))
    mean = (len(known) + 1) / 2
    dot = lambda x, y: sum((p - mean) * (q - mean) for p, q in zip(x, y))
    got = rank_correlation(df, F.col("a"), F.col("b")).first()
    assert got.row_count == len(known) and got.correlation == pytest.approx(dot(ra, rb) / (dot(ra, ra) * dot(rb, rb)) ** 0.5)
    assert tuple(rank_correlation(df, F.col("a"), F.col("c")).first()) == (200, None)
    assert tuple(rank_correlation(df.limit(0), F.col("a"), F.col("b")).first()) == (0, None)


def test_numbers_and_totals_follow_the_order(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("x"), F.lit(2).alias("n")).repartition(7)
    assert number_rows(rows, F.desc("x")).where("position != 999 - x").count() == 0
    assert running_total(rows, "x", amount="n").where("before != 2 * x").count() == 0
    assert number_rows(rows.limit(0), "x").count() == running_total(rows.limit(0), "x", amount="n").count() == 0


def test_owner_ranges_of_any_length_compare_by_size(spark):
    low, _ = P.range_bounds("owners")
    rows = spark.createDataFrame([("9-10",), ("1" + "0" * 40 + "-2",), ("0010-11",), ("8",)], "owners string")
    assert [r.owners[:4] for r in rows.orderBy(low.desc_nulls_last()).collect()] == ["1000", "0010", "9-10", "8"]
