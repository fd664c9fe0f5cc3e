"""Near-duplicates by shingle sets against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from gamelens.llm import odd_sketch

SCHEMA = "doc_id long, text string, kept string, node string"


def all_pairs(rows: list[tuple], size: int, percent: int) -> dict:
    """doc_id -> (number of shingles, smallest linked doc_id)."""
    sets = {}
    for doc_id, text in rows:
        plain = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        words = [word for word in re.split("[\x20\x09-\x0D]+", plain) if word]
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in sets}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts = []
    for length in (3, 8, 40, 150, 600):
        for _ in range(4):
            base = [word() for _ in range(length)]
            for _ in range(12):
                edited = [word() if rng.random() < rng.choice([0, 0.02, 0.06]) else x for x in base]
                texts.append(rng.choice([" ", "\n", "\t "]).join(edited))
    texts += [None, "", " \n", "É", "é", "One TWO", "one two", "x" * 50_000, texts[-1].upper(), " ".join(word() for _ in range(30_000))]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(*row, "clash", None) for row in rows + rows[:3]], SCHEMA)
    found = odd_sketch.near_duplicate_groups(docs, shingle_words=4, percent=80).collect()
    assert len(found) == len(rows) + 3
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == all_pairs(rows, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_missing_ids_and_no_documents(spark):
    docs = spark.createDataFrame([(None, "the same words", None, None), (4, "the same words", None, None), (None, None, None, None)], SCHEMA)
    found = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in odd_sketch.near_duplicate_groups(docs).collect()}
    assert found == {(None, 1, 4, False), (4, 1, 4, True), (None, 0, None, True)}
    assert odd_sketch.near_duplicate_groups(docs.limit(0)).count() == 0


def test_sketches_of_sets_at_the_limit_stay(spark):
    rng = np.random.default_rng(2)
    rows = []
    for union in (9, 45, 300, 3000, 30_000):
        for _ in range(20):
            hashes = rng.integers(0, 1 << 64, union, np.uint64)
            sides = [np.sort(x) for x in (hashes[: union * 9 // 10], np.concatenate((hashes[: union * 8 // 10], hashes[union * 9 // 10 :])))]
            rows.append(tuple((len(x), odd_sketch.odd_sketch(x).tolist()) for x in sides))
    side = "struct<n_shingles: long, sketch: array<long>>"
    pairs = spark.createDataFrame(rows, f"a {side}, b {side}")
    pairs = pairs.withColumns({name: F.col(name).withField("sketch", odd_sketch._words(f"{name}.sketch")) for name in "ab"})
    assert pairs.where(~odd_sketch._may_be_similar("a", "b", 0.75)).count() == 0


def test_few_texts_are_exchanged_for_the_full_sets(spark):
    docs = spark.range(-5000, 5000).select("id", F.lit("text").alias("text")).unionAll(spark.sql("select null, 'text'"))
    members = docs.where("id % 100 = 0 or id is null").select(F.col("id").alias("first_id"))
    found = [r.id for r in odd_sketch._narrowed(docs, members).collect()]
    assert {None, *range(-5000, 5000, 100)} <= set(found) and len(found) == len(set(found)) < 150
    assert odd_sketch._narrowed(docs, members.limit(0)).count() == 0
