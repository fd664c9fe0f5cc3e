"""The trie against a version that lists every opening, on conversations made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from gamelens.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def every_opening(turns: dict[int, tuple]) -> set[tuple]:
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for conv_id, own in turns.items():
        for depth in range(len(own) + 1):
            members[own[:depth]].append(conv_id)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)
    for opening in sorted(members, key=len, reverse=True):
        leaves[opening] = sum(leaves[x] for x in children[opening]) or 1
        own = (len(members[opening]) - 1) * len(opening[-1][1]) if opening else 0
        saved[opening] = own + sum(saved[x] for x in children[opening])
    return {
        (min(ids), len(x), min(members[x[:-1]]) if x else None, len(ids), len(children[x]), leaves[x], saved[x],
         sha256(",".join(str(i) for i in sorted(ids) if len(turns[i]) == len(x)).encode()).hexdigest())
        for x, ids in members.items()
    }


def table(spark, turns: dict[int, tuple]):
    rows = [(i, k, role or None, text or None, "clash") for i, own in turns.items() for k, (role, text) in enumerate(own)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(5)
    made = {i: tuple((rng.choice(["user", "agent", ""]), rng.choice(["Hi", "Öl", ""])) for _ in range(rng.randint(1, 6))) for i in range(400)}
    copies = {1000 + i: (("user", "Hello"),) * 3 for i in range(300)}
    deep = {2000 + i: (("user", "Hello"),) * (200 + i % 4) for i in range(10)}
    return made | copies | deep | {3000: (("user", "x" * 50_000),)}


@pytest.mark.parametrize("left_over", [1000, 6])
def test_trie_equals_the_listed_openings(spark, turns, monkeypatch, left_over):
    monkeypatch.setattr(prefix_trie, "LEFT_OVER", left_over)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = prefix_trie.prefix_trie(prefix_trie.conversations(table(spark, turns))).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == every_opening(turns)


def test_conversations_without_turns_end_at_the_root(spark):
    given = spark.createDataFrame([(5, []), (3, [])], "conv_id long, turns array<string>")
    assert [tuple(r)[:7] for r in prefix_trie.prefix_trie(given).collect()] == [(3, 0, None, 2, 0, 1, 0)]
    assert prefix_trie.prefix_trie(given.limit(0)).count() == 0


def test_turn_order_and_rows_without_a_conversation(spark):
    rows = [(1, 2, "user", "b", None), (1, None, "user", "a", None), (1, 2, "user", "b", None), (None, 1, "user", "lost", None)]
    made = prefix_trie.conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    a, b = (spark.range(1).select(prefix_trie.turn_key(*(prefix_trie.F.lit(x) for x in ("user", text)))).first()[0] for text in "ab")
    assert [(r.conv_id, r.turns) for r in made] == [(1, [a, b, b])]
