"""Hash trees against a version that builds them whole, on rows made up for the test."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gamelens.llm import merkle

SCHEMA = "doc_id long, lang string, root string, text string, altered string"


def joined(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([joined(*found[-1][i : i + 8]) for i in range(0, len(found[-1]), 8)])
    return found


def siblings(tree: list[list[str]], at: int) -> list[tuple[list[str], list[str]]]:
    steps = []
    for level in tree[:-1]:
        start = at - at % 8
        steps.append((level[start:at], level[at + 1 : start + 8]))
        at //= 8
    return steps


def whole_trees(rows: list[tuple]) -> list[tuple]:
    """(doc_id, digest, subroot, root, proof, version) of rows of (doc_id, lang, digest, received)."""
    first = lambda value: (value is not None, value or type(value)())
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2]))
    langs = list(dict.fromkeys(r[1] for r in rows))
    trees = {lang: levels([r[2] for r in rows if r[1] == lang]) for lang in langs}
    top, found, at = levels([trees[lang][-1][0] for lang in langs]), [], dict.fromkeys(langs, 0)
    for doc_id, lang, digest, received in rows:
        steps = siblings(trees[lang], at[lang]) + siblings(top, langs.index(lang))
        at[lang] += 1
        version = [received]
        for left, right in steps:
            version.append(joined(*left, version[-1], *right))
        found.append((doc_id, digest, trees[lang][-1][0], top[-1][0], "".join("".join(left + right) for left, right in steps), version))
    return found


@pytest.fixture(scope="module")
def leaves(spark):
    sizes = {"one": 1, "eight": 8, "nine": 9, "": 513, None: 3}
    rows = [(i, lang, "clash", f"Text {i}", f"text {i}" if i % 3 else f"Text {i}") for lang, n in sizes.items() for i in range(n)]
    rows += [(2, "nine", None, "Text 2", "text 2"), (None, "nine", None, None, None), (None, None, None, "", ""), (7, "long", None, "x" * 50_000, "x")]
    digest = lambda text: merkle.row_digest(F.col("doc_id"), F.col("lang"), F.col(text))
    return spark.createDataFrame(rows, SCHEMA).select("doc_id", "lang", "root", digest("text").alias("digest"), digest("altered").alias("received"))


def test_proofs_and_versions_equal_those_of_whole_trees(leaves):
    proven = merkle.prove(leaves, "lang", "doc_id").select("doc_id", "digest", "subroot", "root", "proof", "version")
    given = [tuple(r) for r in leaves.select("doc_id", "lang", "digest", "received").collect()]
    assert sorted(map(str, (tuple(r) for r in proven.collect()))) == sorted(map(str, whole_trees(given)))


def test_only_altered_rows_lead_to_another_root(leaves):
    proven = merkle.prove(leaves, "lang", "doc_id")
    assert proven.where((F.element_at("version", -1) == F.col("root")) != (F.col("digest") == F.col("received"))).count() == 0


def test_row_digest_tells_null_from_empty_and_counts_bytes(spark):
    row = spark.createDataFrame([(12, "é", None, "")], "a int, b string, c string, d string")
    assert row.select(merkle.row_digest(*map(F.col, "abcd"))).first()[0] == joined("2:12", "2:é", "-", "0:")


def test_a_table_of_one_row_or_none(leaves):
    only = merkle.prove(leaves.where("lang = 'one'"), "lang", "doc_id").first()
    assert only.root == only.subroot == only.digest and only.proof == "" and only.version == [only.received]
    assert merkle.prove(leaves.limit(0), "lang", "doc_id").count() == 0
