"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Equal fingerprints collapse first, so copies cost one row whatever their number.  Distinct
fingerprints are then linked by the general pigeonhole principle: the 64 bits are grouped
into partitions, each with a threshold of its own, such that two fingerprints within the
distance differ by no more than the threshold in at least one partition.  Partitions hold
correlated bits; the thresholds minimise the expected work, which follows from how often
each bit is set over all fingerprints.  Candidates that share a probed value are verified
bit by bit inside the join, so only true links leave it.  For groups, fingerprints first
gather around the smallest one that shares a value with them, and only links between
different gatherings leave the join, so a dense cluster doesn't give all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelens.llm.components import components

BITS = 64
SEED = 42
_BLOCK = 1 << 16
#: Work of writing, shuffling and sorting one probe row, in comparisons of two fingerprints.
ROW_WORK = 50


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text: a bit is set if it is set in over half the shingle hashes.

    A-Z count as lower case.  A text of fewer words than a shingle is one shingle; a text
    without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    ends = ends[-n:].tolist()
    starts = starts[:n].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, _BLOCK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at : at + _BLOCK], ends[at : at + _BLOCK])], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint of each text as a long."""

    @F.pandas_udf("long")
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return column(text)


def bit_counts(prints: DataFrame, column: str = "fingerprint") -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bit i and bit j set (64 x 64)."""

    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch[column].to_numpy("int64").astype(">i8")
            bits = np.unpackbits(values.view(np.uint8)).reshape(-1, BITS)[:, ::-1].astype(np.float32)
            counts += bits.T @ bits
        i, j = np.nonzero(counts)
        yield pd.DataFrame({"i": i, "j": j, "n": counts[i, j].astype("int64")})

    both = np.zeros((BITS, BITS))
    for i, j, n in prints.select(column).mapInPandas(together, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n")).collect():
        both[i, j] = n
    return prints.count(), both


def correlated_groups(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Splits the bits into groups of nearly equal size, each grown from its most correlated bits."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    tie = np.abs((both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread))
    left, groups = list(range(BITS)), []
    for part in range(parts):
        size = len(left) // (parts - part)
        strength = tie[np.ix_(left, left)].sum(axis=1)
        group = [left.pop(int(strength.argmax()))]
        while len(group) < size:
            group.append(left.pop(int(tie[np.ix_(left, group)].sum(axis=1).argmax())))
        groups.append(sorted(group))
    return groups


def _work(n: int, share: np.ndarray, group: list[int]) -> list[float]:
    """Expected work of probing a partition with threshold -1 (not at all), 0, 1, ..."""
    differ = np.array([1.0])
    for p in share[group]:
        q = 2 * p * (1 - p)
        differ = np.append(differ * (1 - q), 0) + np.append(0, differ * q)
    probes = np.cumsum([comb(len(group), k) for k in range(len(group) + 1)])
    return [0.0, *(n * (1 + probes) * ROW_WORK + n * n / 2 * np.cumsum(differ))]


def plan_partitions(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The (bits, threshold) of each probed partition with the least expected work.

    Thresholds satisfy sum(threshold + 1) = distance + 1, so no pair within the distance is
    missed.  They are chosen by dynamic programming for each number of partitions.
    """
    share, best = np.diag(both) / max(n, 1), (float("inf"), [])
    for parts in range(1, distance + 2):
        groups = correlated_groups(n, both, parts)
        plans: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for group in groups:
            work, longer = _work(n, share, group), {}
            for spent, (cost, chosen) in plans.items():
                for units in range(distance + 2 - spent):
                    option = (cost + work[units], chosen + ([(group, units - 1)] if units else []))
                    if option[0] < longer.get(spent + units, (float("inf"),))[0]:
                        longer[spent + units] = option
            plans = longer
        best = min(best, plans[distance + 1], key=lambda x: x[0])
    return best[1]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _probe_keys(distinct: DataFrame, distance: int, column: str) -> tuple[Column, Column]:
    """The keys (part, value) under which a fingerprint is found, and those it looks up."""
    def key(part: int, value: Column) -> Column:
        return F.struct(F.lit(part).alias("part"), value.alias("value"))

    index, probes = [], []
    for k, (bits, threshold) in enumerate(plan_partitions(*bit_counts(distinct, column), distance)):
        part = F.col(column).bitwiseAND(F.lit(_signed(bits)))
        masks = ",".join(str(_signed(m)) for size in range(threshold + 1) for m in combinations(bits, size))
        index.append(key(k, part))
        probes.append(F.transform(F.split(F.lit(masks), ",").cast("array<long>"), lambda mask: key(k, part.bitwiseXOR(mask))))
    return F.array(*index), F.concat(*probes)


def _within(distance: int, a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance


def _near_pairs(distinct: DataFrame, distance: int, column: str, index: Column, probes: Column, more: tuple[str, ...] = ()) -> DataFrame:
    """Pairs (a, b), a < b, within ``distance`` bits, repeated for every key they share; ``more`` columns get the suffixes _a and _b."""
    side = lambda name, keys: distinct.select(
        F.col(column).alias(name), *[F.col(c).alias(f"{c}_{name}") for c in more], F.explode(keys).alias("key"),
    ).select("*", "key.*").drop("key")
    return side("a", probes).join(side("b", index), ["part", "value"]).where((F.col("a") < F.col("b")) & _within(distance, "a", "b"))


def fingerprint_links(distinct: DataFrame, distance: int, column: str = "fingerprint") -> DataFrame:
    """Links (a, b), a < b, of all different fingerprints within ``distance`` bits.

    ``distinct`` holds each fingerprint once and is read several times.
    """
    return _near_pairs(distinct, distance, column, *_probe_keys(distinct, distance, column)).select("a", "b").distinct()


def group_links(distinct: DataFrame, distance: int, column: str = "fingerprint") -> DataFrame:
    """Links (a, b) that join the same fingerprints as ``fingerprint_links``, but far fewer in dense clusters.

    Each fingerprint is tied to its centre: the smallest fingerprint within ``distance`` that
    comes first under one of its keys.  Close fingerprints with different centres tie those.
    """
    index, probes = _probe_keys(distinct, distance, column)
    keyed = distinct.select(F.col(column).alias("a"), F.explode(index).alias("key"))
    first = keyed.groupBy("key").agg(F.min("a").alias("first"))
    centre = F.min(F.when(_within(distance, "a", "first"), F.col("first")).otherwise(F.col("a")))
    gathered = keyed.join(first, "key").groupBy("a").agg(centre.alias("centre")).withColumnRenamed("a", column).checkpoint()
    between = (
        _near_pairs(gathered, distance, column, index, probes, ("centre",)).where("centre_a != centre_b")
        .select(F.least("centre_a", "centre_b").alias("a"), F.greatest("centre_a", "centre_b").alias("b")).distinct()
    )
    return gathered.select(F.col("centre").alias("a"), F.col(column).alias("b")).where("a != b").unionAll(between)


def simhash_groups(docs: DataFrame, shingle_words: int = 4, distance: int = 4, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every document.

    component_id is the smallest doc_id that can be reached over links of fingerprints within
    ``distance`` bits.  Null and empty texts have fingerprint 0 and are linked like any other;
    repeated rows each get a row.  A document whose id is null takes part, and has a null
    component only if no document of the component has an id.
    """
    prints = docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), shingle_words).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    nodes = components(group_links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    members = distinct.join(nodes, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = members.join(first, "component").select("fingerprint", "component_id").checkpoint()
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 4, distance: int = 4, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, nulls first."""
    keyed = docs.withColumn("_key", F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash")))
    groups = simhash_groups(keyed, shingle_words, distance, text, "_key")
    first = groups.select(F.col("component_id").alias("_key")).distinct()
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)
