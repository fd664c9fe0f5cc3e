"""Near-duplicate documents by MinHash bands, odd sketches and a check of the full shingle sets.

Documents with equal sets collapse first.  Sets that agree in a band of MinHash values are
candidates; at a similarity of 0.8 a pair is missed with a chance below one in ten million.  Further
MinHash samples of each set are folded into a bitmap by parity.  The bits in which two bitmaps
differ tell how many samples do, most precisely for similar sets, so most false candidates end
inside the join.  What is left is confirmed on the full sets.

A group of many near copies is never paired out.  Each set is first compared with a few leaders of
its bands, which joins the bulk of a group; then only sets that are still in different groups meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelens.llm.components import components

BANDS, ROWS = 32, 4
#: One-permutation MinHash samples that are folded into a sketch of as many bits.
SAMPLES = BITS = 2048
#: Leaders with which a set is compared in each band.
LEADERS = 4
#: Standard deviations by which a sketch may miss the similarity before a pair is dropped unchecked.
DEVIATIONS = 5
#: Bits by which documents are preselected before their texts are exchanged.
PLACES = 1 << 24
_BLOCK = 1 << 16
_random = np.random.default_rng(20)
_MASKS = _random.integers(0, 1 << 32, BANDS * ROWS, np.uint32)
_FACTORS = _random.integers(0, 1 << 31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles.

    A-Z count as lower case.  Fewer words than a shingle are one shingle; no words give none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = np.concatenate(([0], ends[:-1] + 1))[:n].tolist(), ends[-n:].tolist()
    digest, blocks = xxhash.xxh3_64_intdigest, []
    for at in range(0, n, _BLOCK):
        blocks.append(np.array([digest(joined[a:b]) for a, b in zip(starts[at : at + _BLOCK], ends[at : at + _BLOCK])], np.uint64))
    return np.unique(np.concatenate(blocks))


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One key for each band of MinHash values of a set that isn't empty."""
    short, least = (hashes >> np.uint64(32)).astype(np.uint32)[:, None], np.full(BANDS * ROWS, (1 << 32) - 1, np.uint32)
    for at in range(0, len(short), 256):
        np.minimum(least, ((short[at : at + 256] ^ _MASKS) * _FACTORS).min(axis=0), out=least)
    return np.array([xxhash.xxh3_64_intdigest(band.tobytes(), i) for i, band in enumerate(least.reshape(BANDS, ROWS))], np.uint64).view(np.int64)


def odd_sketch(hashes: np.ndarray) -> np.ndarray:
    """The parity of the set's MinHash samples at each bit, as 64-bit words."""
    samples = hashes[np.unique(hashes % np.uint64(SAMPLES), return_index=True)[1]]  # the least of each residue
    at = (samples * _SPREAD) >> np.uint64(64 - BITS.bit_length() + 1)
    return np.packbits(np.bincount(at.astype(np.int64), minlength=BITS) & 1).view(np.int64)


def _signed_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """id, the size and key of its shingle set, the set's bands and sketch; the last three are null for an empty set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, shingle_words) for text in batch["text"].to_pylist()]
            columns = [
                batch["id"], pa.array([len(x) for x in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_hexdigest(x.tobytes()) if len(x) else None for x in sets], pa.string()),
                pa.array([band_keys(x) if len(x) else None for x in sets], pa.list_(pa.int64())),
                pa.array([odd_sketch(x) if len(x) else None for x in sets], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_key", "bands", "sketch"])

    return docs.mapInArrow(sign, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, set_key string, bands array<long>, sketch array<long>")


def _may_be_similar(a: str, b: str, similarity: float, deviations: float = DEVIATIONS) -> Column:
    """Whether the sketches of two sets allow the similarity.

    The sizes of the sets tell how many samples may differ at most; the bits in which the sketches
    differ are compared with what so many samples would set, and some standard deviations more.
    """
    sizes = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    load = sizes / F.lit((1 + similarity) * SAMPLES)  # shingles of both sets for each sample
    empty = F.exp(-load)
    differing = F.lit(SAMPLES * (1 - similarity)) * (2 * (1 - empty) - load * empty)
    spread = F.sqrt(differing * (1 - empty) * (2 - empty) + 2 * differing * differing / BITS)
    most = F.lit(BITS / 2) * (1 - F.exp((differing + deviations * spread) * F.lit(-2 / BITS))) + 2
    words = [F.bit_count(F.col(f"{a}.sketch.w{i}").bitwiseXOR(F.col(f"{b}.sketch.w{i}"))) for i in range(BITS // 64)]
    return reduce(add, words) <= most


def _words(sketch: str) -> Column:
    """A sketch as a struct, whose fields Spark compares faster than array elements."""
    return F.struct(*[F.get(sketch, F.lit(i)).alias(f"w{i}") for i in range(BITS // 64)])


def _candidates(sets: DataFrame) -> DataFrame:
    """The sets that share a band with another one, with the keys of these bands."""
    index = sets.select("node", F.explode("bands").alias("key"))
    shared = index.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    keys = index.join(shared, "key").groupBy("node").agg(F.sort_array(F.collect_list("key")).alias("keys"))  # BANDS at most
    return sets.select("node", "first_id", "set_key", "n_shingles", _words("sketch").alias("sketch")).join(keys, "node")


def _leader_pairs(members: DataFrame, similarity: float) -> DataFrame:
    """Each set with the foremost similar leaders of its bands, for LEADERS orders of all sets."""
    found = None
    for order in range(LEADERS):
        place = F.xxhash64("node", F.lit(order))
        first = members.groupBy("key").agg(F.min(F.struct(place.alias("place"), "node")).alias("first")).select("key", "first.*")
        leader = first.join(members.select("key", "node", "n_shingles", "sketch"), ["key", "node"])
        similar = members.alias("a").join(leader.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.node") != F.col("b.node")) & _may_be_similar("a", "b", similarity, 0))
        pairs = similar.groupBy(F.col("a.node").alias("a")).agg(F.min(F.struct("b.place", "b.node"))["node"].alias("b"))
        found = pairs if found is None else found.unionAll(pairs)
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _open_pairs(members: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """All pairs of sets that share a band, may be similar and are in different groups, each from the first band they share."""
    grouped = members.join(groups.withColumnRenamed("component", "grouped"), "node", "left").withColumn("component", F.coalesce("grouped", "node")).drop("grouped")
    several = grouped.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("key")
    rows = grouped.join(several, "key").checkpoint()
    new = ~F.coalesce(F.arrays_overlap("a.earlier", "b.earlier"), F.lit(False))
    apart = (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.component") != F.col("b.component"))
    return rows.alias("a").join(rows.alias("b"), apart & _may_be_similar("a", "b", similarity) & new).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def _confirmed(pairs: DataFrame, full_sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        def check(x: bytes, y: bytes) -> bool:
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * both >= percent * (len(x) + len(y) - both)

        return pd.Series([check(x, y) for x, y in zip(a, b)], dtype=bool)

    side = lambda name: full_sets.select(F.col("node").alias(name), F.col("hashes").alias(f"hashes_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(similar("hashes_a", "hashes_b")).select("a", "b").checkpoint()


def _narrowed(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The documents whose id may be a first_id of ``members``, and few others.

    Ids are looked up in a bitmap of fixed size, so that most texts need not be exchanged.
    """
    place = lambda name: F.pmod(F.xxhash64(name), F.lit(PLACES)) + 1
    bitmaps = members.groupBy(F.bitmap_bucket_number(place("first_id")).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place("first_id"))).alias("bits"))
    at = F.bitmap_bit_position(place("id"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = docs.join(F.broadcast(bitmaps), F.bitmap_bucket_number(place("id")) == F.col("bucket"))
    return marked.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(docs.columns)


def _full_sets(docs: DataFrame, members: DataFrame, shingle_words: int) -> DataFrame:
    """node and hashes of the given sets, read from the text of a document that has each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, shingle_words).tobytes() for text in batch["text"].to_pylist()]
            right = [xxhash.xxh3_128_hexdigest(x) == key for x, key in zip(sets, batch["set_key"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(sets, pa.binary())], ["node", "hashes"]).filter(pa.array(right, pa.bool_()))

    named = _narrowed(docs, members).join(members.select("node", "first_id", "set_key"), F.col("id").eqNullSafe(F.col("first_id")))
    return named.select("node", "set_key", "text").mapInArrow(read, "node long, hashes binary").dropDuplicates(["node"]).checkpoint()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Documents are linked when their sets of distinct word shingles have at least ``percent`` percent
    of their union in common.  component_id is the smallest doc_id that can be reached over links,
    and the document of that id is kept.  Null texts and texts without words have no shingles and
    are linked with nothing.  Repeated rows each get a row.  ``doc_id`` should name one text each; a
    document without an id takes part, and counts as kept only if nothing it is linked with has one.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    signed = _signed_sets(docs, shingle_words).checkpoint()
    once = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("first_id"), F.first(F.struct("n_shingles", "bands", "sketch")).alias("set"))
    sets = once.select(F.monotonically_increasing_id().alias("node"), "set_key", "first_id", "set.*").checkpoint()
    near = _candidates(sets).checkpoint()
    full_sets = _full_sets(docs, near, shingle_words)
    exploded = near.select("node", "n_shingles", "sketch", "keys", F.posexplode("keys").alias("place", "key"))
    members = exploded.select("node", "n_shingles", "sketch", "key", F.slice("keys", F.lit(1), F.col("place")).alias("earlier"))
    links = _confirmed(_leader_pairs(members, percent / 100), full_sets, percent)
    links = links.unionAll(_confirmed(_open_pairs(members, components(links), percent / 100), full_sets, percent))
    grouped = sets.select("node", "set_key", "first_id").join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(first, "component").select("set_key", "component_id").checkpoint()
    with_words = signed.where("n_shingles > 0").join(found, "set_key").select("id", "n_shingles", "component_id")
    every = with_words.unionAll(signed.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id")))
    return every.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
