"""Token ids of a corpus in compact binary files, written and read back with Spark.

Ids are replaced by their frequency rank over the whole corpus, so common ones are small
numbers.  A rank takes one to four bytes.  Its length goes to a separate stream of control
bytes, two bits each, and its value to a stream of data bytes, which lets numpy decode a
document with one table lookup per control byte.

The files are Parquet tables, which any store that Spark reaches can hold: one row per
document in ascending order of its id, cut into parts by ranges of ids, beside a small table
with the id of each rank.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gamelens.llm.run_cache import TEXTS, RunCache

#: Words handed to the tokenizer in one string, and strings in one call.
WORDS, STRINGS = 50, 200
#: Words whose ids a task remembers.
REMEMBERED = 600_000
_WORDS = re.compile("[^\t-\r ]+")
#: How the tokenizer cuts lower-case text in Latin letters, which it does before merging.
_PIECES = re.compile("[a-zªµºß-öø-ſ]+|'s|'t|'re|'ve|'m|'ll|'d|[0-9²³¹¼-¾]|[^\t-\r \x85\xa0a-zªµºß-öø-ſ0-9²³¹¼-¾]+")
_NOT_LATIN = re.compile("[^\x00-ſ]")
_FACTORS = np.array([1, 4, 16, 64], np.uint8)
#: For each control byte, which of the four bytes of its four values are stored.
_STORED = np.arange(4) < ((np.arange(256)[:, None] // _FACTORS) % 4 + 1)[:, :, None]


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit values."""
    lengths = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    control = np.append(lengths, np.zeros(-len(values) % 4, np.uint8)).reshape(-1, 4) @ _FACTORS
    stored = _STORED[control].reshape(-1, 4)[: len(values)]
    return control.astype(np.uint8).tobytes(), values.astype("<u4").view(np.uint8).reshape(-1, 4)[stored].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values behind control and data bytes."""
    stored = _STORED[np.frombuffer(control, np.uint8)].reshape(-1, 4)[:count]
    values = np.zeros((count, 4), np.uint8)
    values[stored] = np.frombuffer(data, np.uint8)
    return values.view("<u4").ravel()


def _cut(text: str) -> list[str]:
    """Stretches of a text that no token spans: the tokenizer's own pieces, or else whole words."""
    latin = "<|" not in text and (text.isascii() or not _NOT_LATIN.search(text))
    return _PIECES.findall(text.lower()) if latin else _WORDS.findall(text)


@lru_cache(maxsize=1)
def _cache(definition: str) -> RunCache:
    """One memory of words for all tasks of a Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core already
    tokenizer = Tokenizer.from_str(definition)

    def tokenise(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        groups = [words[at : at + WORDS] for at in range(0, len(words), WORDS)]
        ids, counts = [], []
        for at in range(0, len(groups), STRINGS):
            part = groups[at : at + STRINGS]
            for group, found in zip(part, tokenizer.encode_batch([" ".join(x) for x in part], add_special_tokens=False)):
                word_ends = np.cumsum([len(word) + 1 for word in group])
                starts = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
                ids.append(np.array(found.ids, np.int32))
                counts.append(np.bincount(np.searchsorted(word_ends, starts, "right"), minlength=len(group)))
        return np.concatenate(ids), np.concatenate(counts)

    return RunCache(_cut, tokenise, REMEMBERED)


def _slices(batches: Iterator[pa.Array]) -> Iterator[list]:
    """The values of Arrow batches, few at a time, which bounds a task's memory."""
    for batch in batches:
        for at in range(0, len(batch), TEXTS):
            yield batch.slice(at, TEXTS).to_pylist()


def _encode(text: Column, definition: str, end_id: int, width: str) -> Column:
    """Ids of each text and the end id, as numbers of the given numpy type."""

    @F.arrow_udf("binary")
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _cache(definition)
        for texts in _slices(batches):
            yield pa.array([np.append(x, end_id).astype(width).tobytes() for x in cache.encode(texts)], pa.binary())

    return column(text)


def _frequency_order(encoded: DataFrame, width: str) -> list[int]:
    """All ids that occur, most frequent first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for ids in _slices(batch["ids"] for batch in batches):
            found = np.bincount(np.frombuffer(b"".join(ids), width), minlength=len(total))
            found[: len(total)] += total
            total = found
        yield pa.RecordBatch.from_pydict({"id": np.flatnonzero(total), "n": total[total > 0]})

    counts = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return [x["id"] for x in counts.orderBy(F.desc("n"), "id").collect()]


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, text: str = "text", doc_id: str = "doc_id") -> None:
    """Encodes every text and writes ``folder``/tokens and ``folder``/ranks, which must not exist.

    Every document ends with ``end_id``; a null or empty text has only that.  Repeated rows are
    written each for itself, and rows without an id come first.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text("utf-8")
    largest = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    width = "<u2" if largest < 1 << 16 else "<u4"
    docs.select(F.col(doc_id).alias("doc_id"), _encode(F.col(text), definition, end_id, width).alias("ids")).write.parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")
    order = np.array(_frequency_order(encoded, width), np.int64)
    spark.createDataFrame(pd.DataFrame({"rank": np.arange(len(order)), "id": order}), "rank long, id long").coalesce(1).write.parquet(f"{folder}/ranks")
    rank = np.zeros(order.max(initial=0) + 1, np.uint32)
    rank[order] = np.arange(len(order))

    @F.arrow_udf("n_tokens long, control binary, data binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _slices(batches):
            control, data = zip(*(pack(rank[np.frombuffer(x, width)]) for x in ids))
            counts = pa.array([len(x) // np.dtype(width).itemsize for x in ids], pa.int64())
            yield pa.StructArray.from_arrays([counts, pa.array(control, pa.binary()), pa.array(data, pa.binary())], ["n_tokens", "control", "data"])

    (
        encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .select("doc_id", F.spark_partition_id().alias("part"), packed("ids").alias("packed"))
        .select("doc_id", "packed.*", "part").write.parquet(f"{folder}/tokens")
    )


def read_token_files(docs: DataFrame, ranks: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in the files.

    start counts the ids of all documents before it; ids_crc32 covers the decoded ids as
    little-endian 32-bit numbers.
    """
    order = np.array([x["id"] for x in ranks.orderBy("rank").collect()], np.uint32)

    @F.pandas_udf("long")
    def checksum(control: pd.Series, data: pd.Series, count: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(order[unpack(c, d, n)].astype("<u4").tobytes()) for c, d, n in zip(control, data, count)], dtype="int64")

    parts = docs.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row per file part
    before = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, 0))
    return (
        docs.select("part", "doc_id", "n_tokens", checksum("control", "data", "n_tokens").alias("ids_crc32"))
        .withColumn("within", within - F.col("n_tokens")).join(before, "part")
        .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
    )
