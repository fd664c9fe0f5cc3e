"""Byte-level BPE encoding by replaying merges over many words at once, and decoding.

Each task treats the distinct words of its batches as one small corpus.  All their bytes
lie in one array, and an inverted index leads from the rank of a token pair to the places
where the pair occurs.  Merges are applied in rank order, everywhere at once, and only the
neighbours of a merged pair are looked up again.  Words seen before cost one dictionary
lookup.
"""

from __future__ import annotations

import base64
import heapq
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from gamelens.llm.run_cache import RunCache

#: How a text is cut before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
    r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)
#: Texts that are encoded together, and runs that a worker remembers: they bound its memory.
TEXTS, REMEMBERED = 250, 60_000
_SPACE = "\t-\r \x85\xa0  -     　"
#: Runs that the split pattern never matches across, so each can be encoded by itself.
_RUNS = re.compile(f"[{_SPACE}]?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])")
_NONE = np.iinfo(np.int64).max


def _ranks(rank_file: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@lru_cache(maxsize=1)
def _tokens(rank_file: bytes) -> list[bytes]:
    """The bytes of every token id, all that decoding needs."""
    ranks = _ranks(rank_file)
    tokens = [b""] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


class Merges:
    """The ranks of a rank file and every pair of its tokens that joins to another token."""

    def __init__(self, rank_file: bytes) -> None:
        self.ranks = ranks = _ranks(rank_file)
        self.size = max(ranks.values()) + 2  # one id is free, for "no neighbour"
        self.bytes = np.zeros(256, np.int64)
        keys, merged = array("q", [_NONE]), array("q", [_NONE])  # far smaller than lists of numbers
        for token, rank in ranks.items():
            if len(token) == 1:
                self.bytes[token[0]] = rank
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left * self.size + right)
                    merged.append(rank)
        order = np.argsort(keys)
        self.keys, self.merged = np.array(keys)[order], np.array(merged)[order]

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.merged[at], _NONE)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words in a row, and the number of tokens of each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        n = int(ends[-1]) if len(words) else 0
        ids = np.append(self.bytes[np.frombuffer(b"".join(words), np.uint8)], self.size - 1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends[lengths > 0] - 1] = n
        before[(ends - lengths)[lengths > 0]] = n
        alive = np.ones(n + 1, bool)
        rank = np.append(self.pair_ranks(ids[:n], ids[after[:n]]), _NONE)

        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def enter(places: np.ndarray) -> None:
            places = places[rank[places] != _NONE]
            places = places[np.argsort(rank[places], kind="stable")]
            values = rank[places]
            starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else []
            for value, a, b in zip(values[starts].tolist() if len(values) else [], starts, [*starts[1:], len(places)]):
                if value not in index:
                    index[value] = []
                    heapq.heappush(waiting, value)
                index[value].append(places[a:b])

        enter(np.arange(n))
        while waiting:
            merge = heapq.heappop(waiting)
            found = index.pop(merge)
            left = found[0] if len(found) == 1 else _distinct(np.sort(np.concatenate(found), kind="stable"))
            left = left[rank[left] == merge]
            if len(left) > 1:
                chained = np.append(False, after[left[:-1]] == left[1:])
                if chained.any():  # as in "aaaa": every other place of a chain merges
                    order = np.arange(len(left))
                    left = left[(order - np.maximum.accumulate(np.where(chained, 0, order))) % 2 == 0]
            right = after[left]
            ids[left], alive[right], rank[right] = merge, False, _NONE
            after[left] = after[right]
            before[after[left]] = left
            touched = np.stack((before[left], left), axis=1).ravel()  # in order, but for word starts
            touched = _distinct(touched[touched != n])
            rank[touched] = self.pair_ranks(ids[touched], ids[after[touched]])
            enter(touched)
        total = np.append(0, np.cumsum(alive[:n]))
        return ids[:n][alive[:n]].astype(np.int32), total[ends] - total[ends - lengths]


def _distinct(ordered: np.ndarray) -> np.ndarray:
    return ordered[np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]]


class Encoder(RunCache):
    """Encodes texts by replaying merges over the runs not met before."""

    def __init__(self, merges: Merges, pattern: str = SPLIT_PATTERN) -> None:
        self.merges, self.pattern = merges, regex.compile(pattern)
        super().__init__(_RUNS.findall, self._replay, REMEMBERED)

    def _replay(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = [self.pattern.findall(run) for run in runs]
        ids, counts = self.merges.replay([x.encode("utf-8") for run in pieces for x in run])
        ends = np.append(0, np.cumsum(counts))[np.cumsum([len(run) for run in pieces])]
        return ids, np.diff(ends, prepend=0)


@lru_cache(maxsize=1)
def _encoder(rank_file: bytes, pattern: str) -> Encoder:
    """One memory of runs for all tasks of a Python worker."""
    return Encoder(Merges(rank_file), pattern)


def _encoded(encoder: Encoder, texts: pa.Array) -> pa.Array:
    ids = encoder.encode(texts.to_pylist())
    offsets = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(ids))


def _decoded(rank_file: bytes, lists: pa.Array) -> pa.Array:
    token = _tokens(rank_file).__getitem__
    return pa.array([None if x is None else b"".join(map(token, x)) for x in lists.to_pylist()], pa.binary())


def _parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (batch.slice(at, TEXTS) for batch in batches for at in range(0, len(batch), TEXTS))


def encode(text: Column, rank_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of each text (array of int) by the ranks of a tiktoken file, without special tokens.

    The file is read once on the driver; its size does not depend on the data.  A null or
    empty text has no tokens.
    """
    rank_file = Path(rank_path).read_bytes()

    @F.arrow_udf("array<int>")
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(rank_file, pattern)
        yield from (_encoded(encoder, texts) for texts in _parts(batches))

    return column(text)


def decode(ids: Column, rank_path: str) -> Column:
    """The bytes that each list of token ids stands for; null for null."""
    rank_file = Path(rank_path).read_bytes()

    @F.arrow_udf("binary")
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (_decoded(rank_file, lists) for lists in _parts(batches))

    return column(ids)


def encode_and_decode(text: Column, rank_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """``ids`` as by ``encode`` and ``decoded`` as by ``decode`` of these ids, in one Python worker a task instead of two."""
    rank_file = Path(rank_path).read_bytes()

    @F.arrow_udf("ids array<int>, decoded binary")
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(rank_file, pattern)
        for texts in _parts(batches):
            ids = _encoded(encoder, texts)
            yield pa.StructArray.from_arrays([ids, _decoded(rank_file, ids)], ["ids", "decoded"])

    return column(text)
