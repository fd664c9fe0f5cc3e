"""Benchmark passages in a corpus, found by latent semantic retrieval and then checked word by word.

The benchmark items, long ones in parts, are TF-IDF vectors over their own vocabulary, weighted
by document frequencies of the whole corpus.  A randomised singular value decomposition of them gives
a latent space; every passage of every document is projected into it and compared with all
of them by cosine.  Candidates are verified by the longest common subsequence of their words,
and looser matches also by the item's answer, which catches paraphrases and leaves texts
alone that merely share a topic.

The benchmark is the query set: it is taken in portions of bounded size, each sent to the
tasks once, so the corpus is never shuffled.  A portion costs two readings of the corpus and
holds several latent spaces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items, or parts of long ones, in a latent space, which has a dimension for each.
BLOCK_ITEMS = 256
#: Items and parts searched for in one reading of the corpus, about.
PORTION_ITEMS = 4096
#: Words of an item above which it is searched for in parts.
PART_WORDS = 64
#: Words of a passage; passages start every half of that.
PASSAGE_WORDS = 48
#: Terms that describe an item or part: its rarest ones in the corpus.
ITEM_TERMS = 12
#: Texts compared with the items at once, which bounds a task's memory.
SEARCHED_TEXTS = 500
#: Least cosine of a candidate.
MIN_COSINE = 0.6
#: Share of an item's words, in order, that proves a copy; the lower one needs the answer too.
COPY_SHARE, PARAPHRASE_SHARE = 0.75, 0.6
MATCHES = "doc_id {id}, item_id {item}, cosine double, shared double, answer_found boolean"

_SIGNS = bytes(c for c in range(128) if not chr(c).isalnum())
_BLANKS = bytes.maketrans(_SIGNS, b" " * len(_SIGNS))


def tokens(text: str | None) -> list[bytes]:
    """The lower-case words of a text, without the ASCII signs between them."""
    return (text or "").lower().encode("utf-8", "replace").translate(_BLANKS).split()


def document_frequencies(docs: DataFrame, vocabulary: set[bytes], text: str = "text") -> tuple[int, dict[bytes, int]]:
    """Number of documents, and in how many of them each word of the vocabulary occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = dict.fromkeys(vocabulary, 0), 0
        for batch in batches:
            n += len(batch)
            for value in batch[text]:
                for word in vocabulary.intersection(tokens(value)):
                    found[word] += 1
        seen = {b"": n} | {w: c for w, c in found.items() if c}
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    counts = docs.select(text).mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n")).collect()
    frequency = {bytes(word): n for word, n in counts}
    return frequency.pop(b"", 0), frequency


def _matrix(items: list[list[bytes]], column: dict[bytes, int], weight: np.ndarray) -> np.ndarray:
    rows = np.zeros((len(items), len(column)), np.float32)
    for row, words in zip(rows, items):
        np.add.at(row, [column[w] for w in words if w in column], 1)
    return rows * weight


def latent_terms(items: DataFrame, column: dict[bytes, int], weight: np.ndarray, rank: int, rounds: int = 3, seed: int = 7) -> np.ndarray:
    """The leading right singular vectors (terms x rank) of the items' TF-IDF matrix.

    Randomised subspace iteration: each round multiplies a thin random basis by the matrix
    and its transpose, with the rows of the matrix spread over the tasks.
    """
    basis = np.random.default_rng(seed).standard_normal((len(column), rank), np.float32)
    for _ in range(rounds):
        basis = np.linalg.qr(basis)[0]

        def multiply(batches: Iterator[pd.DataFrame], basis: np.ndarray = basis) -> Iterator[pd.DataFrame]:
            product = np.zeros_like(basis)
            for batch in batches:
                rows = _matrix([tokens(x) for x in batch["text"]], column, weight)
                product += rows.T @ (rows @ basis)
            yield pd.DataFrame({"product": [product.tobytes()]})

        parts = items.select("text").mapInPandas(multiply, "product binary").toLocalIterator()
        basis = sum(np.frombuffer(x[0], np.float32).reshape(basis.shape) for x in parts)
    return np.linalg.qr(basis)[0]


def common_subsequence(item: list[bytes], passage: list[bytes]) -> int:
    """Length of the longest common subsequence, one bit per word of the item."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    row = every = (1 << len(item)) - 1
    for word in passage:
        if match := row & places.get(word, 0):
            row = ((row + match) | (row - match)) & every
    return len(item) - row.bit_count()


def item_parts(words: list[bytes]) -> list[list[bytes]]:
    """An item's words in parts of equal length, about, none above the limit."""
    count = -(-len(words) // PART_WORDS)
    return [words[len(words) * i // count : len(words) * (i + 1) // count] for i in range(count)]


class LatentSpace:
    """A latent space with the items, or parts of items, that it was made for."""

    def __init__(self, parts: list[tuple[int, list[bytes]]], column: dict[bytes, int], weight: np.ndarray, terms: np.ndarray) -> None:
        self.item, self.column = [i for i, _ in parts], column
        self.terms = (terms * weight[:, None]).astype(np.float32)
        latent = _matrix([words for _, words in parts], column, weight) @ terms
        self.latent = (latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def candidates(self, texts: list[list[bytes]]) -> Iterator[tuple[int, int, int, float]]:
        """text, first word, item and cosine of every passage close to an item or part."""
        step = PASSAGE_WORDS // 2
        first_cell = np.append(0, np.cumsum([len(words) // step + 2 for words in texts]))
        cells, terms = [], []
        for offset, words in zip(first_cell.tolist(), texts):
            for at, word in enumerate(words):
                if word in self.column:
                    cells.append(offset + at // step)
                    terms.append(self.column[word])
        if not cells:
            return
        used, starts = np.unique(cells, return_index=True)
        halves = np.add.reduceat(self.terms[terms], starts, axis=0)
        paired = np.flatnonzero(used[1:] == used[:-1] + 1)
        passages = np.concatenate((halves, halves[paired] + halves[paired + 1]))
        place = np.concatenate((used, used[paired]))
        length = np.maximum(np.sqrt(np.einsum("ij,ij->i", passages, passages)), 1e-6)
        cosine = (passages @ self.latent.T) / length[:, None]
        rows, near = np.nonzero(cosine >= MIN_COSINE)
        text = np.searchsorted(first_cell, place[rows], side="right") - 1
        items = [self.item[part] for part in near.tolist()]
        yield from zip(text.tolist(), ((place[rows] - first_cell[text]) * step).tolist(), items, cosine[rows, near].tolist())


class Searcher:
    """Finds the items of one portion of the benchmark in texts."""

    def __init__(self, items: list[tuple[object, list[bytes], list[bytes]]], spaces: list[LatentSpace]) -> None:
        self.items, self.spaces = items, spaces

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, object, float, float, bool]]:
        """text, item id, cosine, share of the item's words and answer found, for each item in a text."""
        split = [tokens(x) for x in texts]
        best: dict[tuple[int, int], tuple[float, float, bool]] = {}
        for text, start, i, cosine in chain.from_iterable(space.candidates(split) for space in self.spaces):
            _, item, answer = self.items[i]
            around = split[text][max(0, start - len(item)) : start + PASSAGE_WORDS + len(item)]
            if sum(map(set(around).__contains__, item)) / len(item) < PARAPHRASE_SHARE:
                continue  # too few of its words are there in any order
            shared = common_subsequence(item, around) / len(item)
            answered = bool(answer) and common_subsequence(answer, around) == len(answer)
            if shared >= COPY_SHARE or shared >= PARAPHRASE_SHARE and answered:
                best[text, i] = max(best.get((text, i), (0.0, 0.0, False)), (shared, cosine, answered))
        for (text, i), (shared, cosine, answered) in best.items():
            yield text, self.items[i][0], cosine, shared, answered


def _answer(text: str | None) -> list[bytes]:
    """The last sentence of an item, for benchmarks that don't keep answers apart."""
    sentences = [x for x in map(tokens, re.split(r"[.!?\n]+", text or "")) if x]
    return sentences[-1] if len(sentences) > 1 else []


def _searcher(docs: DataFrame, items: list[tuple[object, list[bytes], list[bytes]]], text: str, block_items: int) -> Searcher:
    """The latent spaces of the items, after one count of their words in the corpus."""
    n, frequency = document_frequencies(docs, {w for x in items for w in x[1]}, text)
    parts = [(i, words) for i, x in enumerate(items) for words in item_parts(x[1])]
    spaces, blocks = [], -(-len(parts) // block_items)
    for block in (parts[i::blocks] for i in range(blocks)):
        rarest = (sorted(set(words), key=lambda w: (frequency.get(w, 0), w))[:ITEM_TERMS] for _, words in block)
        column = {w: i for i, w in enumerate(sorted(set(chain.from_iterable(rarest))))}
        weight = np.array([np.log((n + 1) / (frequency.get(w, 0) + 0.5)) for w in column], np.float32)
        table = docs.sparkSession.createDataFrame([(b" ".join(words).decode(),) for _, words in block], "text string")
        spaces.append(LatentSpace(block, column, weight, latent_terms(table, column, weight, min(len(block), len(column)))))
    return Searcher(items, spaces)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id", block_items: int = BLOCK_ITEMS,
    portion_items: int = PORTION_ITEMS,
) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, cosine, shared, answer_found.

    ``benchmark`` has item_id, text and, if known, answer; without one an item's last sentence
    stands for its answer.  Whole texts are searched for whole items of any length.  Items and
    documents without words match nothing; repeated rows are searched each for itself; empty
    tables give no rows.
    """
    known = "answer" in benchmark.columns
    rows = benchmark.select("item_id", "text", *["answer"] * known).where(F.col("text").isNotNull()).distinct()
    size = rows.agg(F.sum(F.size(F.split("text", r"\s+")) / PART_WORDS + 1)).first()[0] or 0
    portions = max(1, int(-(-size // portion_items)))
    place = F.pmod(F.xxhash64("item_id", "text"), F.lit(portions))
    schema = MATCHES.format(id=docs.schema[doc_id].dataType.simpleString(), item=benchmark.schema["item_id"].dataType.simpleString())
    found = [docs.sparkSession.createDataFrame([], schema)]
    for portion in range(portions):
        part = rows.where(place == portion).orderBy("text", "item_id").collect()
        items = [(x["item_id"], tokens(x["text"]), tokens(x["answer"]) if known else _answer(x["text"])) for x in part]
        items = [x for x in items if x[1]]
        if not items:
            continue
        searcher = _searcher(docs, items, text, block_items)

        def search(batches: Iterator[pd.DataFrame], searcher: Searcher = searcher) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), SEARCHED_TEXTS):
                    part = batch.iloc[at : at + SEARCHED_TEXTS]
                    matches = [(part["_id"].iloc[i], *x) for i, *x in searcher.search(part["_text"].tolist())]
                    yield pd.DataFrame(matches, columns=["doc_id", "item_id", "cosine", "shared", "answer_found"])

        found.append(docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).mapInPandas(search, schema))
    return reduce(DataFrame.unionAll, found)


def remove_benchmark_documents(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents in which no benchmark item is found, with their own columns only."""
    keyed = docs.withColumn("_key", F.xxhash64(text))
    found = find_benchmark_passages(keyed, benchmark, text, "_key").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(found, "_key", "left_anti").select(docs.columns)
