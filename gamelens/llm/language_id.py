"""Language identification with unigram piece models summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.  The
probability of a word is the sum over all ways to cut it into pieces, computed with the
forward algorithm, so no single segmentation decides.  Words of equal length are scored
together, and a task remembers the words it has scored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelens.llm.run_cache import REMEMBERED, Numbers

#: Labelled documents per language that the model is fitted on, about; chosen by a hash of the id.
SAMPLE_PER_LANGUAGE = 500
#: Letters of a word that are scored at once; longer words are scored in stretches.
LONGEST_WORD = 40
FLOOR = 1e-7
UNKNOWN = "und"

_WORD = re.compile(r"[^\W\d_]+")
_START = "▁"


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


class Pieces:
    """The vocabulary's pieces, numbered; single letters that it lacks share one number."""

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        usable = (i for i in range(processor.get_piece_size()) if not (processor.is_control(i) or processor.is_byte(i) or processor.is_unknown(i)))
        self.number = {piece: n for n, piece in enumerate(dict.fromkeys(processor.id_to_piece(i).lower() for i in usable))}
        self.other, self.none = len(self.number), len(self.number) + 1
        self.longest = max(map(len, self.number))

    def lattice(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray]]:
        """(start, end, piece of each word) for all stretches of words of one length."""
        for end in range(1, len(words[0]) + 1):
            for start in range(max(0, end - self.longest), end):
                absent = self.other if end - start == 1 else self.none
                found = [self.number.get(w[start:end], absent) for w in words]
                if absent == self.other or min(found) < self.none:
                    yield start, end, np.array(found)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        yield places, [words[i] for i in places]


def word_scores(words: list[str], pieces: Pieces, probability: np.ndarray) -> np.ndarray:
    """Log probability of each word (at most LONGEST_WORD letters) in each language."""
    scores = np.zeros((len(words), probability.shape[1]))
    for places, group in _by_length([_START + w for w in words]):
        forward = np.zeros((len(group[0]) + 1, len(group), probability.shape[1]))
        forward[0] = 1
        for start, end, piece in pieces.lattice(group):
            forward[end] += forward[start] * probability[piece]
        scores[places] = np.log(np.maximum(forward[-1], 1e-300))
    return scores


def _expected(words: list[str], counts: np.ndarray, pieces: Pieces, probability: np.ndarray) -> np.ndarray:
    """Expected uses of each piece in each language over all segmentations of counted words."""
    uses = np.zeros_like(probability)
    for places, group in _by_length([_START + w for w in words]):
        edges = list(pieces.lattice(group))
        forward = np.zeros((len(group[0]) + 1, len(group), probability.shape[1]))
        backward = np.zeros_like(forward)
        forward[0] = backward[-1] = 1
        for start, end, piece in edges:
            forward[end] += forward[start] * probability[piece]
        for start, end, piece in sorted(edges, key=lambda e: -e[1]):
            backward[start] += backward[end] * probability[piece]
        share = counts[places] / np.maximum(forward[-1], 1e-300)
        for start, end, piece in edges:
            np.add.at(uses, piece, share * forward[start] * probability[piece] * backward[end])
    return uses


def fit(labelled: DataFrame, vocabulary: bytes, rounds: int = 2, sample: int = SAMPLE_PER_LANGUAGE, text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> tuple[list[str], np.ndarray]:
    """The languages and the piece probabilities (pieces x languages) learnt from labelled texts.

    About ``sample`` documents of each language are used, chosen by a hash of their id.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {x[0]: x[1] for x in known.groupBy(lang).count().collect()}
    languages = sorted(sizes)
    pieces = Pieces(vocabulary)
    probability = np.full((pieces.none + 1, len(languages)), 1 / pieces.none)
    probability[pieces.none] = 0
    if not languages:
        return languages, probability
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, sample / sizes[name]))])
    chosen = known.where(F.pmod(F.xxhash64(F.lit(3), doc_id), F.lit(1_000_000)) < share[F.col(lang)] * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby(lang)[text]:
                found = Counter(w[i : i + LONGEST_WORD] for x in texts for w in _words(x) for i in range(0, len(w), LONGEST_WORD))
                yield pd.DataFrame({"lang": name, "word": list(found), "n": list(found.values())})

    table = chosen.select(lang, text).mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).toPandas()
    wide = table.pivot_table(index="word", columns="lang", values="n", fill_value=0).reindex(columns=languages, fill_value=0)
    for _ in range(rounds):
        uses = _expected(list(wide.index), wide.to_numpy(float), pieces, probability)
        probability = uses / np.maximum(uses.sum(axis=0), 1) + FLOOR
        probability[pieces.none] = 0
    return languages, probability


class _Scorer:
    def __init__(self, vocabulary: bytes, languages: tuple[str, ...], table: bytes) -> None:
        self.pieces, self.languages = Pieces(vocabulary), languages
        self.probability = np.frombuffer(table).reshape(-1, len(languages))
        self.known, self.scores = Numbers(), np.zeros((0, len(languages)))

    def _score(self, words: list[str]) -> np.ndarray:
        parts = [w[i : i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
        owner = np.repeat(np.arange(len(words)), [-(-len(w) // LONGEST_WORD) for w in words])
        total = np.zeros((len(words), len(self.languages)))
        np.add.at(total, owner, word_scores(parts, self.pieces, self.probability))
        return total

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        if len(self.known) > REMEMBERED:
            self.known, self.scores = Numbers(), self.scores[:0]
        split = [_words(x) for x in texts]
        places = [np.fromiter(map(self.known.__getitem__, x), np.int64, len(x)) for x in split]
        if len(self.known) > len(self.scores):
            self.scores = np.concatenate((self.scores, self._score(list(self.known)[len(self.scores) :])))
        for words, place in zip(split, places):
            if not any(letter.isalpha() for word in words for letter in word):
                yield UNKNOWN, 0.0
                continue
            total = self.scores[place].sum(axis=0)
            share = np.exp(total - total.max())
            best = int(share.argmax())
            yield self.languages[best], float(share[best] / share.sum())


@lru_cache(maxsize=1)
def _scorer(vocabulary: bytes, languages: tuple[str, ...], table: bytes) -> _Scorer:
    """One memory of words for all tasks of a Python worker."""
    return _Scorer(vocabulary, languages, table)


def identify(text: Column, vocabulary: bytes, languages: list[str], probability: np.ndarray) -> Column:
    """Struct of lang (``und`` for texts without a letter) and its probability among the known languages."""
    names, table = tuple(languages), np.ascontiguousarray(probability, float).tobytes()

    @F.pandas_udf("lang string, score double")
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = _scorer(vocabulary, names, table).predict(texts.tolist()) if names else ((UNKNOWN, 0.0) for _ in texts)
            yield pd.DataFrame(found, columns=["lang", "score"])

    return column(text)


def read_vocabulary(path: str) -> bytes:
    return Path(path).read_bytes()
