"""Tokenising texts run by run, remembering the tokens of every run met before."""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice

import numpy as np

#: Runs whose tokens are remembered by default; beyond that the memory is emptied before the next texts.
REMEMBERED = 200_000
#: Texts that are tokenised together, which bounds a task's memory.
TEXTS = 1000


class Numbers(dict):
    """Numbers new keys in the order in which they are asked for."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


class RunCache:
    """Cuts texts into runs that are tokenised independently of their surroundings.

    ``cut`` gives the runs of a text; ``tokenise`` the ids of many new runs in a row and the
    number of ids of each.
    """

    def __init__(self, cut: Callable[[str], list[str]], tokenise: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], remembered: int = REMEMBERED) -> None:
        self.cut, self.tokenise, self.remembered = cut, tokenise, remembered
        self._forget()

    def _forget(self) -> None:
        self.known = Numbers()
        self.starts, self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The token ids of each text; none for null."""
        if len(self.known) > self.remembered:
            self._forget()
        first, places = len(self.known), []
        for text in texts:
            runs = self.cut(text or "")
            places.append(np.fromiter(map(self.known.__getitem__, runs), np.int64, len(runs)))
        if len(self.known) > first:
            ids, counts = self.tokenise(list(islice(self.known, first, None)))
            self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(counts) - counts))
            self.counts = np.concatenate((self.counts, counts))
            self.ids = np.concatenate((self.ids, ids))
        return [self._gather(x) for x in places]

    def _gather(self, runs: np.ndarray) -> np.ndarray:
        counts = self.counts[runs]
        ends = np.cumsum(counts)
        return self.ids[np.repeat(self.starts[runs] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
