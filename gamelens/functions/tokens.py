"""Tokens of ';'-separated list columns (platforms, categories, genres, tags)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = ";"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_pattern(sep: str) -> str:
    # split() takes a regex; quote the separator so any text can be used.
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def split_tokens(c, sep: str = LIST_SEPARATOR) -> Column:
    """Split at every separator, keeping case, spaces and empty tokens.

    ``'A;;b;'`` gives ``['A', '', 'b', '']`` and ``''`` gives ``['']``; null stays null.
    """
    return F.split(_col(c), _literal_pattern(sep), -1)


def trimmed_tokens(c, sep: str = LIST_SEPARATOR) -> Column:
    """The distinct tokens of a list, lower-case and without surrounding spaces or empty ones.

    ``'A; a;;B c '`` gives ``['a', 'b c']``; null stays null.
    """
    return F.array_distinct(F.array_remove(F.transform(split_tokens(F.lower(_col(c)), sep), lambda token: F.trim(token)), ""))


def lower_tokens(c, sep: str = LIST_SEPARATOR) -> Column:
    """Lower-case, split, and drop empty tokens; nothing is trimmed.

    ``'A;;b C; d;'`` gives ``['a', 'b c', ' d']``; ``''`` gives ``[]``; null stays null.
    """
    return F.array_remove(split_tokens(F.lower(_col(c)), sep), "")
