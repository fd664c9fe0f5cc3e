"""Banding of numeric values into labelled ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gamelens.schema import PRICE_EDGES, PRICE_LABELS


def band(c, edges=PRICE_EDGES, labels=PRICE_LABELS, null_label: str | None = None) -> Column:
    """Label of the first band whose inclusive upper edge the value does not exceed.

    Values above the last edge, NaN and (unless ``null_label`` is given) null fall in
    the last label.  With ``edges=(10, 50)``: 10 is ``0-10`` and 50 is ``10-50``.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for edge, label in zip(edges, labels):
        cond = col <= F.lit(float(edge))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if null_label is not None:
        out = out.when(col.isNull(), F.lit(null_label))
    return out.otherwise(F.lit(labels[-1]))
