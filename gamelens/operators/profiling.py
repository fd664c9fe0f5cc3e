"""Profiling and audits.

Per-column statistics are computed in one aggregation over the table and then turned
into one row per column, instead of one scan per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _is_numeric(dtype) -> bool:
    return isinstance(dtype, _NUMERIC)


def null_counts(df: DataFrame, cols=None) -> DataFrame:
    """``column, null_count`` for every column, in one pass.  NaN is not null."""
    cols = list(cols or df.columns)
    one = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(cols)])
    return one.select(F.inline(rows))


def describe_columns(df: DataFrame, cols=None) -> DataFrame:
    """count, mean, sample stddev, min and max of every column, in one pass.

    Numeric columns fill ``mean``, ``stddev``, ``min_number`` and ``max_number``; text
    columns fill ``min_text`` and ``max_text`` (code point order).  NaN counts as a
    value and ranks above every number.
    """
    cols = list(cols or df.columns)
    aggs, rows = [], []
    null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    for i, c in enumerate(cols):
        col = F.col(f"`{c}`")
        numeric = _is_numeric(df.schema[c].dataType)
        aggs.append(F.count(col).alias(f"c{i}"))
        if numeric:
            d = col.cast("double")
            aggs += [F.avg(d).alias(f"a{i}"), F.stddev_samp(d).alias(f"s{i}"), F.min(d).alias(f"lo{i}"), F.max(d).alias(f"hi{i}")]
            fields = [F.col(f"a{i}"), F.col(f"s{i}"), F.col(f"lo{i}"), F.col(f"hi{i}"), null_s, null_s]
        else:
            t = col.cast("string")
            aggs += [F.min(t).alias(f"lo{i}"), F.max(t).alias(f"hi{i}")]
            fields = [null_d, null_d, null_d, null_d, F.col(f"lo{i}"), F.col(f"hi{i}")]
        names = ["mean", "stddev", "min_number", "max_number", "min_text", "max_text"]
        rows.append(
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"c{i}").alias("count"),
                *[f.alias(n) for f, n in zip(fields, names)],
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def out_of_range_counts(df: DataFrame, col: str, lo: float = 0, hi: float = 100000) -> DataFrame:
    """``below, above``: rows with ``col < lo`` and rows with ``col > hi`` (nulls in neither)."""
    return df.agg(
        F.count_if(F.col(col) < lo).alias("below"),
        F.count_if(F.col(col) > hi).alias("above"),
    )


def value_summary(df: DataFrame, col: str = "price", prefix: str = "price") -> DataFrame:
    """One row: mean, min and max of ``col``."""
    return df.agg(
        F.avg(col).alias(f"avg_{prefix}"),
        F.min(col).alias(f"min_{prefix}"),
        F.max(col).alias(f"max_{prefix}"),
    )


def null_audit(before: DataFrame, after: DataFrame, cols=None) -> DataFrame:
    """``column, nulls_before, nulls_after`` for the columns of ``before``."""
    cols = list(cols or before.columns)
    b = null_counts(before, cols).withColumnRenamed("null_count", "nulls_before")
    a = null_counts(after, cols).withColumnRenamed("null_count", "nulls_after")
    return b.join(a, "column").select("column", "nulls_before", "nulls_after")
