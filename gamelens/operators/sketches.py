"""Approximate aggregates backed by mergeable sketches.

Each sketch is built per task and merged in the shuffle, so memory per group stays
bounded however large or skewed the group: HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary of ``percentile_approx`` for quantiles, and a frequent-items
sketch for heavy hitters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
# Items the frequent-items sketch tracks; count error is about 3.5 n / this.
TOP_ITEMS_TRACKED = 10000


def approx_distinct(df: DataFrame, col: str, out: str, by=(), rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-null values of ``col`` (per ``by`` group)."""
    agg = F.approx_count_distinct(col, rsd).alias(out)
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)


def approx_quantiles(df: DataFrame, col: str, quantiles, out: str = "value", accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per quantile: ``quantile`` and a data value near that rank.

    Null and NaN values are left out; no rows when nothing is left.
    """
    qs = [float(q) for q in quantiles]
    values = df.where(F.col(col).isNotNull() & ~F.isnan(col))
    est = values.agg(F.percentile_approx(col, qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", out)).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"), out
    )


def approx_group_median(df: DataFrame, key: str, col: str, out: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group, a value of ``col`` near the median rank (null values left out)."""
    return df.where(F.col(col).isNotNull()).groupBy(key).agg(F.percentile_approx(col, 0.5, accuracy).alias(out))


def approx_top_items(df: DataFrame, col: str, k: int, out: str, tracked: int = TOP_ITEMS_TRACKED) -> DataFrame:
    """Up to ``k`` most frequent values of ``col`` with estimated counts."""
    top = df.agg(F.call_function("approx_top_k", F.col(col), F.lit(k), F.lit(tracked)).alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias(out), F.col("count").cast("long").alias("count"))
