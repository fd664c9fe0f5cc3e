"""Rank correlation of two measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelens.operators.numbering import running_total


def rank_correlation(df: DataFrame, a: Column, b: Column) -> DataFrame:
    """One row: row_count, the rows in which both measures are known, and the correlation of their ranks.

    Equal values share the mean of the ranks they span.  The measures may be of any type that can
    be sorted.  correlation is null when either has fewer than two different values.  Rows are
    counted by value pair first, so only distinct values are sorted.
    """
    pairs = df.select(a.alias("a"), b.alias("b")).where("a is not null and b is not null").groupBy("a", "b").agg(F.count("*").alias("n")).checkpoint()
    rows = pairs.agg(F.sum("n")).first()[0] or 0

    def centred_ranks(side: str) -> DataFrame:
        values = running_total(pairs.groupBy(side).agg(F.sum("n").alias("same")), side, amount="same")
        return values.select(side, (F.col("before") + F.col("same") / 2 - rows / 2).alias(f"rank_{side}"))

    ranked = pairs.join(centred_ranks("a"), "a").join(centred_ranks("b"), "b")
    product = lambda x, y: F.sum(F.col("n") * F.col(f"rank_{x}") * F.col(f"rank_{y}"))
    correlation = F.try_divide(product("a", "b"), F.sqrt(product("a", "a")) * F.sqrt(product("b", "b")))
    within = F.when(correlation.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)))
    return ranked.agg(F.lit(rows).cast("long").alias("row_count"), within.alias("correlation"))
