"""Numbers and running totals over a whole sorted table, without one task that sees all rows.

Rows are range-partitioned on the sort columns and checkpointed.  One total per partition, a
table bounded by the partition count, then tells where each partition starts.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelens.operators.sequences import PID, _checkpointed

#: Low bits of ``monotonically_increasing_id``: the row's place within its partition.
_PLACE = (1 << 33) - 1


def _starts(totals: DataFrame) -> Column:
    """The sum of ``n`` over all partitions before a row's own."""
    counts = dict(totals.collect())
    sums = accumulate((counts.get(part, 0) for part in range(max(counts, default=0))), initial=0)
    return F.get(F.split(F.lit(",".join(map(str, sums))), ",").cast("array<long>"), F.col(PID))


def number_rows(df: DataFrame, *order: str | Column, name: str = "position") -> DataFrame:
    """Adds each row's place (0, 1, ...) among all rows in ``order``; ties are numbered in any order."""
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(_PLACE))
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = _checkpointed(ranged.withColumns({PID: F.spark_partition_id(), name: place}))
    start = _starts(rows.groupBy(PID).agg(F.count(F.lit(1))))
    return rows.withColumn(name, F.col(name) + start).drop(PID)


def running_total(df: DataFrame, *order: str | Column, amount: str, name: str = "before") -> DataFrame:
    """Adds the sum of ``amount`` (whole numbers, never null) over all rows that come before a row in ``order``.

    ``order`` must make the order total.
    """
    rows = _checkpointed(df.repartitionByRange(*order).withColumn(PID, F.spark_partition_id()))
    start = _starts(rows.groupBy(PID).agg(F.sum(amount)))
    up_to = F.sum(amount).over(Window.partitionBy(PID).orderBy(*order))
    return rows.withColumn(name, up_to - F.col(amount) + start).drop(PID)
