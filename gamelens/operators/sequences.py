"""Previous-row lookups that survive skewed keys.

A window ``PARTITION BY key ORDER BY ...`` sends every row of a key to one task, so a
listing holding a large share of the feed would stall or sink the job.  Here the
rows are range-partitioned on ``(key, order...)`` instead: the sampler splits a hot
key across as many tasks as its size needs.  The sorted partitions are checkpointed
to the session's checkpoint folder (cutting lineage, so a lost executor costs a
re-read, not a re-shuffle).  The last row of every partition is then collected -- one
row per partition, a table bounded by the partition count -- and a single pass over
Arrow batches walks each partition in order, starting from the last row of the
previous non-empty partition and carrying one row from batch to batch.  The partition's
number is stored with its rows, so the result does not depend on how later stages merge
or renumber partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelens.workspace import checkpoint_root

PID = "_part"


def _by_part(batch):
    """A batch cut where the stored part number changes: tasks may read several parts."""
    parts = batch.column(PID).to_numpy()
    cuts = [0, *(i + 1 for i in (parts[1:] != parts[:-1]).nonzero()[0].tolist()), len(parts)]
    return [batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a]


def _lag_task(key: str, values: list[str], watch: list[str], prefix: str, distinct_on: str | None, links: dict):
    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        current = carry = None
        for batch in (part for whole in batches for part in _by_part(whole)):
            n = batch.num_rows
            part = batch.column(PID)[0].as_py()
            batch = batch.drop_columns([PID])
            if part != current:
                current, carry, start = part, None, links.get(part)
            cur = {c: batch.column(c) for c in watch}
            if carry is None:
                carry = {c: pa.array([None if start is None else start[i]], cur[c].type) for i, c in enumerate(watch)}
            prev = {c: pa.concat_arrays([carry[c], cur[c].slice(0, n - 1)]) for c in watch}
            same = pc.fill_null(pc.equal(prev[key], cur[key]), False)
            cols = {name: batch.column(name) for name in batch.schema.names}
            for v in values:
                cols[prefix + v] = pc.if_else(same, prev[v], pa.nulls(n, cur[v].type))
            out = pa.RecordBatch.from_pydict(cols)
            if distinct_on:
                dup = pc.fill_null(pc.and_(same, pc.equal(prev[distinct_on], cur[distinct_on])), False)
                out = out.filter(pc.invert(dup))
            if out.num_rows:
                yield out
            carry = {c: cur[c].slice(n - 1, 1) for c in watch}

    return run


def _checkpointed(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def previous_in_order(
    df: DataFrame,
    key: str,
    order: list[str],
    values: list[str],
    prefix: str = "prev_",
    distinct_on: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: the value in the previous row of the
    same ``key``, rows ordered by ``order`` (which must make the order total); null
    for the first row of a key.

    With ``distinct_on``, a row equal to the previous row in that column (a
    redelivered copy, adjacent after sorting since copies are identical) is dropped
    in the same pass.  ``key``, ``values`` and ``distinct_on`` must be plain numeric or
    text columns.  Without ``partitions`` the range count is the session's shuffle
    partitions, which adaptive execution may coalesce.
    """
    watch = [key] + values + ([distinct_on] if distinct_on and distinct_on not in values else [])
    ranged = df.repartitionByRange(partitions, key, *order) if partitions else df.repartitionByRange(key, *order)
    ordered = _checkpointed(ranged.sortWithinPartitions(key, *order).withColumn(PID, F.spark_partition_id()))

    last = ordered.groupBy(PID).agg(
        F.max(F.struct(*[F.col(c) for c in [key] + order], *[F.col(c).alias(f"_w{i}") for i, c in enumerate(watch)])).alias("t")
    )
    tails = sorted((r[PID], tuple(r["t"][f"_w{i}"] for i in range(len(watch)))) for r in last.collect())
    links = {tails[i][0]: tails[i - 1][1] for i in range(1, len(tails))}

    field = {f.name: f for f in df.schema.fields}
    schema = T.StructType(list(df.schema.fields) + [T.StructField(prefix + v, field[v].dataType) for v in values])
    return ordered.mapInArrow(_lag_task(key, values, watch, prefix, distinct_on, links), schema)


def runs_in_order(df: DataFrame, key: str, order: list[str], value: str) -> DataFrame:
    """The longest runs of rows with one ``value`` among each ``key``'s rows in ``order``.

    One row per run: key, position (1, 2, ... within the key), value, start and end (the
    first ``order`` column of the run's first and last row) and rows.  ``order`` must make
    the order total, and ``value`` must not be null.

    Runs are first found within each range of rows, so a hot key is shared by many tasks;
    a small table with one row per key and range then joins the runs that cross ranges.
    """
    rows = _checkpointed(df.repartitionByRange(key, *order).withColumn(PID, F.spark_partition_id()))
    within = Window.partitionBy(key, PID).orderBy(*order)
    change = F.when(F.col(value) != F.lag(value).over(within), 1).otherwise(0)
    pieces = (
        rows.withColumn("_change", change).withColumn("_run", F.sum("_change").over(within))
        .groupBy(key, PID, "_run")
        .agg(F.min(value).alias(value), F.min(order[0]).alias("start"), F.max(order[0]).alias("end"), F.count(F.lit(1)).alias("rows"))
    )
    ranges = pieces.groupBy(key, PID).agg(
        F.min_by(value, "_run").alias("_head"), F.max_by(value, "_run").alias("_tail"), F.max("_run").alias("_changes")
    )
    by_key = Window.partitionBy(key).orderBy(PID)
    opens = F.when(F.col("_head") == F.lag("_tail").over(by_key), 0).otherwise(1)
    first = ranges.withColumn("_opens", opens).select(
        key, PID, (F.sum(F.col("_opens") + F.col("_changes")).over(by_key) - F.col("_changes")).alias("_first")
    )
    return (
        pieces.join(first, [key, PID]).groupBy(key, (F.col("_first") + F.col("_run")).alias("position"))
        .agg(F.min(value).alias(value), F.min("start").alias("start"), F.max("end").alias("end"), F.sum("rows").alias("rows"))
    )
