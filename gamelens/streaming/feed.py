"""Streaming jobs over the crawl feed.

* ``ingest_snapshots``   -- append each crawl once to a Parquet table.
* ``upsert_listing_state`` -- keep the latest crawl per listing in a keyed state table.
* ``hourly_crawl_counts`` -- crawls and listings per hour of crawl time.
* ``quarantine_late``    -- set aside crawls received over a day after they were made.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gamelens.operators.snapshots import delay_seconds, is_late
from gamelens.schema import SNAPSHOTS_SCHEMA
from gamelens.streaming.files import read_files
from gamelens.streaming.sinks import ChangeLog

STATE_COLUMNS = [
    "appid", "snapshot_id", "crawled_at", "positive_ratings", "negative_ratings",
    "average_playtime", "median_playtime", "owners", "price",
]
STATE_SCHEMA = T.StructType([SNAPSHOTS_SCHEMA[c] for c in STATE_COLUMNS])
HOURLY_SCHEMA = T.StructType(
    [T.StructField("window_start", T.TimestampType()), T.StructField("appid", T.LongType()), T.StructField("crawls", T.LongType())]
)


def read_feed(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """The crawl feed as a stream of Parquet files under ``source`` (a folder or glob)."""
    return read_files(spark, source, SNAPSHOTS_SCHEMA, max_files)


def _start(writer, checkpoint: str, once: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer


def ingest_snapshots(
    spark: SparkSession, source: str, table: str, checkpoint: str, once: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append every distinct crawl (by snapshot_id) to the Parquet table ``table``.

    The file sink commits each batch atomically with the checkpoint, so a restart
    neither loses nor repeats rows.  Deduplication state holds every snapshot id seen.
    """
    unique = read_feed(spark, source, max_files).dropDuplicates(["snapshot_id"])
    return _start(unique.writeStream.format("parquet").outputMode("append"), checkpoint, once).start(table)


def upsert_listing_state(
    spark: SparkSession, source: str, table: str, checkpoint: str, once: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Keep the latest crawl per appid in a state table merged batch by batch.

    The table is the streaming aggregation's state store: each batch merges its crawls
    into the held row of their appid (``max`` over crawled_at, then snapshot_id), so a
    late crawl older than the held one never replaces it and a redelivered copy changes
    nothing.  Only the appids a batch changed are touched, and the changed rows are
    also written to ``table`` as a change log for downstream readers.  Read the current
    table with ``read_listing_state``.
    """
    values = [c for c in STATE_COLUMNS if c not in ("appid", "crawled_at", "snapshot_id")]
    latest = (
        read_feed(spark, source, max_files)
        .where(F.col("appid").isNotNull())
        .groupBy("appid")
        .agg(F.max(F.struct("crawled_at", "snapshot_id", *values)).alias("latest"))
        .select("appid", *[F.col(f"latest.{c}").alias(c) for c in ["snapshot_id", "crawled_at"] + values])
    )
    log = ChangeLog(table, STATE_SCHEMA)
    writer = latest.writeStream.outputMode("update").foreachBatch(log.write)
    return _start(writer, checkpoint, once).start()


def read_listing_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The current state table of ``upsert_listing_state``, read from its state store
    (empty before the first batch has been committed)."""
    try:
        state = spark.read.format("statestore").load(checkpoint)
        return state.select(F.col("key.appid").alias("appid"), "value.max.*").select(*STATE_COLUMNS)
    except PySparkException as error:
        if "COMMITTED_BATCH_UNAVAILABLE" not in (error.getCondition() or ""):
            raise
        return spark.createDataFrame([], STATE_SCHEMA)


def hourly_crawl_counts(
    spark: SparkSession, source: str, table: str, checkpoint: str, once: bool = True,
    max_files: int | None = None, lateness_hours: int = 24,
) -> StreamingQuery:
    """Count distinct crawls per (hour, listing), leaving out crawls received too late.

    Crawls received more than ``lateness_hours`` after they were made are left out; no
    other record is, in whatever order the files arrive.  Copies are removed per snapshot
    id, so the state keeps every id.  Each batch appends only the (hour, listing)
    counts it changed to a change log; ``read_hourly_counts`` takes the newest count
    per key and sums per hour.
    """
    feed = read_feed(spark, source, max_files)
    on_time = feed.where(~is_late(lateness_hours))
    counts = (
        on_time.dropDuplicates(["snapshot_id"])
        .groupBy(F.window("crawled_at", "1 hour"), "appid")
        .agg(F.count(F.lit(1)).alias("crawls"))
        .select(F.col("window.start").alias("window_start"), "appid", "crawls")
    )
    log = ChangeLog(table, HOURLY_SCHEMA)
    return _start(counts.writeStream.outputMode("update").foreachBatch(log.write), checkpoint, once).start()


def compact_hourly_counts(spark: SparkSession, table: str) -> int | None:
    """Snapshot the current (hour, listing) counts so later reads skip older batches."""
    return ChangeLog(table, HOURLY_SCHEMA).compact(spark, ["window_start", "appid"])


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """window_start, crawls (distinct crawls) and listings (distinct non-null appids)."""
    per_listing = ChangeLog(table, HOURLY_SCHEMA).latest(spark, ["window_start", "appid"])
    return per_listing.groupBy("window_start").agg(
        F.sum("crawls").cast("long").alias("crawls"), F.count("appid").alias("listings")
    )


def quarantine_late(
    spark: SparkSession, source: str, table: str, checkpoint: str, once: bool = True,
    max_files: int | None = None, lateness_hours: int = 24,
) -> StreamingQuery:
    """Append each crawl received more than ``lateness_hours`` late, once, with its delay."""
    feed = read_feed(spark, source, max_files)
    late = (
        feed.where(is_late(lateness_hours))
        .dropDuplicates(["snapshot_id"])
        .select("snapshot_id", "appid", "crawled_at", "received_at", delay_seconds().alias("delay_seconds"))
    )
    return _start(late.writeStream.format("parquet").outputMode("append"), checkpoint, once).start(table)
