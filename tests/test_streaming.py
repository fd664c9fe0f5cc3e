"""Streaming jobs: results independent of batch sizes and of a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from gamelens.plans import streams as P
from gamelens.sources.tables import read_listings, read_snapshots
from gamelens.streaming import catalog as SC
from gamelens.streaming import feed as SF
from tests.conftest import assert_same_rows


def _split(df, folder, parts, order=None):
    """Write the rows as ``parts`` files of contiguous chunks in arrival order
    (``order`` columns, else the stored order)."""
    indexed = df.withColumn("_i", F.monotonically_increasing_id())
    paths = []
    keys = [F.col(c) for c in order] if order else [F.col("_i")]
    ranked = indexed.withColumn("_r", F.percent_rank().over(Window.orderBy(*keys, "_i")))
    for p in range(parts):
        chunk = ranked.where((F.col("_r") >= p / parts) & ((F.col("_r") < (p + 1) / parts) if p < parts - 1 else F.lit(True)))
        path = os.path.join(folder, f"part-{p:03d}")
        chunk.drop("_i", "_r").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, upto, target):
    os.makedirs(target, exist_ok=True)
    for p in paths[:upto]:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                dst = os.path.join(target, f"{os.path.basename(p)}-{name}")
                if not os.path.exists(dst):
                    os.symlink(os.path.join(p, name), dst)


FEED_JOBS = [
    ("ingest", SF.ingest_snapshots, lambda s, t, c: s.read.parquet(t), P.SNAPSHOT_STREAM_INGEST_SQL),
    ("state", SF.upsert_listing_state, lambda s, t, c: SF.read_listing_state(s, c), P.LISTING_STATE_UPSERT_SQL),
    ("hourly", SF.hourly_crawl_counts, lambda s, t, c: SF.read_hourly_counts(s, t), P.HOURLY_CRAWL_COUNTS_SQL),
    ("late", SF.quarantine_late, lambda s, t, c: s.read.parquet(t), P.LATE_SNAPSHOT_QUARANTINE_SQL),
]


@pytest.mark.parametrize("name,run,read,sql", FEED_JOBS, ids=[j[0] for j in FEED_JOBS])
def test_feed_stream_in_batches_with_restart(spark, odd_dir, name, run, read, sql):
    work = tempfile.mkdtemp(prefix=f"stream-{name}-")
    # A feed delivers in receipt order; copies share their original's receipt time.
    paths = _split(read_snapshots(spark, odd_dir), os.path.join(work, "chunks"), 5, order=["received_at", "snapshot_id"])
    source, table, ckpt = os.path.join(work, "in"), os.path.join(work, "out"), os.path.join(work, "ckpt")
    _stage(paths, 2, source)
    run(spark, source, table, ckpt, max_files=1).awaitTermination()
    _stage(paths, 5, source)
    run(spark, source, table, ckpt, max_files=2).awaitTermination()
    assert_same_rows(read(spark, table, ckpt), sql, odd_dir)


CATALOG_JOBS = [
    ("genres", SC.genre_counts_stream, SC.read_genre_counts, P.STREAMING_GENRE_COUNTS_SQL),
    ("bands", SC.price_ranges_stream, SC.read_price_ranges, P.STREAMING_PRICE_RANGES_SQL),
]


@pytest.mark.parametrize("name,run,read,sql", CATALOG_JOBS, ids=[j[0] for j in CATALOG_JOBS])
def test_catalog_stream_in_batches_with_restart(spark, odd_dir, name, run, read, sql):
    work = tempfile.mkdtemp(prefix=f"stream-{name}-")
    paths = _split(read_listings(spark, odd_dir), os.path.join(work, "chunks"), 4)
    source, table, ckpt = os.path.join(work, "in"), os.path.join(work, "out"), os.path.join(work, "ckpt")
    _stage(paths, 1, source)
    run(spark, source, table, ckpt, max_files=1).awaitTermination()
    _stage(paths, 4, source)
    run(spark, source, table, ckpt, max_files=1).awaitTermination()
    assert_same_rows(read(spark, table), sql, odd_dir)


STREAM_JOBS = [
    (P.snapshot_stream_ingest, P.SNAPSHOT_STREAM_INGEST_SQL),
    (P.listing_state_upsert, P.LISTING_STATE_UPSERT_SQL),
    (P.hourly_crawl_counts, P.HOURLY_CRAWL_COUNTS_SQL),
    (P.late_snapshot_quarantine, P.LATE_SNAPSHOT_QUARANTINE_SQL),
    (P.streaming_genre_counts, P.STREAMING_GENRE_COUNTS_SQL),
    (P.streaming_price_ranges, P.STREAMING_PRICE_RANGES_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_JOBS, ids=[j[0].__name__ for j in STREAM_JOBS])
def test_stream_job_over_table_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), sql, mid_dir)


def test_compacted_change_log_reads_the_same(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-compact-")
    paths = _split(read_snapshots(spark, odd_dir), os.path.join(work, "chunks"), 4, order=["received_at", "snapshot_id"])
    source, table, ckpt = os.path.join(work, "in"), os.path.join(work, "out"), os.path.join(work, "ckpt")
    _stage(paths, 2, source)
    SF.hourly_crawl_counts(spark, source, table, ckpt, max_files=1).awaitTermination()
    before = SF.read_hourly_counts(spark, table).collect()
    upto = SF.compact_hourly_counts(spark, table)
    assert upto is not None
    key = lambda r: tuple(repr(x) for x in r)
    assert sorted(SF.read_hourly_counts(spark, table).collect(), key=key) == sorted(before, key=key)
    _stage(paths, 4, source)
    SF.hourly_crawl_counts(spark, source, table, ckpt, max_files=1).awaitTermination()
    assert_same_rows(SF.read_hourly_counts(spark, table), P.HOURLY_CRAWL_COUNTS_SQL, odd_dir)
    assert SF.compact_hourly_counts(spark, table) > upto
    assert_same_rows(SF.read_hourly_counts(spark, table), P.HOURLY_CRAWL_COUNTS_SQL, odd_dir)


@pytest.mark.parametrize("order", ["received_at", "crawled_at desc"])
def test_hourly_counts_do_not_depend_on_arrival(spark, odd_dir, tmp_path, order):
    feed = spark.read.parquet(f"{odd_dir}/listing_snapshots.parquet")
    parts = feed.withColumn("part", F.expr(f"ntile(4) over (order by {order}, snapshot_id)"))
    for part in range(1, 5):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
    args = (str(tmp_path / "feed"), str(tmp_path / "table"), str(tmp_path / "progress"))
    SF.hourly_crawl_counts(spark, *args, max_files=1).awaitTermination()
    assert_same_rows(SF.read_hourly_counts(spark, args[1]), P.HOURLY_CRAWL_COUNTS_SQL, odd_dir)


def test_only_added_files_are_read_and_replaced_ones_start_anew(spark, odd_dir, tmp_path, monkeypatch):
    listings = spark.read.parquet(f"{odd_dir}/listings.parquet")
    table = str(tmp_path / "listings.parquet")
    runs, start = [], SC.price_ranges_stream
    monkeypatch.setattr(SC, "price_ranges_stream", lambda *args: runs.append(start(*args)) or runs[-1])

    def counted_and_read():
        counted = sum(r["count"] for r in P.streaming_price_ranges(spark, str(tmp_path)).collect())
        return counted, sum(p.numInputRows for p in runs[-1].recentProgress)

    listings.limit(20).write.parquet(table)
    assert counted_and_read() == (20, 20)
    assert counted_and_read() == (20, 0)
    listings.limit(30).coalesce(1).write.mode("append").parquet(table)
    [added] = [f for f in os.listdir(table) if f.endswith(".parquet") and spark.read.parquet(f"{table}/{f}").count() == 30]
    os.utime(f"{table}/{added}", (1e9, 1e9))  # an old file that arrives late
    assert counted_and_read() == (50, 30)
    listings.limit(70).write.mode("overwrite").parquet(table)
    assert counted_and_read() == (70, 70)
    assert counted_and_read() == (70, 0)
    with pytest.raises(AnalysisException):
        P.streaming_price_ranges(spark, str(tmp_path / "missing"))
