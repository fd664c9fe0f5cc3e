"""Streaming jobs run to completion over a data folder's tables.

Each job streams the table's Parquet file with an available-now trigger into its own
folder under the job workspace (output table plus checkpoint), waits, and returns the
final table.  Running a job again resumes from its checkpoint: the same files change
nothing, and of a grown table only the added files are read.  When a file that was read
has been replaced or removed, the job starts anew in a folder of its own.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.sources.tables import LISTINGS, SNAPSHOTS
from gamelens.streaming import catalog as SC
from gamelens.streaming import feed as SF
from gamelens.workspace import job_folder


def table_stream_source(data_dir: str, name: str) -> str:
    """A glob matching exactly one table file (a stream source must be a folder or glob)."""
    return f"{data_dir.rstrip('/')}/{name}.[p]arquet"


FILE_COLUMNS = ["path", "modificationTime", "length"]


def _files_given_out(spark: SparkSession, folder: str) -> DataFrame:
    """The files that earlier runs of a job were given, each with the attempt it belongs to."""
    schema = "path string, modificationTime timestamp, length long, attempt int"
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _folders(spark: SparkSession, job: str, data_dir: str, name: str) -> tuple[str, str]:
    """Output table and checkpoint of a job's current attempt.

    A stream doesn't notice when a file that it has read is replaced.  The job therefore
    notes each file before it reads it, and begins a new attempt, with new folders, once a
    noted file is no longer there as it was.
    """
    root = job_folder(spark, job, data_dir)
    files = spark.read.format("binaryFile").load(table_stream_source(data_dir, name)).select(FILE_COLUMNS)
    noted = _files_given_out(spark, f"{root}/files")
    attempt = noted.agg(F.max("attempt")).first()[0] or 0
    read = noted.where(F.col("attempt") == attempt)
    if not read.join(files, FILE_COLUMNS, "left_anti").isEmpty():
        attempt += 1
        read = read.limit(0)
    added = files.join(read, FILE_COLUMNS, "left_anti").withColumn("attempt", F.lit(attempt))
    if not added.isEmpty():
        added.write.mode("append").parquet(f"{root}/files")
    return f"{root}/{attempt}/table", f"{root}/{attempt}/checkpoint"


def snapshot_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl feed ingested as a stream, each snapshot once."""
    table, ckpt = _folders(spark, "snapshot_stream_ingest", data_dir, SNAPSHOTS)
    SF.ingest_snapshots(spark, table_stream_source(data_dir, SNAPSHOTS), table, ckpt).awaitTermination()
    return spark.read.parquet(table)


SNAPSHOT_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM listing_snapshots"


def listing_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest crawl of every listing, kept by upserting each streamed batch."""
    table, ckpt = _folders(spark, "listing_state_upsert", data_dir, SNAPSHOTS)
    SF.upsert_listing_state(spark, table_stream_source(data_dir, SNAPSHOTS), table, ckpt).awaitTermination()
    return SF.read_listing_state(spark, ckpt)


LISTING_STATE_UPSERT_SQL = """
SELECT appid, snapshot_id, crawled_at, positive_ratings, negative_ratings, average_playtime, median_playtime, owners, price
FROM (SELECT *, row_number() OVER (PARTITION BY appid ORDER BY crawled_at DESC, snapshot_id DESC) AS r
      FROM listing_snapshots WHERE appid IS NOT NULL)
WHERE r = 1
"""


def hourly_crawl_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawls and crawled listings per hour of crawl time, late records left out."""
    table, ckpt = _folders(spark, "hourly_crawl_counts", data_dir, SNAPSHOTS)
    SF.hourly_crawl_counts(spark, table_stream_source(data_dir, SNAPSHOTS), table, ckpt).awaitTermination()
    return SF.read_hourly_counts(spark, table)


HOURLY_CRAWL_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT snapshot_id, appid, crawled_at FROM listing_snapshots
           WHERE received_at <= crawled_at + INTERVAL 24 HOURS)
SELECT to_timestamp(floor(epoch(crawled_at) / 3600) * 3600) AS window_start, count(*) AS crawls,
       count(DISTINCT appid) AS listings
FROM d GROUP BY 1
"""


def late_snapshot_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records received more than a day after their crawl, each once."""
    table, ckpt = _folders(spark, "late_snapshot_quarantine", data_dir, SNAPSHOTS)
    SF.quarantine_late(spark, table_stream_source(data_dir, SNAPSHOTS), table, ckpt).awaitTermination()
    return spark.read.parquet(table)


LATE_SNAPSHOT_QUARANTINE_SQL = """
SELECT DISTINCT snapshot_id, appid, crawled_at, received_at,
       (epoch_us(received_at) - epoch_us(crawled_at)) / 1000000.0 AS delay_seconds
FROM listing_snapshots
WHERE epoch_us(received_at) - epoch_us(crawled_at) > 86400000000
"""


def streaming_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre token counts kept up to date over the listings read as a stream."""
    table, ckpt = _folders(spark, "streaming_genre_counts", data_dir, LISTINGS)
    SC.genre_counts_stream(spark, table_stream_source(data_dir, LISTINGS), table, ckpt).awaitTermination()
    return SC.read_genre_counts(spark, table)


STREAMING_GENRE_COUNTS_SQL = """
SELECT t.genre, count(*) AS count
FROM listings, unnest(string_split(listings.genres, ';')) AS t(genre)
GROUP BY t.genre
"""


def streaming_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price band counts kept up to date over the listings read as a stream."""
    table, ckpt = _folders(spark, "streaming_price_ranges", data_dir, LISTINGS)
    SC.price_ranges_stream(spark, table_stream_source(data_dir, LISTINGS), table, ckpt).awaitTermination()
    return SC.read_price_ranges(spark, table)


STREAMING_PRICE_RANGES_SQL = """
SELECT CASE WHEN price <= 10 THEN '0-10' WHEN price <= 50 THEN '10-50' ELSE '50+' END AS price_range,
       count(*) AS count
FROM listings GROUP BY 1
"""
