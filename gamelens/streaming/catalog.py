"""Streaming reports over catalogue rows arriving as a stream.

The running counts live in Spark's state store (restored from the checkpoint after a
restart, so nothing is counted twice); each batch appends the counts it changed to a
change log, and readers take the newest count per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gamelens.functions.bands import band
from gamelens.functions.tokens import split_tokens
from gamelens.schema import LISTINGS_SCHEMA
from gamelens.streaming.files import read_files
from gamelens.streaming.sinks import ChangeLog

GENRE_SCHEMA = T.StructType([T.StructField("genre", T.StringType()), T.StructField("count", T.LongType())])
BAND_SCHEMA = T.StructType([T.StructField("price_range", T.StringType()), T.StructField("count", T.LongType())])


def read_catalog_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    return read_files(spark, source, LISTINGS_SCHEMA, max_files)


def _run(counts: DataFrame, log: ChangeLog, checkpoint: str, once: bool) -> StreamingQuery:
    writer = counts.writeStream.outputMode("update").foreachBatch(log.write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def genre_counts_stream(spark: SparkSession, source: str, table: str, checkpoint: str, once: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Running count of each exact genre token."""
    rows = read_catalog_stream(spark, source, max_files)
    counts = rows.select(F.explode(split_tokens("genres")).alias("genre")).groupBy("genre").agg(F.count(F.lit(1)).alias("count"))
    return _run(counts, ChangeLog(table, GENRE_SCHEMA), checkpoint, once)


def price_ranges_stream(spark: SparkSession, source: str, table: str, checkpoint: str, once: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Running count of rows per price band."""
    rows = read_catalog_stream(spark, source, max_files)
    counts = rows.select(band("price").alias("price_range")).groupBy("price_range").agg(F.count(F.lit(1)).alias("count"))
    return _run(counts, ChangeLog(table, BAND_SCHEMA), checkpoint, once)


def read_genre_counts(spark: SparkSession, table: str) -> DataFrame:
    return ChangeLog(table, GENRE_SCHEMA).latest(spark, ["genre"])


def read_price_ranges(spark: SparkSession, table: str) -> DataFrame:
    return ChangeLog(table, BAND_SCHEMA).latest(spark, ["price_range"])
