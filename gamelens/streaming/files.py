"""Parquet files arriving in a folder, read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_files(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """The files under ``source`` (a folder or glob), at most ``max_files`` in a batch.

    Files count whatever their age; by default Spark passes over an added file that is a
    week older than the newest one it has read.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)
