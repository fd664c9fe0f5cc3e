"""Tables that are replaced as a whole while others read them."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    """A Parquet table whose every version has a folder of its own.

    A small log names the versions.  It gets a new entry once a version is completely written,
    so a reader, or a run after a stop half-way, finds the last whole one.  Old versions stay
    until their owner removes them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def _current(self) -> tuple[int, str] | None:
        try:
            log = self.spark.read.schema("version long, path string").json(f"{self.folder}/log")
            return log.agg(F.max(F.struct("version", "path"))).first()[0]
        except AnalysisException as missing:
            if missing.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def read(self) -> DataFrame:
        """The newest complete version."""
        current = self._current()
        if not current:
            raise ValueError(f"no table has been written to {self.folder} yet")
        return self.spark.read.parquet(f"{self.folder}/{current[1]}")

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows``, which may be read from this table, as its new version."""
        current, path = self._current(), uuid.uuid4().hex
        rows.write.parquet(f"{self.folder}/{path}")
        entry = self.spark.range(1).select(F.lit(current[0] + 1 if current else 1).alias("version"), F.lit(path).alias("path"))
        entry.coalesce(1).write.mode("append").json(f"{self.folder}/log")
