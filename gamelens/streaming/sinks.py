"""Sink for streaming jobs whose output is a keyed table rather than an append log."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ChangeLog:
    """Changed rows of a keyed streaming result, one folder per micro-batch.

    Each batch writes only the keys it updated to ``<root>/batch_id=<id>``; a replayed
    batch rewrites its own folder, so replays are harmless.  The current table is the
    newest row per key (``latest``): merge on read, so a batch costs what it changed,
    not the size of the table.  ``compact`` writes the current table as a base
    snapshot ``<root>/_base/upto=<id>``; later reads take the newest base plus only the
    batch folders after it (pruned by partition), so read cost stays bounded.
    Nothing is deleted: retention of old folders is left to the table's operator.
    """

    def __init__(self, root: str, schema: T.StructType):
        self.root = root.rstrip("/")
        self.schema = schema
        self._logged = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.root}/batch_id={int(batch_id)}"
        )

    def _read(self, spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
        try:
            return spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # nothing written yet

    def _rows(self, spark: SparkSession) -> DataFrame | None:
        """Rows of the newest base snapshot and of the batches after it."""
        bases = self._read(spark, f"{self.root}/_base", T.StructType(self._logged.fields + [T.StructField("upto", T.LongType())]))
        upto = bases.agg(F.max("upto")).first()[0] if bases is not None else None
        log = self._read(spark, self.root, self._logged)
        parts = []
        if upto is not None:
            parts.append(bases.where(F.col("upto") == upto).drop("upto"))
            if log is not None:
                log = log.where(F.col("batch_id") > upto)
        if log is not None:
            parts.append(log)
        if not parts:
            return None
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return rows

    def _newest(self, rows: DataFrame, keys) -> DataFrame:
        values = [f.name for f in self._logged.fields if f.name not in keys]
        newest = rows.groupBy(*keys).agg(F.max(F.struct("batch_id", *[v for v in values if v != "batch_id"])).alias("_row"))
        return newest.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])

    def latest(self, spark: SparkSession, keys) -> DataFrame:
        """Newest row per key (null keys are keys too)."""
        rows = self._rows(spark)
        if rows is None:
            return spark.createDataFrame([], self.schema)
        return self._newest(rows, keys).select(*[f.name for f in self.schema.fields])

    def compact(self, spark: SparkSession, keys) -> int | None:
        """Write the newest row per key so far as a base snapshot; return its batch id."""
        rows = self._rows(spark)
        if rows is None:
            return None
        upto = rows.agg(F.max("batch_id")).first()[0]
        if upto is None:
            return None
        self._newest(rows, keys).write.mode("overwrite").parquet(f"{self.root}/_base/upto={int(upto)}")
        return int(upto)
