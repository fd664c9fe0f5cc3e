"""Readers for the catalogue's Parquet tables.

Readers are lazy: Catalyst prunes the columns and pushes the filters each job needs
into the Parquet scan, so a report that uses two columns reads only those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTINGS = "listings"
SNAPSHOTS = "listing_snapshots"
CSV_LINES = "catalog_csv_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue: one row per store listing, 18 columns."""
    return read_table(spark, data_dir, LISTINGS)


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl feed: one row per crawl of a listing, in arrival order."""
    return read_table(spark, data_dir, SNAPSHOTS)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalogue CSV export text: (file_name, line_no, line)."""
    return read_table(spark, data_dir, CSV_LINES)
