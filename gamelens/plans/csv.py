"""CSV ingestion, quarantine, export and text conversion of the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamelens.operators.snapshots import latest_per_key
from gamelens.schema import LISTING_COLUMNS, LISTINGS_SCHEMA
from gamelens.sources import csv_lines as L
from gamelens.sources.csv import read_catalog_csv, stringify, write_csv
from gamelens.sources.tables import read_csv_lines, read_listings
from gamelens.sources.versions import VersionedTable
from gamelens.workspace import job_folder


def ingest_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write valid records to ``out_dir/records`` and malformed lines to
    ``out_dir/quarantine`` (both Parquet, replacing earlier output); return the records.

    Lines are classified once and cached so both outputs come from one read.
    """
    classified = L.classify(lines).persist()
    try:
        L.typed_records(classified).write.mode("overwrite").parquet(f"{out_dir}/records")
        L.quarantine(classified).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    finally:
        classified.unpersist()
    return lines.sparkSession.read.parquet(f"{out_dir}/records")


def catalog_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of the CSV export; malformed lines are quarantined beside them."""
    return ingest_lines(read_csv_lines(spark, data_dir), job_folder(spark, "catalog_csv_ingest", data_dir))


def updated_catalog(listings: DataFrame, records: DataFrame) -> DataFrame:
    """The listings with every game that ``records`` holds replaced by its record, and new games added.

    ``records`` has one row per non-null appid.
    """
    kept = listings.select(*LISTING_COLUMNS).join(records.select("appid"), "appid", "left_anti")
    return kept.select(*LISTING_COLUMNS).unionByName(records.select(*LISTING_COLUMNS))


def load_export(catalog: VersionedTable, lines: DataFrame, quarantine_dir: str) -> DataFrame:
    """Bring a stored catalogue up to date with the lines of a CSV export; return it.

    Of several records of a game, the one latest in the export counts.  Malformed lines and
    records without an appid are written to ``quarantine_dir``.  Readers see the old catalogue
    until the new one is complete, and loading an export again changes nothing.
    """
    classified = L.classify(lines).persist()
    try:
        records = L.typed_records(classified, keep=("file_name", "line_no", "line"))
        without_id = records.where("appid is null").select("file_name", "line_no", "line")
        L.quarantine(classified).unionByName(without_id).write.mode("overwrite").parquet(quarantine_dir)
        latest = latest_per_key(records, "appid", ["file_name", "line_no"], LISTING_COLUMNS)
        catalog.replace(updated_catalog(catalog.read(), latest))
    finally:
        classified.unpersist()
    return catalog.read()


def catalog_export_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue after loading the CSV export: its games replaced or added, all others kept."""
    folder = job_folder(spark, "catalog_export_upsert", data_dir)
    catalog = VersionedTable(spark, f"{folder}/catalog")
    catalog.replace(read_listings(spark, data_dir).select(*LISTING_COLUMNS))
    return load_export(catalog, read_csv_lines(spark, data_dir), f"{folder}/quarantine")


def csv_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, valid records, quarantined lines and blank lines."""
    return L.reject_counts(L.classify(read_csv_lines(spark, data_dir)))


# RE2 form of the record shape (RE2 needs no possessive quantifiers).
_FIELD_RE2 = '(?:"(?:[^"]|"")*"|[^",]*)'
_SHAPED_SQL = f"regexp_full_match(line, '{_FIELD_RE2}(?:,{_FIELD_RE2}){{17}}')"
_INT_COLUMNS = {"appid": "BIGINT", "english": "INTEGER", "required_age": "INTEGER", "achievements": "BIGINT",
                "positive_ratings": "BIGINT", "negative_ratings": "BIGINT", "average_playtime": "BIGINT",
                "median_playtime": "BIGINT"}


def _field_checks() -> str:
    checks = []
    for i, c in enumerate(LISTING_COLUMNS):
        raw, empty = f"uq[{i + 1}]", f"qe[{i + 1}]"
        if c in _INT_COLUMNS:
            checks.append(
                f"({raw} IS NULL OR {empty} OR (regexp_full_match({raw}, '[+-]?[0-9]+') AND TRY_CAST({raw} AS {_INT_COLUMNS[c]}) IS NOT NULL))"
            )
        elif c == "price":
            checks.append(
                f"({raw} IS NULL OR {empty} OR regexp_full_match({raw}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR {raw} = 'NaN')"
            )
    return " AND ".join(checks)


_CLASSIFIED_SQL = f"""
WITH s AS (
  SELECT file_name, line_no, line, {_SHAPED_SQL} AS shaped,
         regexp_extract_all(',' || line, ',({_FIELD_RE2})', 1) AS f
  FROM catalog_csv_lines),
u AS (
  SELECT *, list_transform(f, lambda x: CASE WHEN x = '' THEN NULL
                                    WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"')
                                    ELSE x END) AS uq,
            list_transform(f, lambda x: x = '""') AS qe
  FROM s),
c AS (
  SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN line = '' THEN 'blank'
                 WHEN shaped AND len(f) = 18 AND {_field_checks()} THEN 'valid' ELSE 'quarantined' END AS kind
  FROM u)
"""

CSV_REJECT_COUNTS_SQL = f"""
{_CLASSIFIED_SQL}
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE kind = 'valid') AS valid,
       count(*) FILTER (WHERE kind = 'quarantined') AS quarantined, count(*) FILTER (WHERE kind = 'blank') AS blank
FROM c GROUP BY file_name
"""


def _typed_select() -> str:
    out = []
    for i, f in enumerate(LISTINGS_SCHEMA.fields):
        raw, empty = f"uq[{i + 1}]", f"qe[{i + 1}]"
        if f.name in _INT_COLUMNS:
            out.append(f"CASE WHEN {empty} THEN NULL ELSE CAST({raw} AS {_INT_COLUMNS[f.name]}) END AS {f.name}")
        elif f.name == "price":
            out.append(f"CASE WHEN {empty} THEN NULL ELSE CAST({raw} AS DOUBLE) END AS price")
        else:
            out.append(f"CASE WHEN qe[{i + 1}] THEN '' ELSE {raw} END AS {f.name}")
    return ", ".join(out)


CATALOG_CSV_INGEST_SQL = f"""
{_CLASSIFIED_SQL}
SELECT {_typed_select()} FROM c WHERE kind = 'valid'
"""


CATALOG_EXPORT_UPSERT_SQL = f"""
{_CLASSIFIED_SQL},
r AS (SELECT {_typed_select()}, row_number() OVER (PARTITION BY uq[1]::BIGINT ORDER BY file_name DESC, line_no DESC) AS place
      FROM c WHERE kind = 'valid' AND uq[1] IS NOT NULL AND NOT qe[1])
SELECT {", ".join(LISTING_COLUMNS)} FROM listings WHERE appid IS NULL OR appid NOT IN (SELECT appid FROM r)
UNION ALL
SELECT {", ".join(LISTING_COLUMNS)} FROM r WHERE place = 1
"""


def export_catalog(listings: DataFrame, out_dir: str) -> DataFrame:
    """Write the listings as a headered CSV folder and read it back with the same types."""
    write_csv(listings, out_dir)
    return read_catalog_csv(listings.sparkSession, out_dir, schema=listings.schema, keep_empty_strings=True, multi_line=True)


def catalog_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of the listings through CSV: the rows read back from the export."""
    listings = read_listings(spark, data_dir).select(*LISTING_COLUMNS)
    return export_catalog(listings, f"{job_folder(spark, 'catalog_csv_export', data_dir)}/listings")


CATALOG_CSV_EXPORT_SQL = "SELECT * FROM listings"


def stringify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listings column as text, ready for plain CSV."""
    return stringify(read_listings(spark, data_dir).select(*LISTING_COLUMNS))


STRINGIFY_COLUMNS_SQL = "SELECT " + ", ".join(
    "CASE WHEN isnan(price) THEN 'NaN' ELSE CAST(price AS VARCHAR) END AS price" if c == "price" else f"CAST({c} AS VARCHAR) AS {c}"
    for c in LISTING_COLUMNS
) + " FROM listings"


