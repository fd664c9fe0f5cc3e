"""Catalogue CSV export held as a table of lines: (file_name, line_no, line).

Line 1 of every file is the header and an empty line is blank; every other line is a
record.  A record is valid when it has exactly as many comma-separated fields as the
schema, every double quote is part of a well-formed quoted field (inner quotes
doubled), and every non-empty numeric field is a whole number (integer columns) or a
decimal, exponent or NaN number (floating columns).  Valid records are parsed with
Spark's CSV parser (``from_csv``) into typed rows; the rest go to a quarantine with
their file name and line number.  Everything is row-local: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelens.schema import LISTINGS_SCHEMA
from gamelens.sources.csv import EMPTY_MARKER

# One field: a quoted field (inner quotes doubled) or an unquoted field without quotes
# or commas.  Possessive quantifiers keep the matcher linear on long fields.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# Whole numbers for integer columns; decimal, exponent or NaN for floating columns.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"

HEADER, BLANK, VALID, QUARANTINED = "header", "blank", "valid", "quarantined"


def record_pattern(fields: int) -> str:
    """Regex matching a whole line of exactly ``fields`` well-formed fields."""
    return rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{fields - 1}}}\z"


def _text_schema(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` string" for f in schema.fields)


def _number_ok(raw: Column, dtype) -> Column:
    """True when the raw field is empty/null or parses fully as ``dtype``."""
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        ok = raw.rlike(INTEGER_PATTERN) & raw.try_cast(dtype).isNotNull()
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        ok = raw.rlike(DECIMAL_PATTERN) & raw.try_cast(dtype).isNotNull()
    else:
        return F.lit(True)
    return raw.isNull() | (raw == F.lit(EMPTY_MARKER)) | ok


def classify(lines: DataFrame, schema: T.StructType = LISTINGS_SCHEMA) -> DataFrame:
    """Add ``kind`` (header, blank, valid, quarantined) and ``fields`` (the raw text
    fields of a well-formed record, quoted empty fields marked)."""
    parsed = F.from_csv(
        F.col("line"),
        _text_schema(schema),
        {"sep": ",", "quote": '"', "escape": '"', "emptyValue": EMPTY_MARKER, "mode": "PERMISSIVE"},
    )
    shaped = F.col("line").rlike(record_pattern(len(schema.fields)))
    with_fields = lines.withColumn("fields", F.when(shaped & (F.col("line_no") != 1), parsed))
    numbers_ok = F.lit(True)
    for f in schema.fields:
        numbers_ok = numbers_ok & _number_ok(F.col(f"fields.`{f.name}`"), f.dataType)
    kind = (
        F.when(F.col("line_no") == 1, F.lit(HEADER))
        .when(F.col("line") == "", F.lit(BLANK))
        .when(shaped & numbers_ok, F.lit(VALID))
        .otherwise(F.lit(QUARANTINED))
    )
    return with_fields.withColumn("kind", kind)


def typed_records(classified: DataFrame, schema: T.StructType = LISTINGS_SCHEMA, keep: tuple[str, ...] = ()) -> DataFrame:
    """The valid records as typed rows, after the columns to ``keep``: text kept exactly, quoted empty text as ''."""
    out = [F.col(c) for c in keep]
    for f in schema.fields:
        raw = F.col(f"fields.`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            value = F.when(raw == F.lit(EMPTY_MARKER), F.lit("")).otherwise(raw)
        else:
            value = F.when(raw == F.lit(EMPTY_MARKER), F.lit(None)).otherwise(raw).try_cast(f.dataType)
        out.append(value.cast(f.dataType).alias(f.name))
    return classified.where(F.col("kind") == VALID).select(*out)


def quarantine(classified: DataFrame) -> DataFrame:
    """Malformed lines with their file name and line number."""
    return classified.where(F.col("kind") == QUARANTINED).select("file_name", "line_no", "line")


def reject_counts(classified: DataFrame) -> DataFrame:
    """Per file: all lines, valid records, quarantined lines and blank lines."""
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == VALID).alias("valid"),
        F.count_if(F.col("kind") == QUARANTINED).alias("quarantined"),
        F.count_if(F.col("kind") == BLANK).alias("blank"),
    )
