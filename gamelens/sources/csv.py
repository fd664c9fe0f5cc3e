"""Headered CSV files: reading the catalogue export and writing reports.

Quoting follows RFC 4180: a field holding a comma, a quote or surrounding spaces is
enclosed in double quotes and an inner quote is doubled (``escape='"'``).  Spark's
default backslash escape misreads such files and shifts fields, so it is never used.

Writing keeps values exactly: surrounding spaces and tabs are not trimmed, a null is
an empty unquoted field and an empty string is ``""``.  Reading back tells the two
apart by mapping a quoted empty field to a private marker first and then to ``''``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelens.schema import LISTINGS_SCHEMA

# Placeholder the reader gives a quoted empty field, so that it is not confused with
# an empty unquoted field (null).  It holds control characters no text export uses.
EMPTY_MARKER = "\u0000\u0001empty\u0001\u0000"

# A line that is not empty but holds nothing beyond spaces and control characters.
SPACE_LINE = r"\A[\x00-\x20]+\z"

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "mode": "PERMISSIVE",
}


def read_catalog_csv(
    spark: SparkSession,
    path,
    schema: T.StructType | None = LISTINGS_SCHEMA,
    escape: str = '"',
    keep_empty_strings: bool = False,
    multi_line: bool = False,
    keep_space_lines: bool = False,
) -> DataFrame:
    """Read headered catalogue CSV files.

    With ``schema`` the types are fixed and nothing is inferred (the production path:
    no extra pass over the data and no retyping by one bad row).  ``schema=None``
    infers the types from the data, as a quick exploratory read.

    Malformed records are read permissively: missing fields become null, extra fields
    are dropped and unparsable numbers become null.  ``keep_empty_strings`` keeps a
    quoted empty field as ``''`` instead of null, for exact round trips (a one-column
    file always reads it as null; see ``write_csv``).

    Spark's CSV reader passes over lines that hold only white space as if they were empty.
    ``keep_space_lines`` returns them too, as rows of nulls, for exact record counts; the
    files are then read twice.  It can't be combined with ``multi_line``, where such a line
    may be part of a field.
    """
    if keep_space_lines and multi_line:
        raise ValueError("keep_space_lines needs one record per line")
    reader = spark.read.options(**READ_OPTIONS).option("escape", escape)
    if multi_line:
        reader = reader.option("multiLine", "true")
    if schema is not None and len(schema.fields) == 1:
        keep_empty_strings = False
    if keep_empty_strings:
        reader = reader.option("emptyValue", EMPTY_MARKER)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if keep_empty_strings:
        df = df.select(
            *[
                F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                if isinstance(f.dataType, T.StringType)
                else F.col(f.name)
                for f in df.schema.fields
            ]
        )
    if keep_space_lines:
        spaces = spark.read.text(path).where(F.col("value").rlike(SPACE_LINE))
        df = df.unionByName(spaces.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields]))
    return df


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a headered CSV folder, replacing any earlier output.

    ``single_file`` coalesces to one part file; use it only for small results such as
    aggregated reports, since it funnels all rows through one task.

    A one-column table writes null as ``""``: an empty line would be skipped by CSV
    readers and the row lost.  Such a file cannot tell null from an empty string, and
    reads both back as null.
    """
    out = df.coalesce(1) if single_file else df
    options = dict(WRITE_OPTIONS)
    if len(df.columns) == 1:
        options["nullValue"] = '""'
    out.write.mode("overwrite").options(**options).csv(path)


def stringify(df: DataFrame) -> DataFrame:
    """Every column cast to text, names kept, so any row can be written as CSV.

    Integers print as plain digits, doubles so that they read back as the same value
    (``10.0``, ``NaN``), and ML vectors as ``[1.0,2.0]`` (dense) or ``(3,[1],[1.0])``
    (sparse).  Null stays null.
    """
    return df.select(*[F.col(f"`{f.name}`").cast("string").alias(f.name) for f in df.schema.fields])
