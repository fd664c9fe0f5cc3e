"""Removal of lines that documents share, by hashes of lines instead of the lines themselves.

Each line becomes a 128-bit hash with its document and position.  The hashes are range
partitioned and sorted by document and position, so one pass over a partition meets the
occurrences of a line in corpus order and can tell the first from the later ones.  What
comes back is one compressed keep bitmap per document; the text is read again only to
apply it.

A few lines may fill a large part of the corpus.  Those are found with a frequent-items
sketch, counted with map-side aggregation, and looked up in a small broadcast table, so no
range partition holds more than a bounded share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelens.llm.text import ascii_lower

#: Most lines treated as frequent; also the size bound of the broadcast table.
FREQUENT_LINES = 1000
SPACE_CHARACTERS = " \t\n\x0b\f\r"

KEYS = ["h1", "h2"]
DOC = ["doc_id", "text_hash"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_hashes(docs: DataFrame, text: str, doc_id: str, min_chars: int) -> DataFrame:
    """doc_id, text_hash, n_lines, position, h1, h2 of every line long enough to be compared."""
    cut = F.split(ascii_lower(F.coalesce(F.col(text), F.lit(""))), "\n")
    return (
        docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), cut.alias("lines"))
        .select("doc_id", "text_hash", F.size("lines").alias("n_lines"), F.posexplode_outer("lines").alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(SPACE_CHARACTERS)))
        .where(F.char_length("line") >= max(min_chars, 1))
        .select(*DOC, "n_lines", "position", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))
    )


def keep_bitmaps(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_docs: int = 2, min_chars: int = 1,
    keep_first: bool = True, frequent_lines: int = FREQUENT_LINES,
) -> DataFrame:
    """Keep bitmaps of the documents that lose lines: doc_id, text_hash, keep.

    A line found in at least ``min_docs`` documents goes, everywhere or, with ``keep_first``,
    everywhere but at its first occurrence by document and position.  Lines are compared
    without white space at their ends and without the case of A-Z; lines shorter than
    ``min_chars`` always stay.  ``keep`` lists the runs of kept lines as (start, length).

    Documents are told apart by id and text, so repeated rows count as one document and
    share a bitmap.  Null ids are an id like any other.  No rows give no bitmaps.
    """
    lines = _line_hashes(docs, text, doc_id, min_chars)
    top = lines.agg(F.expr(f"approx_top_k(h1, {frequent_lines}, {64 * frequent_lines})").alias("top")).first()["top"]
    total = sum(x["count"] for x in top or [])
    frequent = [x["item"] for x in top or [] if x["count"] * frequent_lines >= total and x["count"] >= min_docs]

    place = F.struct(*DOC, "position")
    counted = (
        lines.where(F.col("h1").isin(frequent)).groupBy(*KEYS, *DOC).agg(F.min("position").alias("position"))
        .groupBy(*KEYS).agg(F.count("*").alias("n_docs"), F.min(place).alias("first"))
        .where(F.col("n_docs") >= min_docs)
    )
    line = Window.partitionBy(*KEYS)
    ranged = (
        lines.where(~F.col("h1").isin(frequent)).repartitionByRange("h1")
        .withColumn("first", F.first(place).over(line.orderBy(*DOC, "position")))
        .withColumn("nth_doc", F.dense_rank().over(line.orderBy(*DOC)))
        .withColumn("n_docs", F.max("nth_doc").over(line))
        .where(F.col("n_docs") >= min_docs)
    )
    columns = [*DOC, "n_lines", "position", "first"]
    dropped = ranged.select(columns)
    if frequent:
        dropped = dropped.unionAll(lines.where(F.col("h1").isin(frequent)).join(F.broadcast(counted), KEYS).select(columns))
    if keep_first:
        dropped = dropped.where(~place.eqNullSafe(F.col("first")))
    bounds = F.concat(F.array(F.lit(-1)), F.array_sort(F.collect_set("position")), F.array(F.first("n_lines")))
    gaps = F.transform("bounds", lambda x, i: F.struct((x + 1).alias("start"), (F.get(F.col("bounds"), i + 1) - x - 1).alias("length")))
    return dropped.groupBy(*DOC).agg(bounds.alias("bounds")).select(*DOC, F.filter(gaps, lambda r: r["length"] > 0).alias("keep"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Keeps the lines that the bitmaps keep; adds n_lines (before) and n_dropped.

    Documents without a bitmap stay as they are; one that loses every line has an empty text.
    A null text counts as one empty line and stays null.
    """
    marks = bitmaps.select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), F.col("keep").alias("_keep"))
    joined = docs.join(marks, F.col(doc_id).eqNullSafe(F.col("_doc")) & (F.xxhash64(text) == F.col("_hash")), "left")
    lines = _lines(F.col(text))
    kept = F.flatten(F.transform("_keep", lambda r: F.slice(lines, r["start"] + 1, r["length"])))
    n_kept = F.aggregate("_keep", F.lit(0), lambda n, r: n + r["length"])
    return joined.withColumns({
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.when(F.col("_keep").isNull(), 0).otherwise(F.size(lines) - n_kept).cast("long"),
        text: F.when(F.col("_keep").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")),
    }).drop("_doc", "_hash", "_keep")
