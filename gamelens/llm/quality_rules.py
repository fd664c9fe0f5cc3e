"""Rule-based document quality: text statistics, base limits and a likelihood-ratio verdict.

The verdict compares two multinomials over hashed word n-grams, one of a trusted set of
documents and one of the whole corpus.  A document is kept when its mean log ratio per
n-gram reaches a fixed threshold, so long and short texts are held to the same standard
and the same document always gets the same answer.  Trusted counts are weighted so that
every language has its share of the corpus, however the trusted documents are spread.

Everything is built from Spark SQL functions.  The trusted ids are bounded and sent to every
task, so the only shuffle is the partial aggregation of the bucket counts, whose size is the
number of buckets and languages.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelens.llm.text import NOT_SPACE, SPACES, let, words

#: Hash buckets of the two multinomials; also the size of the table sent to the tasks.
BUCKETS = 16384
#: Trusted documents that are counted at most, chosen by a hash of their id.
TRUSTED = 200_000
#: N-grams added to the trusted counts of each language.
SMOOTHING = 1000
#: Parts of the trusted set; each is scored by the others to find what a clean document scores.
PARTS = 8
#: Smallest mean log ratio per n-gram of a kept document; a clean one has 0 on average.
THRESHOLD = -0.06
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"


def _hashes(text: Column) -> Column:
    """One 64-bit hash per word."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def _windows(hashes: Column, size: int) -> Column:
    """One hash for each run of ``size`` neighbouring words."""
    joined = F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, size)]))
    return F.slice(joined, 1, F.greatest(F.size(hashes) - size + 1, F.lit(0)))


def _features(hashes: Column) -> Column:
    """Hashes of a document's words and of its neighbouring word pairs."""
    return F.concat(hashes, _windows(hashes, 2))


def _bucket(feature: Column, buckets: int) -> Column:
    return F.pmod(feature, F.lit(buckets)).cast("int")


def log_ratios(
    docs: DataFrame, trusted_ids: DataFrame, text: str = "text", doc_id: str = "doc_id", buckets: int = BUCKETS,
    language: str = "lang", trusted: int = TRUSTED,
) -> list[float]:
    """Log of trusted over raw probability of every bucket.

    The trusted counts of each language are smoothed with SMOOTHING n-grams that are spread like
    its raw ones and then scaled to its raw total.  A language without trusted documents thus
    counts as it is.  Documents without a language, or all if the column is missing, form one.

    A small trusted set knows few of the n-grams of other clean documents, which lowers their
    scores.  Each part of the set is therefore scored by the rest of it, and the ratios are moved
    by the mean of its language.

    The raw counts cover every document; the trusted ones cover those whose ids ``trusted_ids``
    holds in its ``doc_id`` column, or ``trusted`` of them if there are more.  Without trusted documents every ratio is 0.
    """
    chosen = trusted_ids.select(F.col(doc_id).alias("_trusted")).where("_trusted is not null").distinct()
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("_trusted"), "_trusted").limit(trusted))
    spoken = F.coalesce(F.col(language).cast("string"), F.lit("")) if language in docs.columns else F.lit("")
    flagged = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"), spoken.alias("language")).join(chosen, F.col("_id") == F.col("_trusted"), "left")
    part = F.when(F.col("_trusted").isNotNull(), F.pmod(F.xxhash64("_trusted"), F.lit(PARTS)))
    counts = (
        flagged.select("language", part.alias("part"), F.explode_outer(let(_hashes(F.col("_text")), _features)).alias("feature"))
        .groupBy("language", _bucket(F.col("feature"), buckets).alias("bucket"))
        .agg(F.count("*").alias("raw"), *[F.count_if(F.col("part") == i).alias(f"part_{i}") for i in range(PARTS)])
        .where("bucket is not null")  # null: texts without words
        .toArrow()
    )
    if not counts.num_rows:
        return [0.0] * buckets
    spoken_in = np.unique(counts["language"].to_numpy().astype(str), return_inverse=True)[1]
    bucket, raw, *parts = (counts[name].to_numpy() for name in ("bucket", "raw", *[f"part_{i}" for i in range(PARTS)]))
    of_language = lambda values: np.bincount(spoken_in, values)
    of_bucket = lambda values: np.bincount(bucket, values, buckets)
    size, total = of_language(raw)[spoken_in], np.maximum(of_bucket(raw), 1)

    def ratios(trusted: np.ndarray) -> np.ndarray:
        share = (trusted + SMOOTHING * raw / size) / (of_language(trusted)[spoken_in] + SMOOTHING)
        return np.log(np.where(of_bucket(raw) > 0, of_bucket(share * size) / total, 1))

    whole = sum(parts)
    clean = sum(of_language(x * ratios(whole - x)[bucket]) for x in parts) / np.maximum(of_language(whole), 1)
    return (ratios(whole) - of_bucket(clean[spoken_in] * raw) / total).tolist()


def _repeated_words(windows: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["h"] == x["h"], F.lit(False))
        repeated = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(placed, covered))


def text_statistics(text: Column, ratios: Column | None = None) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and log_ratio.

    n_repeat_words counts the words inside three-word windows that occur at least twice in
    the text, the first occurrence included.  log_ratio is the mean of ``ratios`` (an array
    over the hash buckets) over the text's n-grams, 0 without any.
    """
    value = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda x: x.rlike(NOT_SPACE))
    size = F.size(ratios) if ratios is not None else F.lit(1)
    mean = lambda grams: F.aggregate(grams, F.lit(0.0), lambda s, g: s + F.get(ratios, F.pmod(g, size).cast("int"))) / F.size(grams)

    def of_hashes(hashes: Column) -> Column:
        ratio = F.lit(0.0) if ratios is None else F.when(F.size(hashes) > 0, let(_features(hashes), mean)).otherwise(0.0)
        return F.struct(
            F.size(hashes).cast("long").alias("n_words"),
            F.char_length(F.regexp_replace(value, SPACES, "")).cast("long").alias("word_chars"),
            F.regexp_count(value, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            let(_windows(hashes, 3), _repeated_words).cast("long").alias("n_repeat_words"),
            ratio.alias("log_ratio"),
        )

    return let(_hashes(text), of_hashes)


def quality_rules(
    docs: DataFrame, trusted_ids: DataFrame, text: str = "text", doc_id: str = "doc_id",
    threshold: float = THRESHOLD, buckets: int = BUCKETS, language: str = "lang",
) -> DataFrame:
    """Adds the text statistics, base_failed, log_ratio and kept to every document.

    base_failed marks texts of fewer than 50 words and texts with over half of their words in
    repeated windows.  A null or empty text has no words and fails; repeated rows each get the
    same answer; an empty table gives an empty table.  Columns of the input whose names clash
    with the added ones are replaced.
    """
    table = ",".join(f"{x:.5g}" for x in log_ratios(docs, trusted_ids, text, doc_id, buckets, language))

    def judged(s: Column) -> Column:
        failed = (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])
        values = [s[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_ratio")]
        return F.struct(*values, failed.alias("base_failed"), (~failed & (s["log_ratio"] >= threshold)).alias("kept"))

    rated = let(text_statistics(F.col(text), F.split(F.lit(table), ",").cast("array<double>")), judged)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_ratio", "base_failed", "kept")
    return docs.withColumn("_rated", rated).withColumns({name: F.col("_rated")[name] for name in names}).drop("_rated")
