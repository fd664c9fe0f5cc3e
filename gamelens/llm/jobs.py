"""Jobs that apply the corpus operators to the tables of a data folder.

Each job takes the session and the folder, reads whole tables and returns one row per
document (or match) with compact columns: ids, counts, scores and digests.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.llm import byte_bpe, decontamination, html_text, language_id, line_dedup, odd_sketch, quality_model, quality_rules, simhash, token_files
from gamelens.sources.tables import read_table
from gamelens.workspace import checkpoint_root


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a public vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents labelled as good."""
    return read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics, base limits and the quality verdict of every document."""
    rated = quality_rules.quality_rules(read_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, as counts and a digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs, min_docs=10, keep_first=False))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_groups(read_table(spark, data_dir, "documents"), shingle_words=4, distance=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of the documents that share four in five of their word shingles with another one, and which of them stays."""
    return odd_sketch.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4, percent=80)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return decontamination.find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    return encoded_digests(read_table(spark, data_dir, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))


def encoded_digests(docs: DataFrame, rank_path: str, keep_ids: bool = False) -> DataFrame:
    """Token count and digests of every document, and with ``keep_ids`` the token ids too."""
    encoded = docs.select("doc_id", byte_bpe.encode_and_decode(F.col("text"), rank_path).alias("found")).select("doc_id", "found.*")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), *["ids"] * keep_ids,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three of four labelled ones; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    vocabulary_file = language_id.read_vocabulary(vocabulary("piece_bpe_32k.model"))
    languages, probability = language_id.fit(docs.where(~held_out), vocabulary_file)
    found = language_id.identify(F.col("text"), vocabulary_file, languages, probability)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from two of three labelled ones; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.quality_score(F.col("text"), quality_model.fit(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token files of all documents and reads back where each one lies, with a checksum."""
    folder = f"{checkpoint_root(spark)}/gamelens/token_files/{uuid.uuid4().hex}"
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, vocabulary("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark.read.parquet(f"{folder}/tokens"), spark.read.parquet(f"{folder}/ranks"))
