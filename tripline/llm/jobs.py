"""The text operators applied to the stored tables; each job takes (spark, data_dir) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm import (benchmark_leaks, equal_texts, language_model, near_duplicates, nearest_vectors, packing, phrases, quality,
                          repeated_text, site_lines, token_matrices)
from tripline.llm.storage import stored
from tripline.sources.tables import load

#: The least quality score of a good text.
GOOD = 0.3


def fold(id_col: str = "doc_id") -> Column:
    """The fifth of the documents, from 0 to 4, that a document belongs to."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(5))


def site_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that many pages of their source repeat."""
    cleaned = site_lines.drop_site_lines(load(spark, data_dir, "documents"), count_col="dropped_lines")
    return cleaned.select("doc_id", "source", "text", "dropped_lines")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of each document."""
    return near_duplicates.near_duplicates(load(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def packed_token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of 4096 token ids."""
    return token_matrices.token_matrices(load(spark, data_dir, "documents"), capacity=4096)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return nearest_vectors.top_inner_products(load(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document in sequences of at most 4096 tokens."""
    return packing.pack_documents(load(spark, data_dir, "documents"), capacity=4096, end_id=1)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document by models of four fifths of them."""
    docs = load(spark, data_dir, "documents")
    held_out = fold() == 1
    scored = language_model.score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item that a document repeats."""
    return benchmark_leaks.benchmark_leaks(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, s): what quality is judged by, without the text itself."""
    return quality.with_statistics(docs.select("doc_id", "text"), "text").select("row.doc_id", "s")


def quality_rules(statistics: DataFrame, labels: DataFrame) -> quality.RuleEnsemble:
    """Rules learned from the labels of four fifths of the documents."""
    return quality.fit_rules(statistics.join(labels.where(fold() != 0).select("doc_id", "quality"), "doc_id"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document; those that score below GOOD count as poor."""
    statistics = stored(text_statistics(load(spark, data_dir, "documents")), "statistics")
    scored = statistics.select("doc_id", quality_rules(statistics, load(spark, data_dir, "labels")).value().alias("score"))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur again."""
    cleaned = repeated_text.drop_repeated_text(load(spark, data_dir, "documents"), length=400)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def equal_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the one that stays of all with the same text."""
    return equal_texts.equal_texts(load(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return phrases.collocations(load(spark, data_dir, "documents"), min_count=100, top=2000)
