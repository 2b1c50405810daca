"""From raw documents to packed training sequences, one stored table after each stage.

STAGES names the stages in order.  Each takes (spark, docs, data_dir) and
returns what it keeps with the columns of documents; the last one returns
the places of all token pieces in their sequences.  Missing texts count as
empty.  Stages judge each row by its text, so repeated and missing ids
neither save a copy nor lose a text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm import benchmark_leaks, jobs, near_duplicates, packing, site_lines
from tripline.llm.storage import stored
from tripline.sources.tables import load


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules don't reject."""
    rules = jobs.quality_rules(jobs.text_statistics(docs), load(spark, data_dir, "labels"))
    scored = rules.score(docs, score_col="quality_score")
    return scored.where(F.col("quality_score") >= jobs.GOOD).select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that many pages of their source repeat."""
    cleaned = site_lines.drop_site_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def unseen_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return benchmark_leaks.drop_leaks(docs, load(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    return packing.pack_documents(docs, capacity=4096)


STAGES = [
    ("quality", good_texts),
    ("line_dedup", own_lines),
    ("near_dedup", distinct_texts),
    ("decontamination", unseen_texts),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents table; the result of each is stored before the next one reads it."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
