import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tripline.llm import equal_texts


def brute(rows):
    groups = {}
    for n, (doc_id, text) in enumerate(rows):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id, n))
    out = []
    for bare, members in groups.items():
        first = min(members, key=lambda m: (m[0], m[1], m[2] or 0))
        digest = hashlib.sha256(bare.encode()).hexdigest()
        out += [(m[2], first[2], len(members), digest) for m in members]
    return sorted(out, key=str)


def result(df):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies with other spacing, near copies, long and odd ones."""
    rng = random.Random(3)
    long = "".join(rng.choice("abc. é😀\n") for _ in range(60_000))
    texts = [None, "", " \t\r\n", "a b", "ab", "a\x0bb ", "a b", "a b", long, long.replace("\n", "\r\n"), long[:-1] + "x", "z" * 30_000, "z" * 30_001,
             "x" * 8192, "x" * 8191 + " x"] + ["hot text"] * 40
    return list(enumerate(texts)) + [(None, "ab"), (None, "only here"), (3, "a b"), (7, "another text of the same id")]


def test_groups_match_plain_comparison(spark, rows):
    docs = spark.createDataFrame([(i, t, 0, "r") for i, t in rows], "doc_id long, text string, size int, recipe string").repartition(5)
    found = equal_texts.equal_texts(docs).cache()
    assert result(found) == brute(rows)
    kept = found.where("kept").groupBy("text_sha256").count()
    assert kept.where("count <> 1").isEmpty() and kept.count() == found.select("text_sha256").distinct().count()


def test_identifiers_shared_by_two_texts_are_replaced(spark, rows, monkeypatch):
    exact = equal_texts.identifiers
    tried = []

    def weak(chunks, seed):
        tried.append(seed)
        return exact(chunks, seed) if seed else F.transform(chunks, lambda c: F.length(c).cast("long"))

    monkeypatch.setattr(equal_texts, "identifiers", weak)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(equal_texts.equal_texts(docs)) == brute(rows)
    assert tried == [0, 1, 1]


def test_chunks_hold_the_whole_text(spark, rows):
    docs = spark.createDataFrame([(t,) for _, t in rows], "text string")
    parts = F.regexp_extract_all("text", F.lit(equal_texts.CHUNKS), F.lit(0))
    assert docs.where(F.array_join(parts, "") != F.col("text")).isEmpty()


def test_empty_table(spark):
    found = equal_texts.equal_texts(spark.createDataFrame([], "doc_id long, text string"))
    assert found.collect() == [] and found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
