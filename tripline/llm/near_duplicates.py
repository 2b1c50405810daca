"""Near duplicates by SimHash: fingerprints of word shingles, linked where few bits differ.

A fingerprint is cut into blocks.  Two fingerprints with at most r differing
bits agree on all but r of their blocks, so they meet under at least one
choice of the others; every such choice is a key.  Fingerprints that share a
key are compared, and each group of them gives a spanning forest of its
links, not all pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.components import components
from tripline.llm.storage import stored
from tripline.llm.text import hashes, shingles, simhash, words

#: Fingerprints of one key that a task holds at once; larger groups are split into pairs of parts.
GROUP_ROWS = 50_000


def fingerprint(text: str, shingle_words: int):
    """The column of 64-bit SimHash fingerprints (signed) of a text column; null and empty texts give zero."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        prints = [simhash(hashes(shingles(words(t), shingle_words))) for t in texts]
        return pd.Series(np.array(prints, np.uint64).view(np.int64))

    return of(F.col(text))


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """Signed bit masks of each choice of blocks - max_bits blocks out of 64 bits."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in itertools.pairwise(edges)]
    masks = [sum(chosen) for chosen in itertools.combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def forest(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (from, to) of a spanning forest of the links between fingerprints of one group."""
    left, found = np.arange(len(prints)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
            reached, left = left[near], left[~near]
            queue.extend(reached)
            found.append((np.full(len(reached), at), reached))
    return tuple(np.concatenate([f[k] for f in found] or [np.zeros(0, int)]) for k in (0, 1))


def _linked(batches: Iterator[pa.RecordBatch], max_bits: int, group_rows: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal keys.

    A run of more than group_rows rows isn't held: its rows come back as
    numbered parts, with key, fingerprint and part set instead of b.
    """

    def rows(a, b=None, key=None, prints=None, part=None):
        columns = [a, b, key, prints, None if part is None else np.full(len(a), part)]
        return pa.RecordBatch.from_arrays([pa.nulls(len(a), pa.int64()) if c is None else pa.array(c, pa.int64()) for c in columns],
                                          ["a", "b", "key", "print", "part"])

    key, prints, ids = (np.zeros(0, np.int64) for _ in range(3))
    large, part = None, 0
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            key, prints, ids = (np.concatenate([old, batch.column(k).to_numpy()]) for k, old in enumerate((key, prints, ids)))
        if not len(key):
            continue
        if part and key[0] == large:
            n, part = np.searchsorted(key, large, "right"), part + 1
            yield rows(ids[:n], None, key[:n], prints[:n], part)
            key, prints, ids = key[n:], prints[n:], ids[n:]
        cuts = np.flatnonzero(np.diff(key)) + 1
        bounds = [0, *cuts, len(key)] if batch is None else [0, *cuts]
        for start, end in itertools.pairwise(bounds):
            if end - start > 1:
                a, b = forest(prints[start:end].view(np.uint64), max_bits)
                if len(a):
                    yield rows(ids[start:end][a], ids[start:end][b])
        key, prints, ids = key[bounds[-1]:], prints[bounds[-1]:], ids[bounds[-1]:]
        if len(key) > group_rows:
            large, part = key[0], 1
            yield rows(ids, None, key, prints, part)
            key, prints, ids = key[:0], prints[:0], ids[:0]


def near_links(prints: DataFrame, max_bits: int = 4, blocks: int = 7, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within max_bits of each other.

    prints: columns print (long) and id (long), one row per fingerprint.
    """
    keys = F.explode(F.array(*[F.struct(F.lit(k).alias("choice"), F.col("print").bitwiseAND(F.lit(m)).alias("bits"))
                               for k, m in enumerate(block_masks(max_bits, blocks))]))
    keyed = prints.select("print", "id", keys.alias("k")).select(F.xxhash64("k.choice", "k.bits").alias("key"), "print", "id")
    schema = "a long, b long, key long, print long, part long"

    def compared(rows: DataFrame, limit: int) -> DataFrame:
        return rows.repartition("key").sortWithinPartitions("key").mapInArrow(lambda batches: _linked(batches, max_bits, limit), schema)

    found = stored(compared(keyed, group_rows), "links")
    links, large = found.where("b is not null").select("a", "b"), found.where("part is not null")
    if large.isEmpty():
        return links
    parts = large.groupBy("key").agg(F.max("part").alias("parts"))
    other = F.explode(F.sequence(F.lit(1), "parts")).alias("other")
    paired = large.join(parts, "key").select("part", "print", F.col("a").alias("id"), "key", other).select(
        F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("key"), "print", "id")
    return links.union(compared(paired, 2**62).select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4, blocks: int = 7) -> DataFrame:
    """Fingerprint and near-duplicate class of every document.

    docs: a table with an integer id and a text; further columns are ignored.
    Returns (id_col, fingerprint, component_id) for each row: 16 hex digits,
    and the smallest id that chains of links reach, the row's own included.
    Null and empty texts have fingerprint zero and link like others.  Rows
    that repeat an id are each classed by their own text.  A null id gives a
    null class and links to nothing.
    """
    marked = stored(docs.select(F.col(id_col).cast("long").alias("id"), fingerprint(text_col, shingle_words).alias("print")), "prints")
    firsts = stored(marked.where("id is not null").groupBy("print").agg(F.min("id").alias("id")), "prints")
    classes = components(near_links(firsts, max_bits, blocks))
    classed = firsts.join(classes, firsts["id"] == classes["node"], "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return marked.join(classed, "print", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: the first one as stored.

    Each row gets a key of its own and is judged by its text alone, so
    repeated and null ids don't matter.  Null and empty texts are one group.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    classes = near_duplicates(rows.select("row", F.col(f"doc.`{text_col}`").alias("text")), "row", "text", shingle_words, max_bits)
    others = stored(classes.where("row <> component_id").select("row"), "others")
    return rows.join(others, "row", "left_anti").select("doc.*")
