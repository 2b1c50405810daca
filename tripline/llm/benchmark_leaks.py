"""Benchmark items that documents repeat, found by the word shingles they have in common.

Each shingle of the benchmark leads to the items that have it.  In a
document, only windows around such shingles can be like an item, so a window
with as many shingles as the item has moves along them.  The similarity of
the word shingles, with repeats weighted, decides.  It is exact: no window is
left out by an estimate.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.text import shingles, words

#: Benchmark items that a task holds at once; more items take further passes over the documents.
ITEMS_PER_PASS = 20_000
#: Gives (item, similarity, first word) for each item that these words repeat.
Finder = Callable[[list[bytes]], Iterator[tuple[int, float, int]]]


def best_window(item: Counter, found: list[tuple[int, bytes]], width: int) -> tuple[int, int]:
    """(common, first): the most shingles that a window of `width` has in common with the item, and the first such window.

    found: place and text of each shingle of the document that the item has
    too, in order.  The common count grows only where one of them enters.
    """
    inside: Counter = Counter()
    common, left, best = 0, 0, (0, 0)
    for place, part in found:
        first = max(0, place - width + 1)
        while found[left][0] < first:
            gone = found[left][1]
            common -= inside[gone] <= item[gone]
            inside[gone] -= 1
            left += 1
        inside[part] += 1
        common += inside[part] <= item[part]
        if common > best[0]:
            best = common, first
    return best


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id_col, item_col, similarity, first_word) for each document and each benchmark item it repeats.

    The best window counts, the first one on ties.  A document with fewer
    shingles than the item is one window.  Items shorter than a shingle are
    one shingle of their own length.  Null and empty texts match nothing;
    repeated rows are compared each.  The benchmark goes to the tasks in
    blocks of ITEMS_PER_PASS items, each with its own pass over the documents.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def compared(leaks: Finder) -> DataFrame:
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                rows = [(key, *leak) for key, text in zip(frame["id"].astype("Int64"), frame["text"]) for leak in leaks(words(text))]
                yield pd.DataFrame(rows, columns=["id", "item", "similarity", "first_word"]).astype({"id": "Int64", "item": "Int64"})

        return texts.mapInPandas(run, "id long, item long, similarity double, first_word long")

    found = [compared(leaks) for leaks in _finders(benchmark, shingle_words, min_similarity, item_col, item_text_col)]
    return reduce(DataFrame.union, found).toDF(id_col, item_col, "similarity", "first_word")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8,
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows whose text repeats no benchmark item, as `benchmark_leaks` tells, in all columns.

    Each row is judged where it stands, by its text alone, so repeated and
    null ids don't matter.
    """
    for leaks in _finders(benchmark, shingle_words, min_similarity, item_col, item_text_col):
        docs = docs.where(~_leaking(leaks)(F.col(text_col)))
    return docs


def _leaking(leaks: Finder):
    @F.pandas_udf("boolean")
    def leaking(texts: pd.Series) -> pd.Series:
        return pd.Series([any(True for _ in leaks(words(text))) for text in texts], dtype=bool)

    return leaking


def _finders(benchmark: DataFrame, length: int, least: float, item_col: str, text_col: str) -> Iterator[Finder]:
    """One finder for each block of benchmark items."""
    texts = benchmark.where(F.col(text_col).isNotNull()).select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text"))
    passes = max(1, -(-texts.count() // ITEMS_PER_PASS))
    if passes > 1:
        passes = 2 * passes  # hashing deals items out evenly enough for blocks of half the size
    for k in range(passes):
        part = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k)
        yield _finder([(r["item"], words(r["text"])) for r in part.collect()], length, least)


def _finder(items: list[tuple[int, list[bytes]]], length: int, least: float) -> Finder:
    """The function that finds these items in the words of a document."""
    ids, counts, sizes = [], [], []
    having: dict[int, dict[bytes, list[int]]] = {}  # by words in a shingle: the items that have each one
    for key, tokens in items:
        if tokens:
            parts = Counter(shingles(tokens, length))
            for part in parts:
                having.setdefault(min(len(tokens), length), {}).setdefault(part, []).append(len(ids))
            ids.append(key)
            counts.append(parts)
            sizes.append(parts.total())
    vocabulary = {w for wanted in having.values() for p in wanted for w in p.split(b" ")}

    def hits(tokens: list[bytes], n: int) -> Iterator[tuple[int, bytes]]:
        """First word and text of the shingles that the benchmark has too."""
        known = np.fromiter(map(vocabulary.__contains__, tokens), np.int8, len(tokens))
        runs = np.convolve(known, np.ones(n, np.int8), "valid") if len(known) >= n else known[:0]
        for at in np.flatnonzero(runs == n).tolist():
            if (part := b" ".join(tokens[at:at + n])) in having[n]:
                yield at, part

    def leaks(tokens: list[bytes]) -> Iterator[tuple[int, float, int]]:
        best: dict[int, tuple[float, int]] = {}
        for n, wanted in having.items():
            found: dict[int, list[tuple[int, bytes]]] = {}
            for hit in hits(tokens, n):
                for k in wanted[hit[1]]:
                    found.setdefault(k, []).append(hit)
            for k, places in found.items():
                width = min(sizes[k], len(tokens) - n + 1)
                both = sizes[k] + width
                most = min(len(places), width)
                if most / (both - most) < least:
                    continue
                common, first = best_window(counts[k], places, width)
                alike = common / (both - common)
                if alike >= least and alike > best.get(ids[k], (0,))[0]:
                    best[ids[k]] = alike, first
        for key, (alike, first) in best.items():
            yield key, alike, first

    return leaks
