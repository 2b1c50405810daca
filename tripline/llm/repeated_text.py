"""Removal of long byte strings that occur more than once in a corpus.

Texts are first cut at positions chosen by content: in each run of SPREAD
positions the one with the least hash.  Equal strings are cut alike wherever
they stand, so parts whose bytes around a cut occur once are done with, and
parts that are equal throughout count as one.  The rest, where repeated
text begins or ends, is grouped by the bytes in common.  Each group gets a
suffix array by a difference cover: sampled suffixes are sorted by triples,
their names are sorted in the same way, the other suffixes are merged in, and
neighbours are compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.storage import stored

#: Positions of which one is sampled at least; well below the length of the strings.
SPREAD = 256
#: Texts with a common part that a task compares at once; larger groups are split by longer common parts.
GROUP_ROWS = 3_000
#: Texts from which on a suffix array takes no further name; small arrays stay in the processor's cache.
SORTED_ROWS = 100
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _hash(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) - (1 << 63)


def eight_bytes(data: bytes) -> np.ndarray:
    """The eight bytes from each position on as one number, with zeros after the end."""
    size = -(-len(data) // 8) * 8
    padded = data.ljust(size + 8, b"\0")
    words = np.empty(size, np.uint64)
    for k in range(8):
        words[k::8] = np.frombuffer(padded, "<u8", size // 8, k)
    return words


def next_samples(data: bytes, starts: int) -> np.ndarray:
    """For each of the first `starts` positions, the sampled position among the SPREAD positions from there on."""
    size = -(-(starts + SPREAD) // SPREAD) * SPREAD
    grams = eight_bytes(data[:size + 8].ljust(size + 8, b"\0"))[:size]
    grams *= _MIX
    grams ^= grams >> np.uint64(29)
    grams *= _MIX
    keys = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(size, dtype=np.uint64)  # the first one wins a tie
    rows = keys.reshape(-1, SPREAD)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return (np.minimum(behind[:starts], ahead[SPREAD - 1:SPREAD - 1 + starts]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def blocks(data: bytes, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(first, last, sample, name, whole) of each run of positions with the same next sample.

    name: hash of the bytes that all strings of `length` from around the
    sample have in common; whole: of all bytes in strings from this run.
    """
    starts = len(data) - length + 1
    if starts < 1:
        return
    samples = next_samples(data, starts)
    cuts = [0, *(np.flatnonzero(np.diff(samples)) + 1).tolist(), starts]
    for first, end in zip(cuts, cuts[1:]):
        at = int(samples[first])
        yield first, end - 1, at, _hash(data[at:at + length - SPREAD + 1]), _hash(data[first:end - 1 + length])


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """The place of each suffix of a sequence of numbers from 0 up among all its suffixes in order, counted from 1.

    Suffixes at two of every three positions are sorted by their first three
    symbols; where some of these are equal, the sequence of their names is
    sorted in the same way.  The others then follow from one symbol and the
    place of the suffix after it.
    """
    size = len(symbols)
    text = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(3, np.int64)])
    rest, one, two = (np.arange(k, size, 3) for k in range(3))
    sampled, width = np.concatenate([one, two]), int(text.max()) + 1
    pairs, thirds = text[sampled] * width + text[sampled + 1], text[sampled + 2]
    order = np.argsort(pairs * width + thirds) if width < 1 << 21 else np.lexsort((thirds, pairs))
    names = np.zeros(len(order), np.int64)
    names[order[1:]] = np.cumsum((np.diff(pairs[order]) != 0) | (np.diff(thirds[order]) != 0))
    if len(order) and names.max() < len(order) - 1:
        names = np.delete(suffix_ranks(np.concatenate([names[:len(one)] + 1, [0], names[len(one):] + 1])), len(one))
    places = np.zeros(size + 1, np.int64)
    places[sampled] = names + 1

    def keys(at: np.ndarray, following: np.ndarray) -> np.ndarray:
        return text[at] * (size + 3) + following[at + 1]

    both = np.concatenate([rest, one])
    merged = np.zeros(size + 1, np.int64)
    merged[both[np.argsort(keys(both, places))]] = np.arange(1, len(both) + 1)
    ranks = merged[:size].copy()
    ranks[rest] += np.searchsorted(np.sort(keys(two, merged)), keys(rest, merged))
    ranks[one] += np.searchsorted(np.sort(places[two]), places[one])
    free = np.ones(size + 1, bool)
    free[0] = free[ranks[both]] = False
    ranks[two[np.argsort(places[two])]] = np.flatnonzero(free)
    return ranks


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, whether the string of `length` bytes from each position also starts elsewhere in these texts."""
    data = b"".join(texts)
    ends = np.cumsum([len(text) for text in texts])
    starts = np.concatenate([np.arange(end - len(text), end - length + 1) for text, end in zip(texts, ends)])
    order = starts[np.argsort(suffix_ranks(np.frombuffer(data, np.uint8))[starts])]
    words = eight_bytes(data)
    left, right = order[:-1], order[1:]
    for at in (*range(0, length - 8, 8), length - 8):
        equal = words[left + at] == words[right + at]
        left, right = left[equal], right[equal]
    again = np.zeros(len(data), bool)
    again[left] = again[right] = True
    return [again[end - len(text):max(end - length + 1, end - len(text))] for text, end in zip(texts, ends)]


def _repeated(group: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs of positions in each text whose strings another text of the same name has too."""
    group, rows = group.sort_values("name"), []
    names = group["name"].to_numpy()
    for _, part in group.groupby(np.searchsorted(names, names) // SORTED_ROWS):  # whole names
        for key, first, again in zip(part["text_key"], part["first"], repeated_starts(part["data"].tolist(), length)):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], again.view(np.int8), [0]])))
            rows += [(key, first + a, first + b - 1) for a, b in edges.reshape(-1, 2).tolist()]
    return pd.DataFrame(rows, columns=["text_key", "first", "last"])


def _halves(frames: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Each text cut in two by distance to the sample, named by what strings within that distance have in common."""
    for frame in frames:
        rows = []
        for r in frame.itertuples():
            middle = (r.near + r.far) // 2
            for near, far in ((r.near, middle), (middle + 1, r.far)):
                first, last = max(r.first, r.sample - far), min(r.last, r.sample - near)
                if first <= last and near <= far:
                    data = r.data[first - r.first:last - r.first + length]
                    common = r.data[max(0, r.sample - near - r.first):r.sample - far + length - r.first]
                    rows.append((r.text_key, first, last, r.sample, _hash(b"%d %d " % (near, far) + common), near, far, data))
        yield pd.DataFrame(rows, columns=["text_key", "first", "last", "sample", "name", "near", "far", "data"])


def repeated_runs(texts: DataFrame, length: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(text_key, first, last): positions at which strings of `length` bytes start that also start elsewhere.

    texts: columns text_key and data (binary).  Runs may touch, overlap or repeat.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(key, *block) for key, data in zip(frame["text_key"], frame["data"]) for block in blocks(data, length)]
            yield pd.DataFrame(rows, columns=["text_key", "first", "last", "sample", "name", "whole"])

    position = "text_key long, first int, last int, sample int, name long"
    found = stored(texts.mapInPandas(cut, position + ", whole long"), "blocks")
    shared = found.groupBy("name").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("mixed")).where("n > 1").drop("n")
    found = stored(found.join(shared, "name"), "blocks")
    runs = [found.where("not mixed").select("text_key", "first", "last")]

    # where only some of the bytes around a sample are equal: one text for each different surrounding
    mixed = found.where("mixed")
    kinds = mixed.groupBy("name", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("text_key", "first", "last", "sample")).alias("one"))
    kinds = stored(kinds, "kinds")
    runs.append(mixed.join(kinds.where("copies > 1").select("name", "whole"), ["name", "whole"]).select("text_key", "first", "last"))
    wanted = kinds.select("one.text_key", F.struct("one.first", "one.last", "one.sample", "name").alias("w")).groupBy("text_key").agg(F.collect_list("w").alias("w"))
    slices = texts.join(wanted, "text_key").select("text_key", "data", F.explode("w").alias("w")).select(
        "text_key", "w.*", F.lit(0).alias("near"), F.lit(SPREAD - 1).alias("far"),
        F.expr(f"substring(data, w.first + 1, w.last - w.first + {length})").alias("data"))
    fields = position + ", near int, far int, data binary"
    while True:
        slices = stored(slices, "slices")
        sizes = slices.groupBy("name").agg(F.count("*").alias("n")).where("n > 1")
        sized = stored(slices.join(sizes, "name"), "slices")
        small, large = sized.where(F.col("n") <= group_rows), sized.where(F.col("n") > group_rows)
        tasks = 1 + small.count() // group_rows
        runs.append(small.groupBy(F.pmod("name", F.lit(tasks))).applyInPandas(lambda g: _repeated(g, length), "text_key long, first int, last int"))
        runs.append(large.where("near = far").select("text_key", "first", "last"))
        large = large.where("near < far")
        if large.isEmpty():
            return reduce(DataFrame.union, runs)
        slices = large.select(slices.columns).mapInPandas(lambda frames: _halves(frames, length), fields)


def drop_repeated_text(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text", group_rows: int = GROUP_ROWS) -> DataFrame:
    """Every text without the bytes of strings of `length` bytes that also start anywhere else in the table.

    Texts are taken as UTF-8, null as empty; strings don't cross from one
    text to the next, may overlap, and are judged on the texts as given, so
    no copy is spared.  Returns for each row (id_col, n_bytes, n_removed,
    n_spans, kept): the number of maximal runs of removed bytes, and the
    other bytes joined.  Repeated and null ids are kept, and repeated rows
    are copies of each other.
    """
    if length <= SPREAD:
        raise ValueError(f"length must be over {SPREAD}")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("text_key"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    runs = repeated_runs(texts.select("text_key", "data"), length, group_rows)
    runs = runs.groupBy("text_key").agg(F.collect_set(F.struct("first", "last")).alias("runs"))

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = []
        for data, first, last in zip(texts, firsts, lasts):
            spans: list[list[int]] = []
            for start, end in sorted(zip(first, last)) if first is not None else []:
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], end + length)
                else:
                    spans.append([start, end + length])
            bounds = [0, *(at for span in spans for at in span), len(data)]
            rows.append((b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])), sum(b - a for a, b in spans), len(spans)))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    joined = texts.join(stored(runs, "runs"), "text_key", "left")
    return joined.select("id", F.length("data").cast("long").alias("n_bytes"), cut("data", "runs.first", "runs.last").alias("c")).select(
        F.col("id").alias(id_col), "n_bytes", "c.n_removed", "c.n_spans", "c.kept")
