"""Phrases whose words occur together more often than alone, by stripes of next words.

A stripe belongs to a prefix of words and counts what comes next: each
frequent next word, and everything else (rare words, ends of pieces) under
the empty word.  Tasks count stripes of their own texts, which are then
merged element by element.  A merged stripe holds the counts of all phrases
that extend its prefix by a word, the count of the prefix itself as its
total, and the largest extension, which may make the prefix redundant.

No phrase is more frequent than its parts.  So longer prefixes are only
counted where their words, then their word pairs, then runs of three are
frequent.  A bitmap of fixed size tells that; a wrong "yes" costs time and
changes no count.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.storage import stored
from tripline.llm.text import hashes

#: Bits of the bitmaps that tell frequent phrases, and the bits in one of their parts.
FILTER_BITS, PART_BITS = 1 << 26, 1 << 15

#: A phrase with more than one in this many of all words is hot and its stripe is split; no more phrases of a length than this can be hot.
HOT_PHRASES = 1000

#: Bytes of text that a task counts at once, and bytes of stripes that it adds up at once.
SLICE, MERGED_BYTES = 1 << 22, 1 << 24

MARKS = b".,;:!?\n\x0b\x0c\r"
KEY = ["lang", "part", "prefix"]

#: Stripes travel as text, all of a part in one row: a line for each prefix, and for its next words and their counts.
COUNTED = "lang string, part int, prefix string, next string, n string"
MERGED = "lang string, prefix string, total long, best long, next array<string>, n array<long>"


class Frequent:
    """A set of 64-bit hashes (the column h of a table) as a bitmap, which also holds others that share a bit."""

    def __init__(self, hashed: DataFrame):
        bit = F.pmod("h", F.lit(FILTER_BITS)) + 1  # bitmap parts begin at bit 1
        parts = hashed.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        self.bits = np.zeros((FILTER_BITS // PART_BITS, PART_BITS // 8), np.uint8)
        for row in parts.toLocalIterator():
            self.bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)

    def holds(self, values: np.ndarray) -> np.ndarray:
        bit = values % FILTER_BITS
        return (self.bits.ravel()[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def phrase_hash(words: Column) -> Column:
    """The hash of an array of words in the language of its row, as tasks compute it too."""
    return F.aggregate(words, F.lit(0).cast("long"), lambda h, w: F.shiftleft(h, 1).bitwiseXOR(F.xxhash64(F.concat_ws(" ", "lang", w))))


def _slices(texts: pd.Series) -> Iterator[bytes]:
    """The texts with every mark as a full stop, cut at marks into parts of bounded size."""
    held, size = [], 0
    for k, text in enumerate(texts, 1):
        held.append(text.encode("utf-8", "replace"))
        size += len(held[-1])
        if size < SLICE and k < len(texts):
            continue
        whole = b".".join([*held, b""] if k < len(texts) else held).lower().translate(bytes.maketrans(MARKS, b"." * len(MARKS)))
        held, size, start = [], 0, 0
        while start < len(whole):
            end = len(whole) if len(whole) - start <= SLICE * 5 // 4 else whole.rfind(b".", start, start + SLICE) + 1 or whole.find(b".", start) + 1 or len(whole)
            yield whole[start:end]
            start = end


def _joined(texts: pa.Array, ends: np.ndarray, mark: str) -> pa.Array:
    """One text for each run of texts between two ends."""
    return pa.compute.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), texts), mark)


def _count(lang: str, text: bytes, frequent: list[Frequent], longest: int, hot: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Stripes of one slice of text, of all prefixes with as many words as there are bitmaps, up to `longest`."""
    codes, known = pd.factorize(np.array([b".", *text.replace(b".", b" . ").split(), *[b"."] * (longest + 1)], object))
    codes, known, size = codes - 1, known[1:], len(known)  # -1 stands between pieces
    if not len(known):
        return
    names = pa.array([b"", *known], pa.binary()).cast(pa.string())
    hashed = hashes([f"{lang} ".encode() + w for w in known]).view(np.int64)

    least = len(frequent)
    good, phrase = codes >= 0, np.zeros(len(codes), np.int64)
    for length, known_phrases in enumerate(frequent):  # good: a frequent phrase of so many words starts here
        good = good[:-1] & good[1:] if length else good
        phrase = (phrase[:len(good)] << 1) ^ hashed[codes[length:]]
        good[good] = known_phrases.holds(phrase[good])

    at = np.flatnonzero(good)
    prefix = np.zeros(len(at), np.int64)
    for order in range(longest + 1):
        if order >= least and len(at):
            follows = good[at + order - least + 1] if least else good[at]
            pair, first, n = np.unique(prefix * size + np.where(follows, codes[at + order] + 1, 0), return_index=True, return_counts=True)
            owner, following, start = pair // size, pair % size, at[first]
            spread = (np.isin(phrase[start], hot) if order else True) & (following > 0)
            part = (phrase[start] ^ np.where(spread, hashed[following - 1], 0)) % parts
            by = np.lexsort((owner, part))
            owner, part, following, start, n = owner[by], part[by], following[by], start[by], n[by]
            stripe = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(part) != 0)))
            row = np.flatnonzero(np.append(True, np.diff(part[stripe]) != 0))
            prefixes = pa.array([b" ".join(known[codes[s:s + order]]).decode() for s in start[stripe]], pa.string())
            lists = [_joined(v, np.append(stripe, len(n)), " ") for v in (names.take(pa.array(following)), pa.array(n).cast(pa.string()))]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(row)), pa.array(part[stripe][row], pa.int32()),
                                              *[_joined(v, np.append(row, len(stripe)), "\n") for v in (prefixes, *lists)]], [*KEY, "next", "n"])
            at, prefix = at[follows], prefix[follows]
        prefix = np.unique(prefix * size + codes[at + order], return_inverse=True)[1]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded size, though never less than a row."""
    for batch in batches:
        rows = max(1, len(batch) * MERGED_BYTES // max(1, batch.nbytes))
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def _merge(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Add up the stripes of each part, whose rows follow each other; words below `least` join the rest under the empty word."""
    held = None
    for batch in itertools.chain(_pieces(batches), [None]):
        rows = held
        if batch is not None and len(batch):
            lines = [pa.compute.split_pattern(batch[c], "\n") for c in ("prefix", "next", "n")]
            row, (prefix, words, n) = pa.compute.list_parent_indices(lines[0]), [v.flatten() for v in lines]
            words, n = (pa.compute.split_pattern(v, " ") for v in (words, n))
            stripe = pa.compute.list_parent_indices(n)
            flat = pa.table([*[batch[k].take(row).take(stripe) for k in ("lang", "part")], prefix.take(stripe), words.flatten(), n.flatten().cast(pa.int64())],
                            [*KEY, "next", "n"])
            rows = pa.concat_tables([held, flat]) if held else flat
        if rows is None:
            continue
        rows = rows.group_by([*KEY, "next"]).aggregate([("n", "sum")]).rename_columns([*KEY, "next", "n"])
        held = None
        if batch is not None and len(batch):
            last = pa.compute.and_(*[pa.compute.equal(rows[k], batch[k][-1]) for k in ("lang", "part")])
            held, rows = rows.filter(last), rows.filter(pa.compute.invert(last))
        elif batch is not None:
            held, rows = rows, rows[:0]
        rare = pa.compute.less(rows["n"], least)
        rows = rows.set_column(rows.column_names.index("next"), "next", pa.compute.if_else(rare, "", rows["next"]))
        rows = rows.group_by([*KEY, "next"]).aggregate([("n", "sum")]).rename_columns([*KEY, "next", "n"])
        rows = rows.append_column("word", pa.compute.if_else(pa.compute.equal(rows["next"], ""), 0, rows["n"]))
        merged = rows.group_by(KEY).aggregate([("n", "sum"), ("word", "max"), ("next", "list"), ("n", "list")])
        merged = merged.select(["lang", "prefix", "n_sum", "word_max", "next_list", "n_list"])
        yield from merged.rename_columns(["lang", "prefix", "total", "best", "next", "n"]).combine_chunks().to_batches()


def stripes(texts: DataFrame, min_count: int, frequent: list[Frequent], longest: int, hot: np.ndarray) -> DataFrame:
    """(lang, prefix, total, best, next, n): merged stripes of all prefixes with as many words as there are bitmaps, up to `longest`.

    texts: columns lang and text, without nulls.  Stripes of hot phrases (by hash) come in several rows.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, of_lang in batch.to_pandas().groupby("lang")["text"]:
                for text in _slices(of_lang):
                    yield from _count(lang, text, frequent, longest, hot, parts)

    counted = texts.select("lang", "text").mapInArrow(count, COUNTED).repartition("lang", "part").sortWithinPartitions("lang", "part")
    return stored(counted.mapInArrow(lambda batches: _merge(batches, min_count), MERGED), "stripes")


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000, subsumed_pct: int = 100,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `top` phrases of 2 to 5 words of each language.

    Texts are lower-cased (A-Z) and split at .,;:!? and line ends into
    pieces, and those at blanks and tabs into words.  a is the count of the
    phrase within pieces, n that of all words.  Cut in two, a phrase scores
    floor(1000 a n / (l r)), with the counts l and r of both parts; the cut
    that scores lowest counts, the earliest on ties.  Phrases below min_count
    are no candidates.  One that lies in a longer candidate with at least
    subsumed_pct percent of its count is left out.  Ranks go by score, then
    a, then the phrase in byte order.

    A missing language is `und`; missing and empty texts have no words, and
    repeated rows count each time.  An empty table gives no rows.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    entry = F.explode(F.filter(F.arrays_zip("next", "n"), lambda e: e["next"] != "")).alias("e")

    frequent, hot, merged = [], np.zeros(0, np.int64), []
    for longest in (0, 1, 2, 4):  # few phrases of three frequent words are left to count, so longer ones need no bitmap of their own
        merged.append(stripes(texts, min_count, frequent, longest, hot))
        if longest == 0:
            sizes = merged[0].groupBy("lang").agg(F.sum("total").alias("size"))
            limit = (merged[0].agg(F.sum("total")).first()[0] or 0) / HOT_PHRASES
        if longest < 4:
            words = F.array_remove(F.concat(F.split("prefix", " "), F.array("e.next")), "")
            found = merged[-1].select("lang", "prefix", entry).select("e.n", phrase_hash(words).alias("h"))
            hot = np.array([r.h for r in found.where(F.col("n") > limit).select("h").collect()], np.int64)
            frequent = [*frequent, Frequent(found)]
    merged = merged[1].union(merged[2]).union(merged[3])

    totals = stored(merged.groupBy("lang", "prefix").agg(F.sum("total").alias("f"), F.max("best").alias("best")).where(F.col("f") >= min_count), "totals")
    phrases = stored(merged.select("lang", "prefix", entry).select("lang", F.concat_ws(" ", "prefix", "e.next").alias("phrase"), F.col("e.n").alias("a")), "phrases")

    parts = F.split("phrase", " ")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size(parts) - 1)).alias("k")).select(
        "*", F.array_join(F.slice(parts, F.lit(1), F.col("k")), " ").alias("first"), F.array_join(F.slice(parts, F.col("k") + 1, F.size(parts)), " ").alias("rest"))
    score = F.expr("cast(a as decimal(38, 0)) * size * 1000 div (cast(l as decimal(38, 0)) * r)").alias("score")
    scored = (cuts.join(totals.select("lang", F.col("prefix").alias("first"), F.col("f").alias("l")), ["lang", "first"])
              .join(totals.select("lang", F.col("prefix").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
              .join(F.broadcast(sizes) if sizes.count() <= HOT_PHRASES else sizes, "lang")
              .groupBy("lang", "phrase", "a", "size").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut")))

    behind = phrases.where(F.size(parts) > 2).groupBy("lang", F.expr("substring(phrase, instr(phrase, ' ') + 1)").alias("phrase")).agg(F.max("a").alias("before"))
    longer = F.greatest(F.coalesce("best", F.lit(0)), F.coalesce("before", F.lit(0)))
    own = (scored.join(totals.select("lang", F.col("prefix").alias("phrase"), "best"), ["lang", "phrase"], "left").join(behind, ["lang", "phrase"], "left")
           .where((longer < min_count) | (100 * longer < subsumed_pct * F.col("a"))))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return own.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("size").alias("n"), "cut.score")
