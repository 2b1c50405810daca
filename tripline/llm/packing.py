"""Packing of token runs into sequences of a fixed size by minimum bin slack.

Only lengths matter for packing, and there are no more lengths than a
sequence has tokens.  So the counts of each length, taken over all rows, are
packed at once: the fullest combination of the lengths still in stock is
found by subset sums on a bit set and taken as often as the stock allows.
Rows then look up their places by their rank among the rows of their length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.storage import stored
from tripline.llm.tokens import encoder

#: Rows of one length that are ranked together.
RANKED_ROWS = 100_000


def fullest(stock: Counter, capacity: int) -> Counter:
    """The combination with the longest item in stock that leaves the least room in a bin."""
    longest = max(stock)
    sums, steps, within = 1 << longest, [], (1 << capacity + 1) - 1
    for length in sorted(stock, reverse=True):
        for _ in range(min(stock[length] - (length == longest), (capacity - longest) // length)):
            steps.append((length, sums))
            sums |= sums << length & within
            if sums == steps[-1][1]:
                steps.pop()
                break
        if sums >> capacity:
            break
    total, chosen = sums.bit_length() - 1, Counter([longest])
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += 1
            total -= length
    return chosen


def plan(counts: dict[int, int], capacity: int) -> Iterator[tuple[Counter, int]]:
    """Combinations of lengths, and how many bins are packed with each."""
    stock = Counter({length: n for length, n in counts.items() if n})
    while stock:
        chosen = fullest(stock, capacity)
        times = min(stock[length] // n for length, n in chosen.items())
        for length, n in chosen.items():
            stock[length] -= n * times
            if not stock[length]:
                del stock[length]
        yield chosen, times


def _places(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first rank, first sequence, rows of this length in a sequence, first offset), sorted."""
    used, sequence, rows = Counter(), 0, []
    for chosen, times in plan(counts, capacity):
        offset = 0
        for length, n in chosen.items():
            rows.append((length, used[length], sequence, n, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Add sequence_id and offset (both long), so that no sequence holds more than `capacity`.

    pieces: any table with an integer length and no column of the added
    names.  Offsets in a sequence run from 0 without gaps.  Rows with a
    length that is null, below 1 or over the capacity get nulls.  The plan is
    made from at most `capacity` counts.  `pieces` is read more than once and
    should be a stored table.
    """
    length = F.col(length_col).cast("long")
    fits = length.between(1, capacity)
    counts = {r["length"]: r["count"] for r in pieces.where(fits).groupBy(length.alias("length")).count().collect()}
    places = _places(counts, capacity)
    width = max(counts.values(), default=0) + 1
    firsts = places[:, 0] * width + places[:, 1]
    parts = -(-width // RANKED_ROWS)

    rows = pieces.select(F.struct("*").alias("row"), F.when(fits, length).alias("length"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    if parts > 1:
        before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        sizes = rows.groupBy("length", "part").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
        rows = rows.join(stored(sizes.where("length is not null").drop("count"), "ranks"), ["length", "part"], "left")
    else:
        rows = rows.withColumn("before", F.lit(0).cast("long"))
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy(F.xxhash64("row"))) - 1 + F.col("before")

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        known = lengths.notna().to_numpy()
        size, at = lengths[known].to_numpy(np.int64), ranks[known].to_numpy(np.int64)
        _, first, sequence, each, offset = places[np.searchsorted(firsts, size * width + at, "right") - 1].T
        found = pd.DataFrame({"sequence_id": pd.array([pd.NA] * len(known), "Int64"), "offset": pd.array([pd.NA] * len(known), "Int64")})
        found.loc[known, "sequence_id"] = sequence + (at - first) // each
        found.loc[known, "offset"] = offset + (at - first) % each * size
        return found

    return rows.withColumn("rank", rank).select("row", place("length", "rank").alias("place")).select("row.*", "place.*")


def token_pieces(docs: DataFrame, capacity: int, end_id: int = 1, vocabulary: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token counts of all documents, cut only where a document has more than `capacity` tokens.

    A document's tokens are those of its text (null: none), then end_id.
    Returns a row for each piece: (id_col, piece, start, length, ids_crc32),
    with the CRC-32 of its ids as little-endian unsigned 32-bit integers.
    Repeated and null ids are kept as they are.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(vocabulary), np.array([end_id], "<u4").tobytes()
        for frame in frames:
            rows = []
            for key, text in zip(frame["id"].astype("Int64"), frame["text"]):
                ids = encode(text) + end
                rows += [(key, k, at // 4, len(part := ids[at:at + 4 * capacity]) // 4, zlib.crc32(part))
                         for k, at in enumerate(range(0, len(ids), 4 * capacity))]
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"]).astype({"id": "Int64"})

    found = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        cut, "id long, piece int, start long, length long, ids_crc32 long")
    return found.withColumnRenamed("id", id_col)


def pack_documents(docs: DataFrame, capacity: int = 4096, end_id: int = 1, vocabulary: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all documents with their places in as few sequences as the packing finds."""
    return pack(stored(token_pieces(docs, capacity, end_id, vocabulary, id_col, text_col), "pieces"), capacity)
