"""Training sequences as binary rows of token ids, packed best fit first from the longest piece down.

Each task packs the documents of its own partition, a bounded buffer at a
time, so token ids are never shuffled.  What a buffer leaves unfilled is its
last few sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.tokens import encoder

#: Tokens that a task packs together.
BUFFER_TOKENS = 8_000_000


class Room:
    """Open bins by free space, with a segment tree to find the tightest one that still has room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, space: int, change: int) -> None:
        node = self.leaves + space
        while node:
            self.open[node] += change
            node //= 2

    def put(self, bin_number: int, space: int) -> None:
        self.bins[space].append(bin_number)
        self._count(space, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The bin with the least space of at least `length`, and that space."""
        node = self.leaves + length
        if not self.open[node]:
            while node > 1 and (node % 2 or not self.open[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.open[2 * node])
        space = node - self.leaves
        self._count(space, -1)
        return self.bins[space].pop(), space


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of positions in `lengths`; the longest comes first, each goes where the least space is left."""
    room, bins = Room(capacity), []
    for at in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        found = room.take(lengths[at])
        number, space = found or (len(bins), capacity)
        if not found:
            bins.append([])
        bins[number].append(at)
        if space > lengths[at]:
            room.put(number, space - lengths[at])
    return bins


def token_matrices(docs: DataFrame, capacity: int = 4096, end_id: int = 49407, pad_id: int = 0, vocabulary: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text", buffer_tokens: int = BUFFER_TOKENS) -> DataFrame:
    """Every token of every document in rows of exactly `capacity` ids.

    A document's tokens are those of its text (null: none), then end_id; one
    with more than `capacity` tokens is cut into pieces, and nothing is lost.
    Returns for each sequence: sequence_id; input_ids, little-endian unsigned
    16-bit ids, filled up with pad_id; position_ids alike, which start again
    from 0 with each piece and in the filling; segment_ends, the cumulative
    lengths from 0; doc_ids and doc_starts, each piece's document and first
    token in it.  Repeated and null ids are kept as they are.
    """
    if not 0 < capacity <= 65536:
        raise ValueError("capacity must be from 1 to 65536")

    def packed(pieces: list) -> pd.DataFrame:
        rows = []
        for chosen in best_fit([len(ids) for _, _, ids in pieces], capacity):
            parts = [pieces[k] for k in chosen]
            sizes = [len(ids) for _, _, ids in parts]
            fill = capacity - sum(sizes)
            rows.append((np.concatenate([*(ids for _, _, ids in parts), np.full(fill, pad_id, "<u2")]).tobytes(),
                         np.concatenate([np.arange(n, dtype="<u2") for n in [*sizes, fill]]).tobytes(),
                         np.cumsum([0, *sizes]).tolist(), [key for key, _, _ in parts], [start for _, start, _ in parts]))
        return pd.DataFrame(rows, columns=["input_ids", "position_ids", "segment_ends", "doc_ids", "doc_starts"])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, pieces, held = encoder(vocabulary), [], 0
        for frame in frames:
            for key, text in zip(frame["id"].astype("Int64"), frame["text"]):
                ids = np.append(np.frombuffer(encode(text), "<u4"), end_id)
                if ids.max() > 65535:
                    raise ValueError("a vocabulary of more than 65,536 ids doesn't fit in 16 bits")
                ids = ids.astype("<u2")
                pieces += [(None if key is pd.NA else int(key), at, ids[at:at + capacity]) for at in range(0, len(ids), capacity)]
                held += len(ids)
                if held >= buffer_tokens:
                    yield packed(pieces)
                    pieces, held = [], 0
        if pieces:
            yield packed(pieces)

    found = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        run, "input_ids binary, position_ids binary, segment_ends array<int>, doc_ids array<long>, doc_starts array<long>")
    return found.select(F.monotonically_increasing_id().alias("sequence_id"), "*")
