"""Hard negatives for embedding training, from blocks in Hilbert order with zone maps.

Vectors are stored as Parquet blocks in the order of a Hilbert curve, so that
near vectors share a block, and each block keeps the least and greatest value
of every dimension.  Interval arithmetic on these zone maps bounds the scores
that an anchor can reach in a block.  An anchor only goes to the blocks whose
bounds meet the scores it looks for: first those of its positives, then the
windows below each positive that hard negatives must fall into.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.storage import stored

#: Vectors in a block, neighbouring blocks whose anchors travel together, and zone maps that are looked at together.
BLOCK_ROWS, NEIGHBOURS, PAGE_ZONES = 8192, 8, 256

#: The curve runs through so many axes of this many bits each, fitted on a sample of the vectors. They change the blocks, not the result.
AXES, BITS, SAMPLE = 10, 6, 1024

#: Rows that a task may hold to combine what it found in several blocks.
HELD_ROWS = 1 << 20

BLOCK = ("block long, low array<double>, high array<double>, kinds array<long>, ids array<long>, labels array<long>, vectors binary, "
         "asked array<long>, asked_labels array<long>, points array<array<double>>, bounds array<double>")


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve of each point, a row of integers below 2**bits."""
    x = points.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):  # undo the turns and mirrorings of each level, from the largest cubes on
        lower = (1 << bit) - 1
        for axis in x:
            mirrored = axis >> bit & 1 == 1
            swap = np.where(mirrored, 0, (x[0] ^ axis) & lower)
            x[0] ^= np.where(mirrored, lower, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x)
    flips = np.bitwise_xor.reduce([np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0) for bit in range(1, bits)] or [np.zeros_like(x[0])])
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x ^ flips:
            key = key << 1 | axis >> bit & 1
    return key


def _top(scores: np.ndarray, ids: np.ndarray, fits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k largest fitting scores, all of them where the last one ties."""
    at = np.flatnonzero(fits)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
    return ids[at], scores[at]


def _best(frame: pd.DataFrame, keys: list[str], k: int) -> pd.DataFrame:
    """The k rows of each key with the largest scores, smaller ids first on ties."""
    return frame.sort_values([*keys, "score", "id"], ascending=[*[True] * len(keys), False, True]).groupby(keys, sort=False).head(k)


def _combined(frames: Iterator[pd.DataFrame], keys: list[str], k: int) -> Iterator[pd.DataFrame]:
    """The best k rows of each key over all frames; some keys may come more than once when there are very many."""
    held, size = [], 0
    for frame in frames:
        held, size = [*held, frame], size + len(frame)
        if size > HELD_ROWS:
            best = _best(pd.concat(held), keys, k)
            held, size = [best], len(best)
            if 2 * size > HELD_ROWS:
                yield best
                held, size = [], 0
    if size:
        yield _best(pd.concat(held), keys, k)


def _blocks(frames: Iterator[pd.DataFrame], positives: int) -> Iterator[pd.DataFrame]:
    """Rows in curve order as blocks. An anchor's last positive within its own block is a first bound for the others."""
    number = TaskContext.get().partitionId() << 32
    for frame in frames:
        rows = []
        for at in range(0, len(frame), BLOCK_ROWS):
            part = frame.iloc[at:at + BLOCK_ROWS]
            vectors, ids, labels = np.stack(part["v"].tolist()), part["id"].to_numpy(), part["label"].to_numpy()
            asked, bounds = np.flatnonzero(part["asks"].to_numpy()), []
            for q in asked:
                scores = np.sort(vectors[(labels == labels[q]) & (ids != ids[q])] @ vectors[q])
                bounds.append(float(scores[-positives]) if len(scores) >= positives else -np.inf)
            rows.append((number, vectors.min(0), vectors.max(0), np.unique(labels), ids, labels, vectors.tobytes(),
                         ids[asked], labels[asked], vectors[asked].tolist(), bounds))
            number += 1
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in BLOCK.split(", ")])


def _searched(anchors: DataFrame, blocks: DataFrame, same_label: bool, search: Callable, keys: list[str], k: int) -> DataFrame:
    """(keys, id, score): what `search` finds for each anchor in the blocks that can hold scores between its least and most.

    anchors: block, id, label, v, least, most, positives, scores.
    """
    fields = ["id", "label", "v", "least", "most", "positives", "scores"]
    groups = anchors.groupBy(F.floor(F.col("block") / NEIGHBOURS).alias("group")).agg(F.collect_list(F.struct(*fields)).alias("a"))
    groups = groups.select(*[F.col(f"a.{f}").alias(f) for f in fields])
    pages = 1 + blocks.count() // PAGE_ZONES
    zones = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(pages)).alias("page")).agg(F.collect_list(F.struct("block", "low", "high", "kinds")).alias("z"))

    def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, row in frame.iterrows():
                points, labels = np.stack(row["v"]), np.asarray(row["label"])
                up, down, chosen = np.maximum(points, 0), np.minimum(points, 0), []
                for zone in row["z"]:
                    low, high = np.asarray(zone["low"]), np.asarray(zone["high"])
                    meets = (up @ high + down @ low >= row["least"]) & (up @ low + down @ high <= row["most"])
                    kinds = np.asarray(zone["kinds"])
                    meets &= np.isin(labels, kinds) if same_label else (len(kinds) > 1) | (labels != kinds[0])
                    if meets.any():
                        at = np.flatnonzero(meets)
                        chosen.append((zone["block"], *[[row[f][i] for i in at] for f in ("id", "label", "v", "positives", "scores")]))
                yield pd.DataFrame(chosen, columns=["block", "anchors", "anchor_labels", "points", "positives", "scores"])

    def look(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, row in frame.iterrows():
                ids, labels, points = np.asarray(row["ids"]), np.asarray(row["labels"]), np.stack(row["points"])
                found = points @ np.frombuffer(row["vectors"], np.float64).reshape(len(ids), -1).T
                hits = [hit for anchor, label, positives, known, scores in zip(row["anchors"], row["anchor_labels"], row["positives"], row["scores"], found)
                        for hit in search(anchor, positives, known, ids, scores, labels == label)]
                if hits:
                    *named, others, scores = zip(*hits)
                    yield pd.DataFrame({key: np.repeat(values, [len(o) for o in others]) for key, values in zip(keys, named)}
                                       | {"id": np.concatenate(others), "score": np.concatenate(scores).astype(np.int64)})

    needed = groups.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1)))).join(zones, "page").drop("page").mapInPandas(
        choose, "block long, anchors array<long>, anchor_labels array<long>, points array<array<double>>, positives array<array<long>>, scores array<array<long>>")
    return needed.join(blocks.select("block", "ids", "labels", "vectors"), "block").drop("block").mapInPandas(
        lambda frames: _combined(look(frames), keys, k), ", ".join(f"{c} long" for c in (*keys, "id", "score")))


def hard_negatives(vectors: DataFrame, asks: Column, positives: int = 5, negatives: int = 3, least_pct: int = 50, most_pct: int = 95,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each row where `asks` holds.

    A component x counts as floor(scale * x), and the score of two rows is
    their inner product, exact up to 2**53.  An anchor's positives are the
    other rows of its label with the largest scores.  The negatives of a
    positive are the rows of other labels with the largest scores among those
    between least_pct and most_pct percent of its score.  Ties go to smaller
    ids; where there are fewer rows, all are returned.

    Rows without an id, label or vector, or with a null or non-finite
    component, take no part.  Of rows that repeat an id, the one with the
    smallest label and vector does.  Shorter vectors are filled up with zeros.
    """
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("v"),
                           F.coalesce(asks, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & F.col("label").isNotNull() & fine)
    known = known.groupBy("id").agg(F.min(F.struct("label", "v", "asks")).alias("row")).select("id", "row.*")
    known = stored(known.withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("double"))), "vectors")
    size = known.agg(F.max(F.size("v"))).first()[0]
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not size:
        return vectors.sparkSession.createDataFrame([], columns)

    def filled(parts) -> np.ndarray:
        return np.stack([np.pad(np.asarray(p, np.float64), (0, size - len(p))) for p in parts])

    sample = filled([r["v"] for r in known.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()])
    axes = np.linalg.svd(sample - sample.mean(0), full_matrices=False)[2][:AXES].T
    start, end = (sample @ axes).min(0), (sample @ axes).max(0)

    @F.pandas_udf("key long, v array<double>")
    def placed(parts: pd.Series) -> pd.DataFrame:
        matrix = filled(parts)
        steps = (matrix @ axes - start) / np.maximum(end - start, 1e-9) * (1 << BITS)
        return pd.DataFrame({"key": hilbert_keys(np.clip(steps, 0, (1 << BITS) - 1), BITS), "v": list(matrix)})

    ordered = known.select("id", "label", "asks", placed("v").alias("p")).select("id", "label", "asks", "p.*")
    ordered = ordered.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    blocks = stored(ordered.mapInPandas(lambda frames: _blocks(frames, positives), BLOCK), "blocks")

    anchor = F.explode(F.arrays_zip("asked", "asked_labels", "points", "bounds")).alias("a")
    anchors = blocks.select("block", anchor).select(
        "block", F.col("a.asked").alias("id"), F.col("a.asked_labels").alias("label"), F.col("a.points").alias("v"), F.col("a.bounds").alias("least"))

    def nearest(anchor, _, __, ids, scores, same) -> Iterator[tuple]:
        yield anchor, *_top(scores, ids, same & (ids != anchor), positives)

    nothing = F.array().cast("array<long>")
    found = _searched(anchors.withColumns({"most": F.lit(math.inf), "positives": nothing, "scores": nothing}), blocks, True, nearest, ["anchor"], positives)
    rank = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    chosen = found.withColumn("rank", rank).where((F.col("rank") <= positives) & (F.col("score") >= 0)).groupBy("anchor").agg(  # a window below zero is empty
        F.collect_list(F.struct("id", "score")).alias("p"), (F.min("score") * least_pct / 100.0).alias("least"), (F.max("score") * most_pct / 100.0).alias("most"))
    chosen = stored(chosen.select(F.col("anchor").alias("id"), F.col("p.id").alias("positives"), F.col("p.score").alias("scores"), F.floor("least").alias("least"),
                                  F.ceil("most").alias("most")), "positives")

    def windows(anchor, known, known_scores, ids, scores, same) -> Iterator[tuple]:
        ids, scores = ids[~same], scores[~same]
        for positive, score in zip(known, known_scores):
            fits = (100 * scores >= least_pct * score) & (100 * scores <= most_pct * score)
            yield anchor, positive, score, *_top(scores, ids, fits, negatives)

    found = _searched(anchors.drop("least").join(chosen, "id"), blocks, False, windows, ["anchor", "positive", "positive_score"], negatives)
    rank = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
