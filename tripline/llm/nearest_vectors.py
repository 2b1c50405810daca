"""Exact largest inner products by an index of pivots and distances.

One more component brings all vectors to the same length, so that the
largest inner product belongs to the smallest distance.  Vectors are kept by
their nearest pivot and in order of their distance to it, in annuli of
bounded size.  A query starts from the scores in its own annulus and opens
others from the best bound on; the triangle inequality says when no further
annulus can hold a better vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.storage import stored

#: Vectors in an annulus, annuli that are searched together, and queries that are searched together.
ANNULUS_ROWS, SHELF_ANNULI, BLOCK_QUERIES = 512, 8, 512


def _matrix(parts) -> np.ndarray:
    return np.stack([np.asarray(p, np.float64) for p in parts])


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest scores, smaller ids first on ties."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))


def _annuli(frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Rows in order of pivot and distance become annuli; a query's k-th score in its own one is its first bound."""
    for frame in frames:
        rows = []
        for pivot, near in frame.groupby("pivot", sort=False):
            for at in range(0, len(near), ANNULUS_ROWS):
                part = near.iloc[at:at + ANNULUS_ROWS]
                vectors, ids, bounds = _matrix(part["v"]), part["id"].to_numpy(), []
                asked = np.flatnonzero(part["asks"].to_numpy())
                for q, scores in zip(asked, vectors[asked] @ vectors.T):
                    others = np.sort(scores[ids != ids[q]])
                    bounds.append(float(others[-k]) if len(others) >= k else -np.inf)
                rows.append((pivot, part["distance"].min(), part["distance"].max(), ids, vectors.tobytes(), ids[asked], vectors[asked].tolist(), bounds))
        yield pd.DataFrame(rows, columns=["pivot", "inner", "outer", "ids", "vectors", "asked", "queries", "bounds"])


def top_inner_products(vectors: DataFrame, asks: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                       scale: int = 256, pivots: int = 32) -> DataFrame:
    """(query_id, rank, id_col, score): for each row where `asks` holds, the k other rows with the largest scores.

    A component x counts as floor(scale * x), and the score is the inner
    product, exact up to 2**53; ties go to the smaller id.  Vectors that are
    null or hold a null or non-finite component, and rows without an id, take
    no part.  Shorter vectors are filled up with zeros.  Rows that repeat both
    id and vector count once.  A query finds all
    other ids if there are fewer than k, and rows that repeat its id are not
    among them.
    """
    known = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(asks, F.lit(False)).alias("asks"))
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = known.where(F.col("id").isNotNull() & fine).withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("double")))
    known = stored(known.groupBy("id", "v").agg(F.bool_or("asks").alias("asks")), "vectors")
    squares = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    size, longest = known.agg(F.coalesce(F.max(F.size("v")), F.lit(0)), F.coalesce(F.max(squares), F.lit(0.0))).first()
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()
    columns = "query_id long, rank int, id long, score long"
    if not size or not chosen:
        return vectors.sparkSession.createDataFrame([], columns.replace(" id ", f" `{id_col}` "))

    def level(matrix: np.ndarray) -> np.ndarray:
        rest = longest - (matrix * matrix).sum(1, keepdims=True)
        return np.hstack([matrix, np.sqrt(np.maximum(rest, 0))])

    def filled(parts) -> np.ndarray:
        return _matrix([np.pad(np.asarray(p, np.float64), (0, size - len(p))) for p in parts])

    centres = level(filled([r["v"] for r in chosen]))

    def distances(points: np.ndarray) -> np.ndarray:
        squared = (points * points).sum(1, keepdims=True) + longest - 2 * points @ centres.T
        return np.sqrt(np.maximum(squared, 0))

    @F.pandas_udf("pivot int, distance double, v array<double>")
    def key(parts: pd.Series) -> pd.DataFrame:
        matrix = filled(parts)
        far = distances(level(matrix))
        return pd.DataFrame({"pivot": far.argmin(1), "distance": far.min(1), "v": list(matrix)})

    keyed = known.select("id", "asks", key("v").alias("k")).select("id", "asks", "k.*")
    ordered = keyed.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id")
    fields = "pivot int, inner double, outer double, ids array<long>, vectors binary, asked array<long>, queries array<array<double>>, bounds array<double>"
    place = F.monotonically_increasing_id()  # counts the annuli of a task in order, from a multiple of 2**33
    annuli = stored(ordered.mapInPandas(lambda frames: _annuli(frames, k), fields).withColumn("shelf", F.floor(place / SHELF_ANNULI)), "annuli")

    shelves = annuli.select("shelf", F.struct("pivot", "inner", "outer", "ids", "vectors").alias("annulus")).groupBy("shelf").agg(
        F.collect_list("annulus").alias("annuli"))
    queries = annuli.select(F.explode(F.arrays_zip("asked", "queries", "bounds")).alias("q"))
    blocks = F.pmod(F.xxhash64("q.asked"), F.lit(1 + queries.count() // BLOCK_QUERIES))
    queries = queries.groupBy(blocks.alias("block")).agg(F.collect_list("q").alias("asked")).select("asked")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for asked, shelf in zip(frame["asked"], frame["annuli"]):
                yield _searched(asked, shelf)

    def _searched(asked, shelf) -> pd.DataFrame:
        ids, points = np.array([q["asked"] for q in asked]), _matrix([q["queries"] for q in asked])
        bounds = np.array([q["bounds"] for q in asked])
        lengths = (points * points).sum(1)
        far = distances(np.hstack([points, np.zeros((len(points), 1))]))
        gaps = np.stack([np.maximum(0, np.maximum(far[:, a["pivot"]] - a["outer"], a["inner"] - far[:, a["pivot"]])) for a in shelf])
        limits = (lengths + longest - gaps**2) / 2 + 1e-6 * (1 + longest)  # no vector of the annulus scores more
        found = [(np.zeros(0), np.zeros(0, np.int64))] * len(ids)
        for at in np.argsort(-limits.max(1)):
            open_ = np.flatnonzero(limits[at] >= bounds)
            if not len(open_):
                continue
            others = np.asarray(shelf[at]["ids"], np.int64)
            matrix = np.frombuffer(shelf[at]["vectors"], np.float64).reshape(len(others), -1)
            for q, scores in zip(open_, points[open_] @ matrix.T):
                good = np.flatnonzero((scores >= bounds[q]) & (others != ids[q]))
                if len(good):
                    scores, names = np.append(found[q][0], scores[good]), np.append(found[q][1], others[good])
                    best = _best(scores, names, k)
                    found[q] = scores[best], names[best]
                    if len(best) == k:
                        bounds[q] = max(bounds[q], scores[best[-1]])
        return pd.DataFrame({"query_id": np.repeat(ids, [len(s) for s, _ in found]), "id": np.concatenate([n for _, n in found]),
                             "score": np.concatenate([s for s, _ in found]).astype(np.int64)})

    # the queries are a stated set, searched in blocks against every shelf
    found = queries.crossJoin(shelves.select("annuli")).mapInPandas(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
