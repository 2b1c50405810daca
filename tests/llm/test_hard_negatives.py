import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripline.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, block long, score string"


def brute(rows, step):
    known = {}
    for i, label, v, *_ in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            known[i] = min(known.get(i, (label, v)), (label, v))
    known = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in known.items()}
    out = []
    for a, (label, v) in known.items():
        if a % step:
            continue
        scores = {i: sum(x * y for x, y in zip(v, w)) for i, (_, w) in known.items() if i != a}
        best = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in best if known[i][0] == label][:5]:
            fits = [i for i in best if known[i][0] != label and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out += [(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fits[:3], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in clusters, with equal, short, zero and unusable ones."""
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(12)]
    rows = [(i, rng.randrange(4), [x + rng.gauss(0, 0.3) for x in rng.choice(centres)], 0, "x") for i in range(900)]
    odd = [None, [], [0.0] * 6, [0.5], [math.nan] + [0.0] * 5, [1.0, None], [math.inf], rows[3][2], rows[3][2]]
    rows += [(1000 + 10 * n, n % 2, v, 0, None) for n, v in enumerate(odd)]
    return rows + [(5000, None, rows[0][2], 0, ""), (None, 1, rows[0][2], 0, ""), rows[10], rows[20], (30, 2, rows[40][2], 0, "")]


@pytest.mark.parametrize("block_rows, held", [(8192, 1 << 20), (40, 1 << 20), (40, 60)])
def test_same_as_comparing_all(spark, rows, monkeypatch, block_rows, held):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "PAGE_ZONES", 7)
    monkeypatch.setattr(hard_negatives, "HELD_ROWS", held)
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute(rows, 10)


def test_blocks_out_of_reach_are_not_read(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    read = spark.sparkContext.accumulator(0)
    exact = hard_negatives._combined

    def counted(frames, keys, k):
        for frame in frames:
            read.add(1)
            yield from exact(iter([frame]), keys, k)

    monkeypatch.setattr(hard_negatives, "_combined", counted)
    rng = random.Random(1)
    far = [(i, i % 2, [(1.0 if i % 8 == d else 0.0) + rng.random() / 50 for d in range(8)], 0, "") for i in range(1600)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(far, SCHEMA), F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == brute(far, 10_000)
    assert 0 < read.value < 60


def test_neighbours_on_the_curve_touch():
    for axes, bits in ((2, 4), (3, 3), (5, 2), (3, 1)):
        points = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        keys = hard_negatives.hilbert_keys(points, bits)
        assert sorted(keys) == list(range(len(points)))
        assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_empty_table(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []
