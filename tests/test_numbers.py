"""Exact sums, means and percentages against rational arithmetic."""

import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from tripline.functions.numbers import exact_mean_2dp, exact_sum_2dp, percent_of_rows_2dp, ratio_pct_2dp


def _half_away(q: Fraction) -> float:
    n = math.floor(abs(q) * 100 + Fraction(1, 2))
    return math.copysign(n / 100, float(q)) if n else 0.0


def test_exact_means_and_sums_match_fractions(spark):
    rng = random.Random(7)
    # Values made up for the test: groups of random money-like and coordinate-like numbers.
    rows = []
    for g in range(60):
        places = rng.choice([1, 2, 6])
        for _ in range(rng.randint(1, 40)):
            v = round(rng.uniform(-500, 500), places) if g % 3 else round(rng.uniform(0, 200), places)
            rows.append((g, v))
    rows += [(60, 1.005), (60, 1.005), (61, -2.675), (61, -2.665)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: (r.s, r.m) for r in df.groupBy("g").agg(exact_sum_2dp("x").alias("s"), exact_mean_2dp("x").alias("m")).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(Fraction(repr(v)))
    for g, vals in groups.items():
        total = sum(vals)
        assert got[g] == (_half_away(total), _half_away(total / len(vals))), g


def test_non_finite_values_follow_ieee(spark):
    # Values made up for the test.
    df = spark.createDataFrame(
        [(0, 1.0), (0, float("nan")), (1, float("inf")), (1, 2.0), (2, float("inf")), (2, float("-inf")), (3, None)],
        "g int, x double")
    got = {r.g: r.m for r in df.groupBy("g").agg(exact_mean_2dp("x").alias("m")).collect()}
    assert math.isnan(got[0]) and got[1] == math.inf and math.isnan(got[2]) and got[3] is None


def test_integer_means(spark):
    # Values made up for the test.
    df = spark.createDataFrame([(1,), (2,), (2,), (10**15,)], "x long")
    r = df.agg(exact_mean_2dp("x", floating=False).alias("m")).collect()[0]
    assert r.m == float(_half_away(Fraction(10**15 + 5, 4)))


def test_percentages_are_exact(spark):
    rng = random.Random(11)
    # Counts made up for the test, including exact ties and a zero denominator.
    pairs = [(rng.randint(0, 10**6), rng.randint(1, 10**6)) for _ in range(200)] + [(1, 8), (3, 8), (0, 0), (10**13, 3)]
    df = spark.createDataFrame(pairs, "p long, w long")
    got = df.select(ratio_pct_2dp("p", "w").alias("a"), percent_of_rows_2dp("p", "w").alias("b"),
                    ratio_pct_2dp(F.col("p"), F.col("w")).alias("c")).collect()
    for (p, w), r in zip(pairs, got):
        want = None if w == 0 else math.floor(Fraction(20000 * p + w, 2 * w)) / 100
        assert r.a == want and r.c == want
        assert r.b == (0.0 if w == 0 else want)


def test_odd_values_leave_the_rest_of_their_group_exact(spark):
    # Values made up for the test: large ones, more than six decimals, and beyond what decimals hold.
    groups = {
        0: [9.1e9, 0.01, 0.02, 0.02, 23.45], 1: [1.2345678, 1.2354322, 0.015], 2: [1e15, -1e15, 0.005, 0.005],
        3: [-9.5e12, 0.1, 0.2], 4: [-0.0000001, -0.0049999],
    }
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values] + [(5, 1e300), (5, 1.0)], "g int, x double")
    got = {r.g: (r.s, r.m) for r in df.groupBy("g").agg(exact_sum_2dp("x").alias("s"), exact_mean_2dp("x").alias("m")).collect()}
    for g, values in groups.items():
        total = sum(Fraction(repr(v)) for v in values)
        assert got[g] == (_half_away(total), _half_away(total / len(values))), g
    assert got[5] == (1e300, 5e299)
