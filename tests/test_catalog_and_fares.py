"""Columns with common values against plain-Python sets, and fare predictions against the plain factor."""

import math

import pytest

from ride_rows import data_dir
from tripline.operators import overlap
from tripline.plans import report_jobs


def test_common_values(spark):
    # Values made up for the test.
    a = spark.createDataFrame([("x", 1, 0.0), ("", 2, float("nan")), ("x", 2, -0.0), (None, None, 1.5)], "s string, n int, d double")
    b = spark.createDataFrame([("X", 2, 2), ("", 1, 3), ("x ", 1, 3)], "s string, m long, k long")
    c = spark.createDataFrame([(float("nan"), "1"), (-0.0, "2"), (1.5, None)], "d double, s string")
    got = {tuple(r) for r in overlap.common_values({"b": b, "a": a.union(a), "c": c}).collect()}
    assert got == {("a", "s", "b", "s", 2, 3, 1, False), ("a", "n", "b", "m", 2, 2, 2, True), ("a", "n", "b", "k", 2, 2, 1, False),
                   ("a", "d", "c", "d", 3, 3, 3, True)}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_predicted_fares_are_close_to_the_plain_factor_or_better(spark, duck, scale):
    rows = report_jobs.upfront_fares(spark, data_dir(scale)).collect()
    factor, start, n = duck(scale).execute("""
        WITH e AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM ride_silver WHERE ride_id <> ''),
        r AS (SELECT ride_id, min(d) AS d, arg_min(struct_pack(f := fare), "timestamp").f AS quoted FROM e WHERE status = 'requested' GROUP BY 1),
        c AS (SELECT ride_id, min(d) AS done, arg_min(struct_pack(f := fare), "timestamp").f AS final FROM e WHERE status = 'completed' GROUP BY 1),
        t AS (SELECT max(d) - 6 AS first_day FROM r)
        SELECT (SELECT sum(final) / sum(quoted) FROM r JOIN c USING (ride_id), t
                WHERE d < first_day AND done < first_day AND quoted > 0 AND final > 0 AND isfinite(quoted) AND isfinite(final)),
               first_day, (SELECT count(*) FROM r, t WHERE d >= first_day) FROM t""").fetchone()
    assert len(rows) == len({r.ride_id for r in rows}) == n
    assert all(math.isfinite(r.predicted_fare) and r.predicted_fare >= 0 for r in rows) and min(r.requested_at for r in rows).date() >= start
    known = [r for r in rows if all(f is not None and 0 < f < math.inf for f in (r.quoted_fare, r.final_fare))]
    assert sum(abs(r.predicted_fare - r.final_fare) for r in known) <= 1.05 * sum(abs((factor or 1) * r.quoted_fare - r.final_fare) for r in known)
