"""The demand forecast beats plain hourly means, and never sees the days it is tested on."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ride_rows import data_dir
from tripline.operators import forecast
from tripline.plans import report_jobs, tables
from tripline.schemas import SILVER


def _events(spark, hours):
    """Made-up requests: (hours since 2026-01-05, a Monday; number of requests)."""
    start = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    rows = [(start + dt.timedelta(hours=h, seconds=s), "requested") for h, n in hours for s in range(n)]
    return spark.createDataFrame(rows, "timestamp timestamp, status string")


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_error_is_close_to_hourly_means_where_weekdays_are_alike(spark, scale):
    rows = report_jobs.demand_forecast(spark, data_dir(scale)).collect()
    assert len(rows) == len({r.hour_start for r in rows}) == 336
    past = [r for r in rows if not r.is_future]
    requests = tables.silver(spark, data_dir(scale)).where("status = 'requested'")
    test_start = min(r.hour_start for r in past)
    known = requests.where(F.col("timestamp") < F.lit(test_start))
    days = known.select(F.to_date("timestamp").alias("d")).agg(F.datediff(F.lit(test_start), F.min("d"))).first()[0]
    means = {r.h: r.n / days for r in known.groupBy(F.hour("timestamp").alias("h")).agg(F.count("*").alias("n")).collect()}
    plain = sum(abs(means.get(r.hour_start.hour, 0) - r.actual_count) for r in past)
    found = sum(abs(r.predicted_count - r.actual_count) for r in past)
    assert len(past) == 168 and found <= 1.05 * plain
    assert sum(r.actual_count for r in past) == requests.where(F.col("timestamp") >= F.lit(test_start)).count()
    assert all(r.actual_count is None and r.predicted_count >= 0 for r in rows if r.is_future)


def test_a_weekly_pattern_is_learned_and_test_days_are_unseen(spark):
    """Ten requests at 8 on workdays, none on weekends; in the last week a hundred an hour."""
    usual = [(24 * d + 8, 10) for d in range(56) if d % 7 < 5]
    last = [(24 * d + 8, 100) for d in range(56, 63)]
    with_last = {r.hour_start: r for r in forecast.demand_forecast(_events(spark, usual + last)).collect()}
    at = {h: with_last[h] for h in with_last if h.hour == 8}
    past = [at[h].predicted_count for h in sorted(at)][:7]
    assert all(8.5 < p < 11 for p in past[:5]) and all(p < 1 for p in past[5:])
    assert all(at[h].predicted_count > 11 for h in sorted(at)[7:12])
    assert all(r.predicted_count == 0 for h, r in with_last.items() if h.hour != 8)


def test_little_history(spark):
    assert forecast.demand_forecast(spark.createDataFrame([], SILVER)).collect() == []
    one_day = forecast.demand_forecast(_events(spark, [(3, 2)])).collect()
    assert len(one_day) == 336 and sum(r.predicted_count for r in one_day if not r.is_future) == 0
