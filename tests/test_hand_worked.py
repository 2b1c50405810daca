"""Hand-worked outcomes of twelve invented messages through every table."""

import pytest

from hand_messages import envelope
from tripline.operators import ingest, marts, profile, quality


@pytest.fixture(scope="module")
def silver(spark):
    return ingest.clean_events(ingest.land_raw(envelope(spark))).cache()


def test_bronze_and_silver_counts(spark, silver):
    assert ingest.land_raw(envelope(spark)).count() == 12
    assert silver.count() == 8
    assert sorted(r.ride_id for r in silver.collect()) == ["r1", "r1", "r2", "r3", "r4", "r5", "r6", "r6"]


def test_facts(silver):
    assert sorted(r.ride_id for r in marts.completed_rides(silver).collect()) == ["r1", "r2", "r3"]
    assert sorted(r.ride_id for r in marts.cancelled_rides(silver).collect()) == ["r4", "r6", "r6"]


def test_driver_tables(silver):
    completed = marts.completed_rides(silver)
    perf = sorted(tuple(r) for r in marts.driver_performance(completed).collect())
    assert perf == [("d1", 2, 50.5, 25.25, 4.5), ("d2", 1, 10.0, 10.0, None)]
    assert [tuple(r) for r in marts.driver_ratings(completed).collect()] == [("d1", 2, 4.5, 4.0, 5.0)]


def test_demand_and_cancellation(silver):
    assert [tuple(r) for r in marts.hourly_demand(silver).collect()] == [(8, 4, 1, 2), (9, 3, 2, 1), (23, 1, 1, 0)]
    assert [tuple(r) for r in marts.daily_cancellation_rate(silver).collect()] == [
        (2026, 3, 26, 6, 5, 1, 20.0), (2026, 3, 27, 2, 1, 2, 200.0)]


def test_checks_fail_only_on_repeated_cancellation(spark, silver):
    results = quality.run_checks(spark, marts.build_gold(silver), quality.GOLD_CHECKS).collect()
    assert len(results) == 15
    failed = [(r.table_name, r.column_name, r.check_name, r.failures) for r in results if not r.passed]
    assert failed == [("cancelled_rides", "ride_id", "unique", 1)]


def test_checks_pass_without_second_cancellation(spark):
    clean = ingest.clean_events(ingest.land_raw(envelope(spark, [i for i in range(12) if i != 8])))
    results = quality.run_checks(spark, marts.build_gold(clean), quality.GOLD_CHECKS).collect()
    assert all(r.passed for r in results)


def test_silver_profile(silver):
    prof = {r.column_name: r for r in profile.column_profile(silver).collect()}
    assert (prof["driver_id"].null_pct, prof["fare"].null_pct, prof["rating"].null_pct) == (12.5, 12.5, 62.5)
    assert (prof["fare"].min_value, prof["fare"].max_value, prof["fare"].mean_value) == (10.0, 30.5, 17.07)
    flagged = {r.column_name for r in profile.high_null_columns({"silver": silver}).collect()}
    assert flagged == {"driver_id", "fare", "rating"}


def test_rejections_have_reasons(spark):
    bronze = ingest.land_raw(envelope(spark))
    reasons = sorted(r.reason for r in ingest.rejected_messages(bronze).collect())
    assert reasons == ["missing_ride_id", "missing_status", "missing_timestamp"]


def test_added_reports(silver):
    activity = {(r.driver_id, r.day): (r.event_count, r.completed_count, r.cancelled_count, r.completed_revenue)
                for r in marts.driver_daily_activity(silver).collect()}
    assert activity[("d1", 26)] == (3, 2, 0, 50.5)
    assert activity[("d2", 26)] == (2, 2, 0, 10.0)
    assert activity[("d3", 27)] == (2, 0, 2, 0.0)
    hygiene = [(r.day, r.event_count, r.exact_count, r.variant_count, r.unknown_count)
               for r in marts.status_hygiene(silver).collect()]
    assert hygiene == [(26, 6, 6, 0, 0), (27, 2, 2, 0, 0)]
    stages = [(r.day, r.stage, r.cancelled_rides) for r in marts.cancellation_stages(silver).collect()]
    assert stages == [(26, "none", 1), (27, "none", 1)]
    life = {r.ride_id: r for r in marts.ride_lifecycle_durations(silver).collect()}
    assert set(life) == {"r1", "r2", "r3", "r5"}
    assert life["r1"].requested_at is not None and life["r1"].wait_seconds is None
