"""Each query against an independent DuckDB statement of its result."""

import pytest

from ride_rows import data_dir, rows_of, sql_rows
from tripline.operators import audit, drift, marts, quality, reports
from tripline.plans import catalog_jobs, gold_jobs, ingest_jobs, report_jobs
from tripline.streaming import jobs as stream_jobs

CASES = [
    (gold_jobs.completed_rides, marts.COMPLETED_RIDES_SQL),
    (gold_jobs.cancelled_rides, marts.CANCELLED_RIDES_SQL),
    (gold_jobs.gold_materialize, marts.COMPLETED_RIDES_SQL),
    (gold_jobs.driver_performance, marts.DRIVER_PERFORMANCE_SQL),
    (gold_jobs.hourly_demand, marts.HOURLY_DEMAND_SQL),
    (gold_jobs.daily_cancellation_rate, marts.DAILY_CANCELLATION_RATE_SQL),
    (gold_jobs.driver_ratings, marts.DRIVER_RATINGS_SQL),
    (gold_jobs.completed_ride_repeats, marts.COMPLETED_RIDE_REPEATS_SQL),
    (gold_jobs.driver_daily_activity, marts.DRIVER_DAILY_ACTIVITY_SQL),
    (gold_jobs.status_hygiene, marts.STATUS_HYGIENE_SQL),
    (gold_jobs.ride_lifecycle_durations, marts.RIDE_LIFECYCLE_DURATIONS_SQL),
    (gold_jobs.cancellation_stages, marts.CANCELLATION_STAGES_SQL),
    (gold_jobs.silver_driver_null_violations, quality.SILVER_DRIVER_NULL_VIOLATIONS_SQL),
    (gold_jobs.cancelled_ride_unique_violations, quality.CANCELLED_RIDE_UNIQUE_VIOLATIONS_SQL),
    (gold_jobs.gold_tests, quality.GOLD_TESTS_SQL),
    (gold_jobs.partitioned_scan, gold_jobs.PARTITIONED_SCAN_SQL),
    (ingest_jobs.offset_gaps, audit.OFFSET_GAPS_SQL),
    (ingest_jobs.event_date_parts, ingest_jobs.EVENT_DATE_PARTS_SQL),
    (catalog_jobs.silver_null_profile, catalog_jobs.SILVER_NULL_PROFILE_SQL),
    (catalog_jobs.silver_numeric_profile, catalog_jobs.SILVER_NUMERIC_PROFILE_SQL),
    (catalog_jobs.describe_silver, catalog_jobs.DESCRIBE_SILVER_SQL),
    (catalog_jobs.silver_profile, catalog_jobs.SILVER_PROFILE_SQL),
    (catalog_jobs.data_dictionary, catalog_jobs.DATA_DICTIONARY_SQL),
    (catalog_jobs.high_null_columns, catalog_jobs.HIGH_NULL_COLUMNS_SQL),
    (catalog_jobs.gold_profile, catalog_jobs.GOLD_PROFILE_SQL),
    (catalog_jobs.gold_inventory, catalog_jobs.GOLD_INVENTORY_SQL),
    (stream_jobs.topic_read, stream_jobs.TOPIC_READ_SQL),
    (ingest_jobs.parsed_payloads, ingest_jobs.PARSED_PAYLOADS_SQL),
    (ingest_jobs.flat_events, ingest_jobs.FLAT_EVENTS_SQL),
    (ingest_jobs.valid_events, ingest_jobs.VALID_EVENTS_SQL),
    (ingest_jobs.quarantine, ingest_jobs.REJECTED_MESSAGES_SQL),
    (ingest_jobs.rejection_summary, ingest_jobs.REJECTION_SUMMARY_SQL),
    (ingest_jobs.clean_bronze, ingest_jobs.CLEAN_EVENTS_SQL),
    (ingest_jobs.dedup_topic_events, ingest_jobs.DEDUP_TOPIC_EVENTS_SQL),
    (ingest_jobs.topic_cancellation_rate, ingest_jobs.TOPIC_CANCELLATION_RATE_SQL),
    (ingest_jobs.ingest_reconciliation, ingest_jobs.INGEST_RECONCILIATION_SQL),
    (ingest_jobs.duplicate_report, ingest_jobs.DUPLICATE_REPORT_SQL),
    (ingest_jobs.late_arrival_matrix, ingest_jobs.LATE_ARRIVAL_MATRIX_SQL),
    (ingest_jobs.silver_partition_counts, ingest_jobs.SILVER_PARTITION_COUNTS_SQL),
    (ingest_jobs.bronze_partition_counts, ingest_jobs.BRONZE_PARTITION_COUNTS_SQL),
    (ingest_jobs.backfill_replay, ingest_jobs.BACKFILL_REPLAY_SQL),
    (stream_jobs.topic_to_silver, ingest_jobs.TOPIC_SILVER_SQL),
    (stream_jobs.silver_clean, ingest_jobs.CLEAN_EVENTS_SQL),
    (gold_jobs.gold_refresh, gold_jobs.GOLD_REFRESH_SQL),
    (catalog_jobs.bronze_profile, catalog_jobs.BRONZE_PROFILE_SQL),
    (gold_jobs.quality_report, gold_jobs.QUALITY_REPORT_SQL),
    (ingest_jobs.end_to_end_refresh, ingest_jobs.END_TO_END_REFRESH_SQL),
    (stream_jobs.bronze_follow, stream_jobs.BRONZE_FOLLOW_SQL),
    (report_jobs.driver_shifts, reports.DRIVER_SHIFTS_SQL),
    (report_jobs.rebookings, reports.REBOOKINGS_SQL),
    (report_jobs.null_drift, drift.NULL_DRIFT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, duck, scale, job, sql):
    got = rows_of(job(spark, data_dir(scale)))
    want = sql_rows(duck(scale), sql)
    assert len(got) == len(want)
    assert got == want


def test_sorted_outputs_keep_their_order(spark, sf001):
    rates = [(r.year, r.month, r.day) for r in gold_jobs.daily_cancellation_rate(spark, sf001).collect()]
    assert rates == sorted(rates)
    hours = [r.hour_of_day for r in gold_jobs.hourly_demand(spark, sf001).collect()]
    assert hours == sorted(hours)
    ranked = [(-r.avg_rating, r.driver_id) for r in gold_jobs.driver_ratings(spark, sf001).collect()]
    assert ranked == sorted(ranked)
