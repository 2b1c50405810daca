"""Physical plans: filters and columns reach the scan, no Python evaluation, one scan per profile."""

from tripline.plans import catalog_jobs, gold_jobs, ingest_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(gold_jobs.cancelled_rides(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,cancelled), IsNotNull(ride_id)]" in plan
    assert "fare" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_no_python_evaluation_anywhere(spark, sf001):
    for job in (ingest_jobs.topic_cancellation_rate, ingest_jobs.clean_bronze, gold_jobs.driver_performance,
                catalog_jobs.silver_profile, ingest_jobs.duplicate_report, ingest_jobs.offset_gaps):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_profile_scans_its_table_once(spark, sf001):
    assert _plan(catalog_jobs.silver_profile(spark, sf001)).count("FileScan parquet") == 1


def test_payload_is_parsed_once_per_row(spark, sf001):
    plan = _plan(ingest_jobs.clean_bronze(spark, sf001))
    assert plan.count("from_json") == 1


def _below_first_exchange(plan: str) -> str:
    return plan[plan.index("Exchange hashpartitioning"):]


def test_dedup_combines_copies_before_the_shuffle(spark, sf001):
    plan = _plan(ingest_jobs.clean_bronze(spark, sf001))
    assert "partial_first" in _below_first_exchange(plan)


def test_driver_aggregates_combine_before_the_shuffle(spark, sf001):
    plan = _plan(gold_jobs.driver_performance(spark, sf001))
    below = _below_first_exchange(plan)
    assert "partial_count" in below and "partial_sum" in below


def test_nothing_is_broadcast(spark, sf001):
    for job in (ingest_jobs.topic_cancellation_rate, gold_jobs.quality_report, catalog_jobs.gold_profile,
                ingest_jobs.late_arrival_matrix, ingest_jobs.duplicate_report):
        assert "Broadcast" not in _plan(job(spark, sf001))
