"""Declared checks from the spec table, and profiles of empty and odd tables."""

from pyspark.sql import functions as F

from ride_rows import data_dir
from tripline.functions.numbers import exact_mean_2dp
from tripline.operators import marts, profile, quality
from tripline.plans import gold_jobs, tables


def test_quality_report_one_row_per_distinct_spec(spark):
    for scale in ("sf0.01", "odd"):
        specs = tables.check_specs(spark, data_dir(scale))
        report = gold_jobs.quality_report(spark, data_dir(scale))
        assert report.count() == specs.distinct().count()


def test_unknown_specs_fail_with_null_failures(spark, sf001):
    silver = tables.silver(spark, sf001)
    named = {"silver": silver, **marts.build_gold(silver)}
    specs = [("silver", "driver_id", "not_null"), ("silver", "no_such_column", "not_null"),
             ("nowhere", "x", "unique"), ("silver", "ride_id", "positive")]
    rows = {(r.table_name, r.column_name, r.check_name): (r.failures, r.passed)
            for r in quality.run_checks(spark, named, specs).collect()}
    assert rows[("silver", "driver_id", "not_null")][0] == silver.where(F.col("driver_id").isNull()).count()
    for key in specs[1:]:
        assert rows[key] == (None, False)


def test_profile_of_empty_table(spark, sf001):
    empty = tables.silver(spark, sf001).where(F.lit(False))
    rows = profile.column_profile(empty).collect()
    assert len(rows) == 14
    assert all(r.row_count == 0 and r.null_pct == 0.0 for r in rows)
    assert all(r.min_value is None and r.mean_value is None for r in rows)


def test_nan_is_the_maximum_and_poisons_the_mean(spark):
    # Values made up for the test.
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (2.5,)], "x double")
    r = profile.column_profile(df).collect()[0]
    assert r.null_pct == 25.0 and r.min_value == 1.0
    assert r.max_value != r.max_value and r.mean_value != r.mean_value


def test_means_round_half_away_from_zero(spark):
    # Values made up for the test: exact means 1.005, -1.005 and 4.015.
    df = spark.createDataFrame([(1.0, -1.0, 4.0), (1.01, -1.01, 4.03)], "a double, b double, c double")
    r = {x.column_name: x.mean_value for x in profile.column_profile(df).collect()}
    assert r == {"a": 1.01, "b": -1.01, "c": 4.02}


def test_mean_of_decimals_keeps_their_places(spark):
    df = spark.sql("SELECT CAST(x AS DECIMAL(10,2)) AS amount FROM VALUES (1.25), (1.40), (NULL) AS t(x)")
    assert df.agg(exact_mean_2dp("amount", floating=False, places=2)).first()[0] == 1.33
