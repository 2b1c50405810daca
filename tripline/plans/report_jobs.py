"""Report jobs over the stored tables; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.dates import utc_date
from tripline.operators import drift, fares, forecast, ingest, marts, overlap, reports
from tripline.plans import gold_jobs, tables
from tripline.schemas import GOLD_TABLES
from tripline.session import run_folder
from tripline.sources.sinks import materialize


def client_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of faulty messages per client version and device, to find faulty releases."""
    return reports.client_faults(tables.bronze(spark, data_dir))


def payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key that clients send, to notice those that the parser ignores."""
    return reports.payload_keys(tables.bronze(spark, data_dir))


def late_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's cancellation rate changed after its midnight, to decide when a figure is final."""
    return reports.late_restatements(ingest.land_raw(tables.messages(spark, data_dir)))


def driver_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips under way at once per driver account, to find shared accounts."""
    return reports.driver_concurrency(tables.silver(spark, data_dir))


def area_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides, revenue and distance between areas, for pricing and placing drivers."""
    return reports.area_flows(marts.completed_rides(tables.silver(spark, data_dir)))


def passenger_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many passengers of each weekly cohort rode again in later weeks."""
    return reports.passenger_retention(marts.completed_rides(tables.silver(spark, data_dir)))


def driver_scorecard(spark: SparkSession, data_dir: str, database: str = "ride_gold") -> DataFrame:
    """Publish the gold tables in a catalog database, and read them by name in another session for a scorecard per driver."""
    gold_jobs.gold_refresh(spark, data_dir, database)
    reader = spark.newSession()
    return reports.driver_scorecard({name: reader.table(f"`{database}`.`{name}`") for name in GOLD_TABLES})


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride requests per hour of the last week against their forecast, and the forecast of the coming week, stored."""
    folder = run_folder(spark, "demand-forecast")
    materialize(forecast.demand_forecast(tables.silver(spark, data_dir)), folder)
    return spark.read.parquet(folder)


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts of each driver with length, rides and revenue per hour, to watch working hours and pay."""
    return reports.driver_shifts(tables.silver(spark, data_dir))


def rebookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What passengers of cancelled rides requested next, to tell lost demand from delayed demand."""
    return reports.rebookings(tables.silver(spark, data_dir))


def null_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts on columns that are suddenly more or less often null than in the week before."""
    folder = run_folder(spark, "null-drift")
    materialize(drift.null_drift(tables.silver(spark, data_dir)), folder)
    return spark.read.parquet(folder)


def duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of silver and gold tables that share values, to spot redundant data and possible join keys."""
    gold = tables.gold_from_silver(spark, data_dir, "duplicate-columns")
    return overlap.common_values({"silver": tables.silver(spark, data_dir), **gold})


def upfront_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and final fares of the last week's requests, by a stored model of the rides before them."""
    folder = run_folder(spark, "upfront-fares")
    materialize(fares.priced_rides(tables.silver(spark, data_dir)), f"{folder}/rides")
    rides = spark.read.parquet(f"{folder}/rides")
    start = F.lit(fares.held_out_start(rides)).cast("date")
    materialize(fares.fare_model(rides.where((utc_date("requested_at") < start) & (utc_date("completed_at") < start))), f"{folder}/model")
    recent = rides.where(utc_date("requested_at") >= start).drop("completed_at")
    return fares.predicted_fares(recent, spark.read.parquet(f"{folder}/model"))
