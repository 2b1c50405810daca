"""Gold tables brought up to date from newly arrived events, without reading the earlier ones again.

Each delivery has a number and adds files of its own: its rows of both ride
facts, and its events per date and ride.  What the small tables are made of
(exact sums per driver, counts per hour and per date) is carried from one
version to the next, with the delivery's share added.  A version is complete
once its list of changes is written, which comes last.  Readers use the
latest complete version, so they never see a half-applied delivery, and a
delivery that failed is simply applied again under the same number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.dates import utc_hour
from tripline.functions.numbers import added_sums, exact_sums, mean_of_sums, ratio_pct_2dp, total_of_sums
from tripline.operators import marts
from tripline.schemas import CANCELLED, COMPLETED
from tripline.sources.sinks import materialize
from tripline.sources.tables import path_exists

DATE = ("year", "month", "day")


def _row_names() -> dict[str, tuple[tuple[str, ...], Column]]:
    """Per table whose changes are listed: its key, and the text that names a row."""
    date = F.make_date(*[F.col(c).cast("int") for c in DATE]).cast("string")
    return {"driver_performance": (("driver_id",), F.col("driver_id")), "hourly_demand": (("hour_of_day",), F.col("hour_of_day").cast("string")),
            "daily_cancellation_rate": (DATE, date), "driver_ratings": (("driver_id",), F.col("driver_id"))}


def driver_totals(completed: DataFrame) -> DataFrame:
    """Per driver: what performance and ratings are computed from, in a form that adds up exactly."""
    return completed.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("rides"), exact_sums("fare").alias("fares"), exact_sums("rating").alias("ratings"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))


def _joined_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("driver_id").agg(
        F.sum("rides").alias("rides"), added_sums("fares").alias("fares"), added_sums("ratings").alias("ratings"),
        F.min("min_rating").alias("min_rating"), F.max("max_rating").alias("max_rating"))


def _driver_tables(totals: DataFrame) -> dict[str, DataFrame]:
    return {
        "driver_performance": totals.select(
            "driver_id", F.col("rides").alias("ride_count"), total_of_sums("fares").alias("total_revenue"),
            mean_of_sums("fares").alias("avg_fare"), mean_of_sums("ratings").alias("avg_rating")),
        "driver_ratings": totals.where("ratings.n > 0").select(
            "driver_id", F.col("ratings.n").alias("rating_count"), mean_of_sums("ratings").alias("avg_rating"), "min_rating", "max_rating"),
    }


def _hours(events: DataFrame) -> DataFrame:
    return events.where(F.col("timestamp").isNotNull()).groupBy(utc_hour("timestamp").cast("long").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("event_count"), F.count_if(F.col("status") == COMPLETED).alias("completed_count"),
        F.count_if(F.col("status") == CANCELLED).alias("cancelled_count"))


def _changed_dates(spark: SparkSession, root: str, delivery: int) -> DataFrame:
    """The daily rate of all dates that a delivery has events of, from the stored events per date and ride."""
    rides = spark.read.parquet(f"{root}/ride_days").where(F.col("delivery") <= delivery)
    date = F.struct(*DATE)
    touched = [r.date for r in rides.where(F.col("delivery") == delivery).select(date.alias("date")).distinct().collect()]  # one a date
    days = F.lit(False)
    for d in touched:
        days = days | ((F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day))
    return rides.where(days).groupBy(*[F.col(c).cast("long").alias(c) for c in DATE]).agg(
        F.sum("events").alias("event_count"), F.count_distinct("ride_id").alias("ride_count"), F.sum("cancelled").alias("cancelled_count"),
    ).withColumn("cancellation_pct", ratio_pct_2dp("cancelled_count", "ride_count"))


def _changes(name: str, old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Rows of a gold table that are new or differ in any column; NaN equals NaN."""
    key, text = _row_names()[name]
    now = new.select(F.struct(*key).alias("key"), text.alias("row_key"), F.struct(*new.columns).alias("now"))
    if old is None:
        return now.select(F.lit(name).alias("table_name"), "row_key", F.lit("inserted").alias("change"))
    before = old.select(F.struct(*key).alias("old_key"), F.struct(*new.columns).alias("before"))
    both = now.join(before, F.col("key").eqNullSafe(F.col("old_key")), "left").where(~F.col("now").eqNullSafe(F.col("before")))
    return both.select(F.lit(name).alias("table_name"), "row_key", F.when(F.col("before").isNull(), "inserted").otherwise("updated").alias("change"))


def is_applied(spark: SparkSession, root: str, delivery: int) -> bool:
    """Whether the version of a delivery is complete."""
    return path_exists(spark, f"{root}/versions/{delivery}/changes/_SUCCESS")


def apply_delivery(spark: SparkSession, events: DataFrame, root: str, delivery: int) -> DataFrame:
    """Bring the gold tables under ``root`` up to date and return (table_name, row_key, change) of all changed rows.

    events: cleaned events that no earlier delivery had, in any order of
    time.  Deliveries are numbered from 1 without a gap.  One that is already
    applied changes nothing and gives its stored list again.
    """
    version = f"{root}/versions/{delivery}"
    if is_applied(spark, root, delivery):
        return spark.read.parquet(f"{version}/changes")
    if delivery > 1 and not is_applied(spark, root, delivery - 1):
        raise ValueError(f"delivery {delivery - 1} is not applied yet")

    def write(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        materialize(df, path, partition_by=partition_by)
        return spark.read.schema(df.schema).parquet(path)

    completed = write(marts.completed_rides(events), f"{root}/completed_rides/delivery={delivery}")
    write(marts.cancelled_rides(events), f"{root}/cancelled_rides/delivery={delivery}")
    rides = events.groupBy(*DATE, "ride_id").agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("status") == CANCELLED).alias("cancelled"))
    write(rides.hint("rebalance", *DATE), f"{root}/ride_days/delivery={delivery}", DATE)

    drivers, hours, days = driver_totals(completed), _hours(events), _changed_dates(spark, root, delivery)
    old: dict[str, DataFrame] = {}
    if delivery > 1:
        last = f"{root}/versions/{delivery - 1}"
        old = {name: spark.read.parquet(f"{last}/{name}") for name in _row_names()}
        drivers = _joined_totals(spark.read.parquet(f"{last}/driver_totals").unionByName(drivers))
        counts = [c for c in hours.columns if c != "hour_of_day"]
        hours = old["hourly_demand"].unionByName(hours).groupBy("hour_of_day").agg(*[F.sum(c).alias(c) for c in counts])
        days = write(days, f"{version}/changed_dates")
        days = old["daily_cancellation_rate"].join(days, list(DATE), "left_anti").unionByName(days)
    tables = {"hourly_demand": hours, "daily_cancellation_rate": days, **_driver_tables(write(drivers, f"{version}/driver_totals"))}
    stored = {name: write(df, f"{version}/{name}") for name, df in tables.items()}
    changes = None
    for name, df in stored.items():
        found = _changes(name, old.get(name), df)
        changes = found if changes is None else changes.union(found)
    return write(changes, f"{version}/changes")


def read_gold(spark: SparkSession, root: str, delivery: int) -> dict[str, DataFrame]:
    """The six gold tables as they were once a delivery was applied."""
    facts = {name: spark.read.parquet(f"{root}/{name}").where(F.col("delivery") <= delivery).drop("delivery") for name in ("completed_rides", "cancelled_rides")}
    return facts | {name: spark.read.parquet(f"{root}/versions/{delivery}/{name}") for name in _row_names()}
