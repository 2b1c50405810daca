"""Gold tables built from silver: two ride facts and four aggregates.

Facts keep one row per qualifying event (a ride completed twice appears
twice); the uniqueness checks in ``quality`` report that.  Aggregates are
plain groupings whose partial aggregation runs map-side, so a hot driver or
date is combined inside each task before anything is shuffled.  Money and
rating averages are exact (see ``tripline.functions.numbers``).

Each builder has a DuckDB statement of the same result beside it (the
``*_SQL`` constants), used by the tests as an independent oracle over a view
named ``ride_silver``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.functions.dates import utc_date_parts, utc_hour
from tripline.functions.numbers import exact_mean_2dp, exact_sum_2dp, ratio_pct_2dp
from tripline.schemas import CANCELLED, COMPLETED


def _date_long() -> list:
    return [F.col(c).cast("long").alias(c) for c in ("year", "month", "day")]


def completed_rides(silver: DataFrame) -> DataFrame:
    """Completion events with a ride id, a driver and a fare (NaN counts as a fare)."""
    return silver.where(
        (F.col("status") == COMPLETED)
        & F.col("ride_id").isNotNull() & F.col("driver_id").isNotNull() & F.col("fare").isNotNull()
    ).select(
        "ride_id", "driver_id", "passenger_id", F.col("timestamp").alias("completed_at"),
        "fare", "rating", "origin_lat", "origin_lon", "dest_lat", "dest_lon", *_date_long(),
    )


def cancelled_rides(silver: DataFrame) -> DataFrame:
    """Cancellation events with a ride id, with or without a driver."""
    return silver.where((F.col("status") == CANCELLED) & F.col("ride_id").isNotNull()).select(
        "ride_id", "driver_id", "passenger_id", F.col("timestamp").alias("cancelled_at"),
        "origin_lat", "origin_lon", *_date_long(),
    )


def driver_performance(completed: DataFrame) -> DataFrame:
    """Per driver: completed rides, revenue, average fare and average rating (2 places)."""
    return completed.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("ride_count"),
        exact_sum_2dp("fare").alias("total_revenue"),
        exact_mean_2dp("fare").alias("avg_fare"),
        exact_mean_2dp("rating").alias("avg_rating"),
    )


def hourly_demand(silver: DataFrame) -> DataFrame:
    """Events per UTC hour of day over all dates, with completed and cancelled counts."""
    return (
        silver.where(F.col("timestamp").isNotNull())
        .groupBy(utc_hour("timestamp").cast("long").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_if(F.col("status") == COMPLETED).alias("completed_count"),
            F.count_if(F.col("status") == CANCELLED).alias("cancelled_count"),
        )
        .orderBy("hour_of_day")
    )


def daily_cancellation_rate(silver: DataFrame) -> DataFrame:
    """Per event date: events, distinct rides, cancellations and cancellations per 100 rides.

    The rate divides cancellation *events* by distinct *rides*, so it can pass
    100, and a ride crossing midnight counts on both days.
    """
    return (
        silver.groupBy(*_date_long())
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_distinct("ride_id").alias("ride_count"),
            F.count_if(F.col("status") == CANCELLED).alias("cancelled_count"),
        )
        .withColumn("cancellation_pct", ratio_pct_2dp("cancelled_count", "ride_count"))
        .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"), F.asc_nulls_last("day"))
    )


def driver_ratings(completed: DataFrame) -> DataFrame:
    """Rated drivers ranked by average rating, with count, minimum and maximum."""
    return (
        completed.where(F.col("rating").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("rating_count"),
            exact_mean_2dp("rating").alias("avg_rating"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .orderBy(F.desc("avg_rating"), F.asc("driver_id"))
    )


def completed_ride_repeats(completed: DataFrame) -> DataFrame:
    """Rides completed more than once: how often, first and last time, summed fare."""
    return (
        completed.groupBy("ride_id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.min("completed_at").alias("first_completed_at"),
            F.max("completed_at").alias("last_completed_at"),
            exact_sum_2dp("fare").alias("total_fare"),
        )
        .where(F.col("occurrences") > 1)
    )


def build_gold(silver: DataFrame, completed: DataFrame | None = None) -> dict[str, DataFrame]:
    """The six gold tables as lazy DataFrames.

    ``completed`` lets the two driver tables read a stored completed fact
    instead of recomputing it from silver.
    """
    facts = completed if completed is not None else completed_rides(silver)
    return {
        "completed_rides": completed_rides(silver),
        "cancelled_rides": cancelled_rides(silver),
        "driver_performance": driver_performance(facts),
        "hourly_demand": hourly_demand(silver),
        "daily_cancellation_rate": daily_cancellation_rate(silver),
        "driver_ratings": driver_ratings(facts),
    }


# DuckDB statements of the same results over a view ``ride_silver``.  Fares
# and ratings have at most two decimals, so sums are taken in whole cents and
# rounded half away from zero with integer division.

COMPLETED_RIDES_SQL = """
SELECT ride_id, driver_id, passenger_id, "timestamp" AS completed_at, fare, rating,
       origin_lat, origin_lon, dest_lat, dest_lon,
       CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month, CAST(day AS BIGINT) AS day
FROM ride_silver
WHERE status = 'completed' AND ride_id IS NOT NULL AND driver_id IS NOT NULL AND fare IS NOT NULL
"""

CANCELLED_RIDES_SQL = """
SELECT ride_id, driver_id, passenger_id, "timestamp" AS cancelled_at, origin_lat, origin_lon,
       CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month, CAST(day AS BIGINT) AS day
FROM ride_silver
WHERE status = 'cancelled' AND ride_id IS NOT NULL
"""


def _cents_mean_sql(col: str) -> str:
    cents = f"TRY_CAST(round({col} * 100) AS HUGEINT)"
    return (
        f"CASE WHEN count(*) FILTER (WHERE isnan({col})) > 0 THEN CAST('NaN' AS DOUBLE) "
        f"WHEN count({col}) = 0 THEN NULL "
        f"ELSE sign(sum({cents})) * ((2 * abs(sum({cents})) + count({col})) // (2 * count({col}))) / 100.0 END"
    )


def _cents_sum_sql(col: str) -> str:
    cents = f"TRY_CAST(round({col} * 100) AS HUGEINT)"
    return f"CASE WHEN count(*) FILTER (WHERE isnan({col})) > 0 THEN CAST('NaN' AS DOUBLE) ELSE CAST(sum({cents}) AS DOUBLE) / 100.0 END"


DRIVER_PERFORMANCE_SQL = f"""
WITH completed_rides AS ({COMPLETED_RIDES_SQL})
SELECT driver_id, count(*) AS ride_count,
       {_cents_sum_sql("fare")} AS total_revenue,
       {_cents_mean_sql("fare")} AS avg_fare,
       {_cents_mean_sql("rating")} AS avg_rating
FROM completed_rides GROUP BY driver_id
"""

HOURLY_DEMAND_SQL = """
SELECT CAST(extract(hour FROM timezone('UTC', "timestamp")) AS BIGINT) AS hour_of_day,
       count(*) AS event_count,
       count(*) FILTER (WHERE status = 'completed') AS completed_count,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_count
FROM ride_silver WHERE "timestamp" IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

DAILY_CANCELLATION_RATE_SQL = """
SELECT CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month, CAST(day AS BIGINT) AS day,
       count(*) AS event_count, count(DISTINCT ride_id) AS ride_count,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_count,
       CASE WHEN count(DISTINCT ride_id) = 0 THEN NULL
            ELSE ((20000 * count(*) FILTER (WHERE status = 'cancelled') + count(DISTINCT ride_id))
                  // (2 * count(DISTINCT ride_id))) / 100.0 END AS cancellation_pct
FROM ride_silver GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

DRIVER_RATINGS_SQL = f"""
WITH completed_rides AS ({COMPLETED_RIDES_SQL})
SELECT driver_id, count(*) AS rating_count, {_cents_mean_sql("rating")} AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM completed_rides WHERE rating IS NOT NULL
GROUP BY driver_id ORDER BY avg_rating DESC, driver_id
"""

COMPLETED_RIDE_REPEATS_SQL = f"""
WITH completed_rides AS ({COMPLETED_RIDES_SQL})
SELECT ride_id, count(*) AS occurrences, min(completed_at) AS first_completed_at,
       max(completed_at) AS last_completed_at, {_cents_sum_sql("fare")} AS total_fare
FROM completed_rides GROUP BY ride_id HAVING count(*) > 1
"""


def driver_daily_activity(silver: DataFrame) -> DataFrame:
    """Per driver and UTC event date: events, completed and cancelled events, and completed revenue.

    Revenue sums the fares of completion events (exact, 2 places); events
    without a driver are left out.  Partial aggregation keeps a fleet account
    holding a large share of events from landing in one task.
    """
    completed = F.col("status") == COMPLETED
    return (
        silver.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id", *_date_long())
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_if(completed).alias("completed_count"),
            F.count_if(F.col("status") == CANCELLED).alias("cancelled_count"),
            F.coalesce(exact_sum_2dp(F.when(completed, F.col("fare"))), F.lit(0.0)).alias("completed_revenue"),
        )
    )


KNOWN_STATUSES = ("requested", "accepted", "arrived", "in_progress", "completed", "cancelled")


def status_hygiene(silver: DataFrame) -> DataFrame:
    """Per UTC event date: events by status quality.

    ``exact_count`` holds one of the six lifecycle statuses as written;
    ``variant_count`` matches one only after trimming and lower-casing (so
    it is missed by every exact-status table); ``unknown_count`` is the rest.
    """
    known = F.array(*[F.lit(s) for s in KNOWN_STATUSES])
    exact = F.coalesce(F.array_contains(known, F.col("status")), F.lit(False))
    variant = ~exact & F.coalesce(F.array_contains(known, F.lower(F.trim(F.col("status")))), F.lit(False))
    return (
        silver.groupBy(*_date_long())
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_if(exact).alias("exact_count"),
            F.count_if(variant).alias("variant_count"),
            F.count_if(~exact & ~variant).alias("unknown_count"),
        )
        .orderBy("year", "month", "day")
    )


DRIVER_DAILY_ACTIVITY_SQL = f"""
SELECT driver_id, CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month, CAST(day AS BIGINT) AS day,
       count(*) AS event_count,
       count(*) FILTER (WHERE status = 'completed') AS completed_count,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_count,
       CASE WHEN count(*) FILTER (WHERE status = 'completed' AND isnan(fare)) > 0 THEN CAST('NaN' AS DOUBLE)
            ELSE coalesce(CAST(sum(CASE WHEN status = 'completed'
                                   THEN TRY_CAST(round(fare * 100) AS HUGEINT) END) AS DOUBLE) / 100.0, 0.0) END AS completed_revenue
FROM ride_silver WHERE driver_id IS NOT NULL
GROUP BY driver_id, year, month, day
"""

STATUS_HYGIENE_SQL = """
SELECT CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month, CAST(day AS BIGINT) AS day,
       count(*) AS event_count,
       count(*) FILTER (WHERE status IN ('requested', 'accepted', 'arrived', 'in_progress', 'completed', 'cancelled')) AS exact_count,
       count(*) FILTER (WHERE status NOT IN ('requested', 'accepted', 'arrived', 'in_progress', 'completed', 'cancelled')
                        AND lower(trim(status)) IN ('requested', 'accepted', 'arrived', 'in_progress', 'completed', 'cancelled')) AS variant_count,
       count(*) FILTER (WHERE status IS NULL OR (status NOT IN ('requested', 'accepted', 'arrived', 'in_progress', 'completed', 'cancelled')
                        AND lower(trim(status)) NOT IN ('requested', 'accepted', 'arrived', 'in_progress', 'completed', 'cancelled'))) AS unknown_count
FROM ride_silver GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


_LIFECYCLE = [("requested", "requested_at"), ("accepted", "accepted_at"), ("arrived", "arrived_at"),
              ("in_progress", "started_at"), ("completed", "completed_at")]


def ride_lifecycle_durations(silver: DataFrame) -> DataFrame:
    """Per completed ride: the first time of each lifecycle status and the time between them.

    ``wait_seconds`` runs from request to acceptance, ``pickup_seconds`` from
    acceptance to arrival, ``trip_seconds`` from start to completion; a
    duration is null when either end is missing.  One conditional-min
    aggregate per ride, combined map-side, so no ride's events need to meet
    in one task.
    """
    firsts = [F.min(F.when(F.col("status") == s, F.col("timestamp"))).alias(name) for s, name in _LIFECYCLE]
    per_ride = silver.where(F.col("ride_id") != "").groupBy("ride_id").agg(*firsts)

    def seconds(start: str, end: str):
        return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(1e6)

    return per_ride.where(F.col("completed_at").isNotNull()).select(
        "ride_id", *[name for _, name in _LIFECYCLE],
        seconds("requested_at", "accepted_at").alias("wait_seconds"),
        seconds("accepted_at", "arrived_at").alias("pickup_seconds"),
        seconds("started_at", "completed_at").alias("trip_seconds"),
    )


RIDE_LIFECYCLE_DURATIONS_SQL = """
SELECT ride_id, requested_at, accepted_at, arrived_at, started_at, completed_at,
       (epoch_us(accepted_at) - epoch_us(requested_at)) / 1e6 AS wait_seconds,
       (epoch_us(arrived_at) - epoch_us(accepted_at)) / 1e6 AS pickup_seconds,
       (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS trip_seconds
FROM (
  SELECT ride_id,
         min("timestamp") FILTER (WHERE status = 'requested') AS requested_at,
         min("timestamp") FILTER (WHERE status = 'accepted') AS accepted_at,
         min("timestamp") FILTER (WHERE status = 'arrived') AS arrived_at,
         min("timestamp") FILTER (WHERE status = 'in_progress') AS started_at,
         min("timestamp") FILTER (WHERE status = 'completed') AS completed_at
  FROM ride_silver WHERE ride_id <> '' GROUP BY ride_id
) WHERE completed_at IS NOT NULL
"""


_STAGES = ["requested", "accepted", "arrived", "in_progress"]


def cancellation_stages(silver: DataFrame) -> DataFrame:
    """Cancelled rides per UTC date of their first cancellation and the stage they had reached.

    The stage is the furthest of requested, accepted, arrived and in_progress
    whose first event came before the ride's first cancellation, or 'none'.
    One conditional-min aggregate per ride (combined map-side), then a small
    grouping by date and stage.
    """
    firsts = [F.min(F.when(F.col("status") == s, F.col("timestamp"))).alias(s) for s in _STAGES]
    per_ride = (
        silver.where(F.col("ride_id") != "")
        .groupBy("ride_id")
        .agg(F.min(F.when(F.col("status") == CANCELLED, F.col("timestamp"))).alias("cancelled_at"), *firsts)
        .where(F.col("cancelled_at").isNotNull())
    )
    stage = F.lit("none")
    for s in _STAGES:
        stage = F.when(F.col(s) < F.col("cancelled_at"), F.lit(s)).otherwise(stage)
    parts = utc_date_parts("cancelled_at")
    return (
        per_ride.groupBy(*[parts[c].cast("long").alias(c) for c in ("year", "month", "day")], stage.alias("stage"))
        .agg(F.count(F.lit(1)).alias("cancelled_rides"))
        .orderBy("year", "month", "day", "stage")
    )


CANCELLATION_STAGES_SQL = """
SELECT CAST(year(timezone('UTC', cancelled_at)) AS BIGINT) AS year,
       CAST(month(timezone('UTC', cancelled_at)) AS BIGINT) AS month,
       CAST(day(timezone('UTC', cancelled_at)) AS BIGINT) AS day,
       CASE WHEN in_progress < cancelled_at THEN 'in_progress' WHEN arrived < cancelled_at THEN 'arrived'
            WHEN accepted < cancelled_at THEN 'accepted' WHEN requested < cancelled_at THEN 'requested'
            ELSE 'none' END AS stage,
       count(*) AS cancelled_rides
FROM (
  SELECT ride_id,
         min("timestamp") FILTER (WHERE status = 'cancelled') AS cancelled_at,
         min("timestamp") FILTER (WHERE status = 'requested') AS requested,
         min("timestamp") FILTER (WHERE status = 'accepted') AS accepted,
         min("timestamp") FILTER (WHERE status = 'arrived') AS arrived,
         min("timestamp") FILTER (WHERE status = 'in_progress') AS in_progress
  FROM ride_silver WHERE ride_id <> '' GROUP BY ride_id
) WHERE cancelled_at IS NOT NULL
GROUP BY 1, 2, 3, 4 ORDER BY 1, 2, 3, 4
"""
