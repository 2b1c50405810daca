"""Hourly ride demand and its forecast from the hours of past weeks.

The model starts from the mean of each hour of the day.  It moves towards the
means of the single hours of the week as far as these differ by more than
chance would make them in so few weeks.  It is fitted by aggregation in Spark; only its 168 cells are joined to
the hours to predict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REQUESTED = "requested"
HOURS_A_WEEK = 7 * 24


def hourly_requests(silver: DataFrame) -> DataFrame:
    """(hour, n): ride requests per UTC hour, counted from 1970; hours without any are absent."""
    return silver.where(F.col("status") == REQUESTED).groupBy(F.floor(F.unix_seconds("timestamp") / 3600).alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def _hours(requests: DataFrame, first_day: int, end_day: int) -> DataFrame:
    """Every hour from first_day up to end_day with its requests, 0 if there were none."""
    hours = requests.sparkSession.range(24 * first_day, 24 * max(first_day, end_day)).withColumnRenamed("id", "hour")
    return hours.join(requests, "hour", "left").select("hour", F.coalesce("n", F.lit(0)).alias("n"), (F.col("hour") % HOURS_A_WEEK).alias("cell"))


def weekly_model(requests: DataFrame, first_day: int, end_day: int) -> DataFrame:
    """(cell, predicted_count): expected requests in each hour of the week, learned from the days before end_day."""
    seen = _hours(requests, first_day, end_day).groupBy("cell").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("weeks"))
    cells = requests.sparkSession.range(HOURS_A_WEEK).select(F.col("id").alias("cell")).join(seen, "cell", "left").fillna(0)

    same_hour = Window.partitionBy(F.col("cell") % 24)  # windows of the 168 cells
    everything = Window.partitionBy(F.lit(0))
    cells = cells.withColumn("usual", F.coalesce(F.try_divide(F.sum("total").over(same_hour), F.sum("weeks").over(same_hour)), F.lit(0.0)))
    expected = F.col("usual") * F.col("weeks")
    spread = F.sum(F.when(expected > 0, (F.col("total") - expected) ** 2 / expected)).over(everything)
    by_chance = F.count_if(expected > 0).over(everything) * 6 / 7  # Poisson counts around seven equal days
    weight = F.greatest(F.lit(0.0), 1 - F.coalesce(F.try_divide(by_chance, spread), F.lit(1.0)))
    own = F.coalesce(F.try_divide("total", "weeks"), F.col("usual"))
    return cells.select("cell", (F.col("usual") + weight * (own - F.col("usual"))).alias("predicted_count"))


def demand_forecast(silver: DataFrame, days: int = 7) -> DataFrame:
    """(hour_start, is_future, actual_count, predicted_count) for the last `days` days with requests and as many after them.

    The past days are a test: their forecast only knows the days before them.
    The coming days are forecast from everything.  Without any request there
    are no rows; without history the forecast is 0.
    """
    requests = hourly_requests(silver).cache()
    first, last = requests.agg(F.floor(F.min("hour") / 24), F.floor(F.max("hour") / 24)).first()
    if first is None:
        first, last, days = 0, 0, 0
    test = last - days + 1

    def part(start: int, is_future: bool) -> DataFrame:
        return _hours(requests, start, start + days).join(weekly_model(requests, first, start), "cell").select(
            F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), F.lit(is_future).alias("is_future"),
            F.when(~F.lit(is_future), F.col("n")).alias("actual_count"), "predicted_count")

    return part(test, False).union(part(last + 1, True))
