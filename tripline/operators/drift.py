"""Columns whose share of nulls suddenly differs from that of the days before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.dates import utc_date
from tripline.functions.numbers import half_up_pct

PRIOR_DAYS = 7
ALERT_POINTS = 10


def null_drift(silver: DataFrame) -> DataFrame:
    """Per UTC event date and column: its null share, that of the PRIOR_DAYS dates before, and whether they differ by over ALERT_POINTS.

    One pass counts the nulls of all columns for each date; everything after
    it works on one row per date and column.  Shares are compared as exact
    fractions, and rounded only for display.  Without rows on the dates
    before there is no alert.
    """
    daily = silver.where(F.col("timestamp").isNotNull()).groupBy(utc_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("row_count"), *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in silver.columns])
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"nulls_{c}").alias("nulls")) for c in silver.columns])
    counted = daily.select("event_date", "row_count", F.inline(columns))
    before = Window.partitionBy("column_name").orderBy(F.unix_date("event_date")).rangeBetween(-PRIOR_DAYS, -1)
    both = counted.select("*", F.sum("nulls").over(before).alias("old_nulls"), F.sum("row_count").over(before).alias("old_rows"))
    nulls, rows, old_nulls, old_rows = (F.col(c).cast("decimal(19,0)") for c in ("nulls", "row_count", "old_nulls", "old_rows"))
    differs = F.abs(nulls * old_rows - old_nulls * rows) > rows * old_rows * F.lit(ALERT_POINTS) / F.lit(100)
    return both.select("event_date", "column_name", "row_count", half_up_pct(F.col("nulls"), F.col("row_count")).alias("null_pct"),
                       half_up_pct(F.col("old_nulls"), F.col("old_rows")).alias("prior_null_pct"), F.coalesce(differs, F.lit(False)).alias("is_alert"))


# DuckDB statement of the drift of the cleaned events.
NULL_DRIFT_SQL = """
WITH days AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, count(*) AS row_count, {counts} FROM ride_silver GROUP BY 1
), counted AS (UNPIVOT days ON {columns} INTO NAME column_name VALUE nulls),
pairs AS (
  SELECT a.event_date, a.column_name, a.row_count AS n, a.nulls AS k, sum(b.row_count) AS m, sum(b.nulls) AS j
  FROM counted a LEFT JOIN counted b ON a.column_name = b.column_name AND b.event_date BETWEEN a.event_date - 7 AND a.event_date - 1
  GROUP BY ALL
)
SELECT event_date, column_name, n, (20000 * k + n) // (2 * n) / 100.0, (20000 * j + m) // (2 * m) / 100.0,
       coalesce(abs(k * m - j * n) * 10 > n * m, false)
FROM pairs
""".format(
    counts=", ".join(f'count(*) FILTER (WHERE ride_silver."{c}" IS NULL) AS "{c}"' for c in (
        "ride_id", "status", "timestamp", "driver_id", "passenger_id", "origin_lat", "origin_lon", "dest_lat", "dest_lon",
        "fare", "rating", "year", "month", "day")),
    columns='COLUMNS(* EXCLUDE (event_date, row_count))',
)
