"""Gold jobs: ride facts, driver and demand aggregates, their constraints and refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.operators import marts, quality
from tripline.plans import tables
from tripline.plans.catalog_jobs import GOLD_COLUMN_TYPES, SILVER_COLUMN_TYPES, gold_statements
from tripline.schemas import GOLD_TABLES, SILVER
from tripline.session import run_folder
from tripline.sources.sinks import materialize, write_partitioned
from tripline.sources.tables import read_partitioned


def completed_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed-ride fact of the stored silver table."""
    return marts.completed_rides(tables.silver(spark, data_dir))


def cancelled_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled-ride fact of the stored silver table."""
    return marts.cancelled_rides(tables.silver(spark, data_dir))


def driver_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-driver rides, revenue, average fare and rating from the completed fact."""
    return marts.driver_performance(completed_rides(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per UTC hour of day, all dates pooled."""
    return marts.hourly_demand(tables.silver(spark, data_dir))


def daily_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date: events, distinct rides, cancellations and the cancellation rate."""
    return marts.daily_cancellation_rate(tables.silver(spark, data_dir))


def driver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated drivers ranked by average rating."""
    return marts.driver_ratings(completed_rides(spark, data_dir))


def completed_ride_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride ids completed more than once, the uniqueness failure that doubles revenue."""
    return marts.completed_ride_repeats(completed_rides(spark, data_dir))


def silver_driver_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows without a driver: the failures of not_null(driver_id)."""
    return quality.null_violations(tables.silver(spark, data_dir), "driver_id")


def cancelled_ride_unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride ids cancelled more than once: the failures of unique(ride_id) on the cancelled fact."""
    return quality.unique_violations(cancelled_rides(spark, data_dir), "ride_id")


def gold_refresh(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Rebuild and store the six gold tables, then report each stored table's row count.

    With ``database`` later sessions find them by name in that catalog
    database; without it the names are views of this session.
    """
    stored = tables.refresh_gold(spark, tables.silver(spark, data_dir), run_folder(spark, "gold"), database)
    return tables.row_counts({name: stored[name] for name in GOLD_TABLES})


def gold_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the completed fact twice to one location; the second write replaces the first."""
    path = f"{run_folder(spark, 'gold-materialize')}/completed_rides"
    fact = completed_rides(spark, data_dir)
    materialize(fact, path)
    materialize(fact, path)
    return spark.read.parquet(path)


def gold_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the six gold tables, then evaluate the fifteen declared constraints on the stored copies."""
    stored = tables.gold_from_silver(spark, data_dir, "gold-test")
    return quality.run_checks(spark, stored, quality.GOLD_CHECKS)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the checks listed in ``check_specs`` on silver and the gold tables built from it.

    Gold is stored first and the checks read the stored tables: several
    checks on one fact then scan the fact, not silver once per check.
    """
    checked = {"silver": tables.silver(spark, data_dir), **tables.gold_from_silver(spark, data_dir, "gold-checks")}
    specs, unknown = quality.declared_checks(tables.check_specs(spark, data_dir), checked)
    return quality.run_checks(spark, checked, specs).unionByName(unknown)


def partitioned_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store silver partitioned by event date and scan it back from the root.

    The date parts are recovered from the directory names, typed bigint.
    """
    path = f"{run_folder(spark, 'silver-partitioned')}/silver"
    write_partitioned(tables.silver(spark, data_dir), path)
    schema = T.StructType(
        [f for f in SILVER.fields if f.name not in ("year", "month", "day")]
        + [T.StructField(c, T.LongType()) for c in ("year", "month", "day")]
    )
    return read_partitioned(spark, path, schema).select(*[F.col(f.name) for f in schema.fields])


# DuckDB statement of ``partitioned_scan`` over a view ``ride_silver``.
PARTITIONED_SCAN_SQL = """
SELECT ride_id, status, "timestamp", driver_id, passenger_id, origin_lat, origin_lon, dest_lat, dest_lon,
       fare, rating, CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month, CAST(day AS BIGINT) AS day
FROM ride_silver
"""


def gold_row_counts_sql(silver_sql: str | None = None) -> str:
    """DuckDB statement of the six gold row counts, over ``ride_silver`` or the given silver SQL."""
    bodies = {
        "completed_rides": marts.COMPLETED_RIDES_SQL,
        "cancelled_rides": marts.CANCELLED_RIDES_SQL,
        "driver_performance": marts.DRIVER_PERFORMANCE_SQL,
        "hourly_demand": marts.HOURLY_DEMAND_SQL,
        "daily_cancellation_rate": marts.DAILY_CANCELLATION_RATE_SQL,
        "driver_ratings": marts.DRIVER_RATINGS_SQL,
    }
    counts = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({body})) AS row_count" for name, body in bodies.items()
    )
    if silver_sql is None:
        return counts
    return f"WITH ride_silver AS ({silver_sql})\nSELECT * FROM ({counts})"


GOLD_REFRESH_SQL = gold_row_counts_sql()


def _quality_report_sql() -> str:
    ctes = ",\n".join(f"{name} AS ({body})" for name, body in gold_statements().items())
    tables_columns = {"silver": ("ride_silver", [c for c, _ in SILVER_COLUMN_TYPES])}
    tables_columns.update({name: (name, [c for c, _ in cols]) for name, cols in GOLD_COLUMN_TYPES.items()})
    known = []
    for table, (source, columns) in tables_columns.items():
        for column in columns:
            q = f'"{column}"'
            known.append(f"SELECT '{table}' AS t, '{column}' AS c, 'not_null' AS k, "
                         f"(SELECT count(*) FROM {source} WHERE {q} IS NULL) AS failures")
            known.append(f"SELECT '{table}', '{column}', 'unique', (SELECT count(*) FROM (SELECT {q} FROM {source} "
                         f"WHERE {q} IS NOT NULL GROUP BY {q} HAVING count(*) > 1))")
    body = "\nUNION ALL\n".join(known)
    return (
        f"WITH {ctes},\nknown AS (\n{body}\n)\n"
        "SELECT s.table_name, s.column_name, s.check_name, CAST(k.failures AS BIGINT) AS failures, "
        "coalesce(k.failures = 0, false) AS passed\n"
        "FROM (SELECT DISTINCT table_name, column_name, check_name FROM check_specs) s\n"
        "LEFT JOIN known k ON k.t = s.table_name AND k.c = s.column_name AND k.k = s.check_name"
    )


QUALITY_REPORT_SQL = _quality_report_sql()


def driver_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and event date: events, completions, cancellations and completed revenue."""
    return marts.driver_daily_activity(tables.silver(spark, data_dir))


def status_hygiene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date: statuses written exactly, as case/space variants, or unknown."""
    return marts.status_hygiene(tables.silver(spark, data_dir))


def ride_lifecycle_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per completed ride: lifecycle times and wait, pickup and trip durations."""
    return marts.ride_lifecycle_durations(tables.silver(spark, data_dir))


def cancellation_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled rides per cancellation date and the furthest stage reached before cancelling."""
    return marts.cancellation_stages(tables.silver(spark, data_dir))
