"""Declarative data-quality checks: not-null and uniqueness constraints on named tables.

A not-null check fails on each null row; a uniqueness check fails on each
non-null *value* seen more than once (not on the surplus rows).  All
not-null checks on one table share a single aggregate pass; each uniqueness
check is one grouping whose partial counts are combined map-side.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NOT_NULL = "not_null"
UNIQUE = "unique"

# The fifteen constraints declared on the gold tables: (table, column, check).
GOLD_CHECKS = [
    ("completed_rides", "ride_id", NOT_NULL),
    ("completed_rides", "driver_id", NOT_NULL),
    ("completed_rides", "fare", NOT_NULL),
    ("cancelled_rides", "ride_id", NOT_NULL),
    ("driver_performance", "driver_id", NOT_NULL),
    ("driver_performance", "ride_count", NOT_NULL),
    ("hourly_demand", "hour_of_day", NOT_NULL),
    ("daily_cancellation_rate", "cancellation_pct", NOT_NULL),
    ("driver_ratings", "driver_id", NOT_NULL),
    ("driver_ratings", "avg_rating", NOT_NULL),
    ("completed_rides", "ride_id", UNIQUE),
    ("cancelled_rides", "ride_id", UNIQUE),
    ("driver_performance", "driver_id", UNIQUE),
    ("hourly_demand", "hour_of_day", UNIQUE),
    ("driver_ratings", "driver_id", UNIQUE),
]

RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


def _named(column: str):
    """A column by its exact name, which may hold dots."""
    return F.col("`" + column.replace("`", "``") + "`")


def null_violations(df: DataFrame, column: str) -> DataFrame:
    """The rows where ``column`` is null; the check passes when there are none."""
    return df.where(_named(column).isNull())


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Each non-null value of ``column`` found in more than one row, with its row count."""
    return (
        df.where(_named(column).isNotNull())
        .groupBy(_named(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def _result(table: str, column: str, check: str, failures) -> DataFrame:
    return failures.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(check).alias("check_name"),
        F.col("failures").cast("long").alias("failures"),
        F.coalesce(F.col("failures") == 0, F.lit(False)).alias("passed"),
    )


def run_checks(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    checks: Iterable[tuple[str, str, str]],
) -> DataFrame:
    """Evaluate (table, column, check) constraints; one result row per distinct constraint.

    A constraint naming an unknown table, column or check gives null
    failures and ``passed = false``.
    """
    distinct = list(dict.fromkeys((t, c, k) for t, c, k in checks))
    parts: list[DataFrame] = []
    unknown: list[tuple[str, str, str]] = []
    not_null_by_table: dict[str, list[str]] = {}
    for table, column, check in distinct:
        df = tables.get(table)
        if df is None or column not in df.columns or check not in (NOT_NULL, UNIQUE):
            unknown.append((table, column, check))
        elif check == NOT_NULL:
            not_null_by_table.setdefault(table, []).append(column)
        else:
            failures = unique_violations(df, column).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(_result(table, column, check, failures))
    for table, columns in not_null_by_table.items():
        counts = tables[table].agg(*[F.count_if(_named(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
        rows = F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("failures")) for i, c in enumerate(columns)
        ]))
        exploded = counts.select(rows)
        parts.append(exploded.select(
            F.lit(table).alias("table_name"), "column_name", F.lit(NOT_NULL).alias("check_name"),
            F.col("failures").cast("long").alias("failures"), (F.col("failures") == 0).alias("passed"),
        ))
    if unknown:
        parts.append(spark.createDataFrame([(t, c, k, None, False) for t, c, k in unknown], RESULT_SCHEMA))
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def declared_checks(specs: DataFrame, tables: Mapping[str, DataFrame]) -> tuple[list[tuple[str, str, str]], DataFrame]:
    """The checks of a spec table that name a known table, column and check, and results for all others.

    Only the first are read to the driver, so there are no more of them than
    the tables have columns, times two.
    """
    keys = ["table_name", "column_name", "check_name"]
    known = specs.sparkSession.createDataFrame(
        [(t, c, k) for t, df in tables.items() for c in df.columns for k in (NOT_NULL, UNIQUE)], ", ".join(f"{k} string" for k in keys))
    distinct = specs.select(*keys).distinct()
    rows = distinct.join(known, keys, "left_semi").orderBy(*keys).collect()
    unknown = distinct.join(known, keys, "left_anti").select(*keys, F.lit(None).cast("long").alias("failures"), F.lit(False).alias("passed"))
    return [tuple(r) for r in rows], unknown


# DuckDB statements of the same results over a view ``ride_silver``.

SILVER_DRIVER_NULL_VIOLATIONS_SQL = "SELECT * FROM ride_silver WHERE driver_id IS NULL"

CANCELLED_RIDE_UNIQUE_VIOLATIONS_SQL = """
SELECT ride_id AS value, count(*) AS occurrences
FROM ride_silver WHERE status = 'cancelled' AND ride_id IS NOT NULL
GROUP BY ride_id HAVING count(*) > 1
"""


def _gold_tests_sql() -> str:
    from tripline.operators import marts

    ctes = {
        "completed_rides": marts.COMPLETED_RIDES_SQL,
        "cancelled_rides": marts.CANCELLED_RIDES_SQL,
        "driver_performance": marts.DRIVER_PERFORMANCE_SQL,
        "hourly_demand": marts.HOURLY_DEMAND_SQL,
        "daily_cancellation_rate": marts.DAILY_CANCELLATION_RATE_SQL,
        "driver_ratings": marts.DRIVER_RATINGS_SQL,
    }
    checks = []
    for table, column, check in GOLD_CHECKS:
        if check == NOT_NULL:
            failures = f"(SELECT count(*) FROM {table} WHERE {column} IS NULL)"
        else:
            failures = (
                f"(SELECT count(*) FROM (SELECT {column} FROM {table} WHERE {column} IS NOT NULL "
                f"GROUP BY {column} HAVING count(*) > 1))"
            )
        checks.append(
            f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS check_name, "
            f"CAST({failures} AS BIGINT) AS failures"
        )
    with_clause = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    body = "\nUNION ALL\n".join(checks)
    return f"WITH {with_clause}\nSELECT *, failures = 0 AS passed FROM (\n{body}\n)"


GOLD_TESTS_SQL = _gold_tests_sql()
