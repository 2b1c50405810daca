"""Catalog jobs: table descriptions, column profiles and the data dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripline.operators import marts, profile
from tripline.plans import tables
from tripline.session import run_folder
from tripline.sources.sinks import materialize

_PROFILE_COLUMNS = ["column_name", "data_type", "row_count", "null_pct", "min_value", "max_value", "mean_value"]


def describe_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types and row count of the stored silver table."""
    return profile.describe_table(tables.silver(spark, data_dir), tables.SILVER_TABLE)


def silver_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share per silver column."""
    return profile.null_profile(tables.silver(spark, data_dir))


def silver_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and mean per numeric silver column."""
    return profile.numeric_profile(tables.silver(spark, data_dir))


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full column profile of silver: type, rows, null share, numeric range and mean."""
    return profile.column_profile(tables.silver(spark, data_dir)).select(*_PROFILE_COLUMNS)


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full column profile of the raw bronze table, exact copies included."""
    return profile.column_profile(tables.bronze(spark, data_dir)).select(*_PROFILE_COLUMNS)


def gold_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the six gold tables with type, position and row count."""
    return profile.catalog_inventory(tables.gold_from_silver(spark, data_dir, "gold-inventory"))


def gold_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profiles of the six gold tables with real statistics."""
    return profile.profile_tables(tables.gold_from_silver(spark, data_dir, "gold-profile")).select(
        "table_name", "column_name", "null_pct", "min_value", "max_value", "mean_value"
    )


def _silver_and_gold(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"silver": tables.silver(spark, data_dir), **tables.gold_from_silver(spark, data_dir, "gold-dictionary")}


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data dictionary of silver and gold, stored as a table and read back."""
    path = f"{run_folder(spark, 'catalog')}/data_dictionary"
    materialize(profile.data_dictionary(_silver_and_gold(spark, data_dir)), path)
    return spark.read.parquet(path)


def high_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver and gold columns with more than a tenth of their values null."""
    return profile.high_null_columns(_silver_and_gold(spark, data_dir))


# DuckDB statements of the silver profiles over a view ``ride_silver``.  Means
# are exact: coordinates, fares and ratings have at most six decimals and are
# summed as whole millionths; integers are summed as they are.

def _half_up_pct_sql(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} = 0 THEN 0.0 ELSE ((20000 * {part} + {whole}) // (2 * {whole})) / 100.0 END"


def _exact_mean_sql(column: str, floating: bool) -> str:
    if floating:
        total, unit = f"sum(TRY_CAST(round({column} * 1000000) AS HUGEINT))", 10000
    else:
        total, unit = f"sum(CAST({column} AS HUGEINT))", 0
    n = f"count({column})"
    if unit:
        mean = f"sign({total}) * ((2 * abs({total}) + {n} * {unit}) // (2 * {n} * {unit})) / 100.0"
    else:
        mean = f"sign({total}) * ((200 * abs({total}) + {n}) // (2 * {n})) / 100.0"
    nan = f"WHEN count(*) FILTER (WHERE isnan({column})) > 0 THEN CAST('NaN' AS DOUBLE) " if floating else ""
    return f"CASE {nan}WHEN {n} = 0 THEN NULL ELSE {mean} END"


_SILVER_DOUBLES = ["origin_lat", "origin_lon", "dest_lat", "dest_lon", "fare", "rating"]
_SILVER_INTS = ["year", "month", "day"]
SILVER_COLUMN_TYPES = [
    ("ride_id", "string"), ("status", "string"), ("timestamp", "timestamp"), ("driver_id", "string"),
    ("passenger_id", "string"), ("origin_lat", "double"), ("origin_lon", "double"), ("dest_lat", "double"),
    ("dest_lon", "double"), ("fare", "double"), ("rating", "double"), ("year", "int"), ("month", "int"), ("day", "int"),
]

SILVER_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
    f"{_half_up_pct_sql(f'count(*) FILTER (WHERE \"{c}\" IS NULL)', 'count(*)')} AS null_pct FROM ride_silver"
    for c, _ in SILVER_COLUMN_TYPES
)

SILVER_NUMERIC_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value, "
    f"{_exact_mean_sql(c, c in _SILVER_DOUBLES)} AS mean_value FROM ride_silver"
    for c in _SILVER_DOUBLES + _SILVER_INTS
)

DESCRIBE_SILVER_SQL = (
    "SELECT 'ride_silver' AS table_name, CAST(o AS INTEGER) AS ordinal, c AS column_name, t AS data_type, "
    "(SELECT count(*) FROM ride_silver) AS row_count FROM (VALUES "
    + ", ".join(f"({i + 1}, '{c}', '{t}')" for i, (c, t) in enumerate(SILVER_COLUMN_TYPES))
    + ") AS v(o, c, t)"
)

SILVER_PROFILE_SQL = f"""
WITH t AS ({DESCRIBE_SILVER_SQL}), n AS ({SILVER_NULL_PROFILE_SQL}), m AS ({SILVER_NUMERIC_PROFILE_SQL})
SELECT t.column_name, t.data_type, t.row_count, n.null_pct, m.min_value, m.max_value, m.mean_value
FROM t JOIN n USING (column_name) LEFT JOIN m USING (column_name)
"""


# Gold tables with their declared column types, for the DuckDB statements of
# the gold profile, inventory and data dictionary.
GOLD_COLUMN_TYPES = {
    "completed_rides": [
        ("ride_id", "string"), ("driver_id", "string"), ("passenger_id", "string"), ("completed_at", "timestamp"),
        ("fare", "double"), ("rating", "double"), ("origin_lat", "double"), ("origin_lon", "double"),
        ("dest_lat", "double"), ("dest_lon", "double"), ("year", "bigint"), ("month", "bigint"), ("day", "bigint"),
    ],
    "cancelled_rides": [
        ("ride_id", "string"), ("driver_id", "string"), ("passenger_id", "string"), ("cancelled_at", "timestamp"),
        ("origin_lat", "double"), ("origin_lon", "double"), ("year", "bigint"), ("month", "bigint"), ("day", "bigint"),
    ],
    "driver_performance": [
        ("driver_id", "string"), ("ride_count", "bigint"), ("total_revenue", "double"),
        ("avg_fare", "double"), ("avg_rating", "double"),
    ],
    "hourly_demand": [
        ("hour_of_day", "bigint"), ("event_count", "bigint"), ("completed_count", "bigint"), ("cancelled_count", "bigint"),
    ],
    "daily_cancellation_rate": [
        ("year", "bigint"), ("month", "bigint"), ("day", "bigint"), ("event_count", "bigint"),
        ("ride_count", "bigint"), ("cancelled_count", "bigint"), ("cancellation_pct", "double"),
    ],
    "driver_ratings": [
        ("driver_id", "string"), ("rating_count", "bigint"), ("avg_rating", "double"),
        ("min_rating", "double"), ("max_rating", "double"),
    ],
}


def gold_statements() -> dict[str, str]:
    return {
        "completed_rides": marts.COMPLETED_RIDES_SQL,
        "cancelled_rides": marts.CANCELLED_RIDES_SQL,
        "driver_performance": marts.DRIVER_PERFORMANCE_SQL,
        "hourly_demand": marts.HOURLY_DEMAND_SQL,
        "daily_cancellation_rate": marts.DAILY_CANCELLATION_RATE_SQL,
        "driver_ratings": marts.DRIVER_RATINGS_SQL,
    }


def _profile_rows_sql(table: str, source: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for ordinal, (column, dtype) in enumerate(columns, start=1):
        q = f'"{column}"'
        nulls = f"count(*) FILTER (WHERE {q} IS NULL)"
        if dtype in ("double", "bigint", "int"):
            stats = (f"CAST(min({q}) AS DOUBLE) AS min_value, CAST(max({q}) AS DOUBLE) AS max_value, "
                     f"{_exact_mean_sql(q, dtype == 'double')} AS mean_value")
        else:
            stats = "CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value"
        parts.append(
            f"SELECT '{table}' AS table_name, {ordinal} AS ordinal, '{column}' AS column_name, '{dtype}' AS data_type, "
            f"count(*) AS row_count, {_half_up_pct_sql(nulls, 'count(*)')} AS null_pct, {stats} FROM {source}"
        )
    return "\nUNION ALL\n".join(parts)


def _silver_and_gold_profile_sql() -> str:
    ctes = ",\n".join(f"{name} AS ({body})" for name, body in gold_statements().items())
    rows = [_profile_rows_sql("silver", "ride_silver", SILVER_COLUMN_TYPES)]
    rows += [_profile_rows_sql(name, name, cols) for name, cols in GOLD_COLUMN_TYPES.items()]
    return f"WITH {ctes},\nprofiled AS (\n" + "\nUNION ALL\n".join(rows) + "\n)"


_PROFILED = _silver_and_gold_profile_sql()

DATA_DICTIONARY_SQL = f"""{_PROFILED}
SELECT table_name, column_name, data_type, row_count, null_pct, min_value, max_value, mean_value,
       null_pct > 10 AS high_null
FROM profiled
"""

HIGH_NULL_COLUMNS_SQL = f"""{_PROFILED}
SELECT table_name, column_name, null_pct FROM profiled WHERE null_pct > 10
"""

GOLD_PROFILE_SQL = f"""{_PROFILED}
SELECT table_name, column_name, null_pct, min_value, max_value, mean_value FROM profiled WHERE table_name <> 'silver'
"""

GOLD_INVENTORY_SQL = f"""{_PROFILED}
SELECT table_name, CAST(ordinal AS INTEGER) AS ordinal, column_name, data_type, row_count
FROM profiled WHERE table_name <> 'silver'
"""

BRONZE_COLUMN_TYPES = [
    ("topic", "string"), ("partition", "int"), ("offset", "bigint"), ("timestamp", "timestamp"),
    ("timestampType", "int"), ("payload", "string"), ("year", "int"), ("month", "int"), ("day", "int"),
]

BRONZE_PROFILE_SQL = (
    "SELECT column_name, data_type, row_count, null_pct, min_value, max_value, mean_value FROM ("
    + _profile_rows_sql("ride_bronze", "ride_bronze", BRONZE_COLUMN_TYPES) + ")"
)
