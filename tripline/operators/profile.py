"""Column profiles and the table catalog.

A profile of a table is one aggregate pass over it, whatever its width: the
row count, a null count per column, and min, max and an exact mean per
numeric column, computed together and turned into one row per column with
``inline``.  Numeric means "any integer, decimal or floating type", date
parts included; NaN is a value (not null) and sorts above every number, so
it becomes the maximum and makes the mean NaN.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.functions.numbers import exact_sums, mean_of_sums, percent_of_rows_2dp

HIGH_NULL_PCT = 10.0


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def _is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def describe_table(df: DataFrame, name: str) -> DataFrame:
    """Columns of a table in order with their Spark type names and the table's row count."""
    fields = df.schema.fields
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    rows = F.inline(F.array(*[
        F.struct(
            F.lit(name).alias("table_name"), F.lit(i + 1).alias("ordinal"),
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("row_count").alias("row_count"),
        )
        for i, f in enumerate(fields)
    ]))
    return counted.select(rows)


def column_profile(df: DataFrame, name: str | None = None) -> DataFrame:
    """One row per column: type, row count, null share, and numeric min, max and mean.

    Columns: [table_name,] column_name, data_type, row_count, null_pct,
    min_value, max_value, mean_value (the last three null for non-numeric
    columns).  ``null_pct`` is 0 for an empty table.
    """
    fields = df.schema.fields
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_null{i}"))
        if _is_numeric(f.dataType):
            aggs.append(F.min(c).cast("double").alias(f"_min{i}"))
            aggs.append(F.max(c).cast("double").alias(f"_max{i}"))
            aggs.append(exact_sums(c, floating=_is_floating(f.dataType), places=getattr(f.dataType, "scale", 0)).alias(f"_sums{i}"))
    summary = df.agg(*aggs)
    none = F.lit(None).cast("double")
    structs = []
    for i, f in enumerate(fields):
        numeric = _is_numeric(f.dataType)
        structs.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("row_count"),
            F.col(f"_null{i}").alias("null_count"),
            (F.col(f"_min{i}") if numeric else none).alias("min_value"),
            (F.col(f"_max{i}") if numeric else none).alias("max_value"),
            (F.col(f"_sums{i}") if numeric else F.lit(None)).alias("sums"),
        ))
    # rounding follows on the one row per column, so its code isn't repeated for every column
    out = summary.select(F.inline(F.array(*structs))).select(
        "column_name", "data_type", "row_count", "null_count", percent_of_rows_2dp("null_count", "row_count").alias("null_pct"),
        "min_value", "max_value", (mean_of_sums("sums") if any(_is_numeric(f.dataType) for f in fields) else none).alias("mean_value"))
    if name is not None:
        out = out.select(F.lit(name).alias("table_name"), "*")
    return out


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: null count and null percentage (NaN and empty strings are values)."""
    names = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_null{i}") for i, c in enumerate(names)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_null{i}").alias("null_count"),
                 percent_of_rows_2dp(f"_null{i}", "_rows").alias("null_pct"))
        for i, c in enumerate(names)
    ])))


def numeric_profile(df: DataFrame) -> DataFrame:
    """Per numeric column: min, max and exact mean to 2 places, as doubles."""
    numeric = [f.name for f in df.schema.fields if _is_numeric(f.dataType)]
    sub = df.select(*[F.col(f"`{c}`") for c in numeric])
    return column_profile(sub).select("column_name", "min_value", "max_value", "mean_value")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def catalog_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every column of every named table, with type, position and the table's row count."""
    return _union([describe_table(df, name) for name, df in tables.items()])


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Column profiles of several named tables, one pass per table."""
    return _union([column_profile(df, name) for name, df in tables.items()])


def data_dictionary(tables: Mapping[str, DataFrame], high_null_pct: float = HIGH_NULL_PCT) -> DataFrame:
    """Per column of each table: type, counts, null share, numeric stats and a high-null flag.

    The flag marks columns with *more than* ``high_null_pct`` percent nulls.
    """
    return profile_tables(tables).select(
        "table_name", "column_name", "data_type", "row_count", "null_pct",
        "min_value", "max_value", "mean_value",
        (F.col("null_pct") > F.lit(high_null_pct)).alias("high_null"),
    )


def high_null_columns(tables: Mapping[str, DataFrame], high_null_pct: float = HIGH_NULL_PCT) -> DataFrame:
    """Columns whose null percentage is more than ``high_null_pct``."""
    shares = _union([null_profile(df).select(F.lit(name).alias("table_name"), "column_name", "null_pct") for name, df in tables.items()])
    return shares.where(F.col("null_pct") > F.lit(high_null_pct))
