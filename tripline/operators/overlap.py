"""Columns of different tables that hold the same values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, TimestampType


def _comparable(column: Column, kind: DataType) -> tuple[str, Column]:
    """The kind of value that a column has, and a text that is the same for equal values of that kind."""
    if isinstance(kind, IntegralType):
        return "whole", column.cast("string")
    if isinstance(kind, DoubleType | FloatType):
        return kind.simpleString(), F.when(column == 0, F.lit("0")).otherwise(column.cast("string"))  # 0.0 and -0.0
    if isinstance(kind, TimestampType):
        return "timestamp", F.unix_micros(column).cast("string")
    return kind.simpleString(), column.cast("string")


def common_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each pair of columns of one type from different tables with a value in common, with exact distinct counts.

    All columns are turned into distinct values at once, and each value is
    then brought together with the columns that have it: one shuffle,
    whatever the number of pairs.  Nulls are no values; integers of any width
    are one type.
    """
    names = [(t, c) for t in sorted(tables) for c in tables[t].columns]
    found = []
    for table, df in tables.items():
        values = []
        for field in df.schema.fields:
            kind, text = _comparable(F.col(f"`{field.name}`"), field.dataType)
            values.append(F.struct(F.lit(names.index((table, field.name))).alias("column"), F.lit(kind).alias("kind"), text.alias("value")))
        found.append(df.select(F.inline(F.array(*values))).where("value is not null").distinct())
    all_values = found[0]
    for more in found[1:]:
        all_values = all_values.union(more)

    holders = all_values.groupBy("kind", "value").agg(F.collect_set("column").alias("columns"))  # at most one entry a column
    pairs = holders.groupBy("columns").agg(F.count(F.lit(1)).alias("n")).select("n", "columns", F.explode("columns").alias("a")).select(
        "n", "a", F.explode("columns").alias("b")).where("a <= b").groupBy("a", "b").agg(F.sum("n").alias("common_count"))
    sizes = pairs.where("a = b").select(F.col("a").alias("column"), F.col("common_count").alias("n"))
    table, column = (F.array(*[F.lit(name[k]) for name in names]) for k in (0, 1))
    named = pairs.join(sizes.toDF("a", "distinct_a"), "a").join(sizes.toDF("b", "distinct_b"), "b").select(
        F.get(table, "a").alias("table_a"), F.get(column, "a").alias("column_a"), F.get(table, "b").alias("table_b"), F.get(column, "b").alias("column_b"),
        "distinct_a", "distinct_b", "common_count")
    same = (F.col("distinct_a") == F.col("common_count")) & (F.col("distinct_b") == F.col("common_count"))
    return named.where("table_a <> table_b").withColumn("is_duplicate", same)
