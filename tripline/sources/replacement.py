"""Replacing whole date partitions of a stored table, in a way that survives an interruption.

The new rows are first written in full to a folder of their own, and then to
the table.  A run that stops before the first step is complete has changed
nothing.  One that stops later is finished by ``finish_replacements`` from
those rows.  Every row counts, copies too, so nothing else may write to the
table from the start of a replacement until it is finished.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripline.session import run_folder
from tripline.sources.compaction import unfinished_copies
from tripline.sources.sinks import DATE_PARTS, MAX_RECORDS_PER_FILE, write_partitioned
from tripline.sources.tables import drop_folder


def read_dated(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A date-partitioned table; columns that some of its files lack are null there."""
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.names)


def _put(spark: SparkSession, run: str, path: str, schema: T.StructType, dates: Sequence[str]) -> None:
    rows = read_dated(spark, f"{run}/rows", schema)
    (rows.hint("rebalance", *dates).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*dates).parquet(path))
    rows.limit(0).write.mode("overwrite").parquet(f"{run}/report")  # tells that the rows have reached the table


def finish_replacements(spark: SparkSession, path: str, work: str, schema: T.StructType, dates: Sequence[str] = DATE_PARTS) -> None:
    """Finish a replacement that was interrupted; without one, nothing happens."""
    for rows in unfinished_copies(spark, work):
        _put(spark, rows.removesuffix("/rows"), path, schema, dates)


def replace_dates(rows: DataFrame, path: str, work: str, dates: Sequence[str] = DATE_PARTS) -> None:
    """Replace the partitions of all dates that occur in ``rows`` by these rows, which may come from the table itself.

    ``work`` is a folder for this table's runs, on storage as lasting as the table's.
    """
    spark = rows.sparkSession
    run = run_folder(spark, "run", work)
    write_partitioned(rows, f"{run}/rows", dates)
    _put(spark, run, path, rows.schema, dates)
    drop_folder(spark, f"{run}/rows")
