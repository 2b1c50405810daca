"""Rewriting a stored event table in place: copies of rows go and small files are merged.

Only dates that need it are rewritten.  Their rows are first written in full
to a folder of their own, and then replace the table's partitions.  A run that
stops before the first step is complete has changed nothing.  One that stops
during the second may leave a date missing or in part, but its rows are in
that folder; the next run reads such folders too, and as it keeps one row of
each key it neither loses nor doubles any.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.schemas import BRONZE
from tripline.session import run_folder
from tripline.sources.sinks import DATE_PARTS
from tripline.sources.tables import drop_folder, path_exists, subfolders

MESSAGE_KEY = ("topic", "partition", "offset")

#: A partition below this size ends as one file.
FILE_BYTES = 128 << 20


def unfinished_copies(spark: SparkSession, work: str) -> list[str]:
    """Folders of complete rewritten rows that may not have reached the table."""
    runs = subfolders(spark, work)
    return [f"{run}/rows" for run in runs if path_exists(spark, f"{run}/rows/_SUCCESS") and not path_exists(spark, f"{run}/report/_SUCCESS")]


def table_files(table: DataFrame, key: Sequence[str], dates: Sequence[str]) -> DataFrame:
    """Per date partition: rows, rows with different keys, data files and their bytes."""
    files = table.groupBy(*dates, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    files = files.groupBy(*dates).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))
    keys = table.groupBy(*dates, *key).agg(F.lit(1)).groupBy(*dates).agg(F.count(F.lit(1)).alias("distinct_rows"))
    return files.join(keys, list(dates))


def compact_table(spark: SparkSession, path: str, work: str, schema: T.StructType = BRONZE, key: Sequence[str] = MESSAGE_KEY,
                  dates: Sequence[str] = DATE_PARTS, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Keep one row of each key and few files of each date, and report what changed.

    Returns, per date, rows_before, rows_after, files_before and files_after.
    ``work`` is a folder for this table's runs, on storage as lasting as the
    table's.  Streams may go on reading the table; they are sent the rewritten
    files as new ones.  Nothing else may write to it meanwhile.  A date whose
    rows are unique and whose files are few enough is left alone, so a second
    run changes nothing.
    """
    dates, run = list(dates), run_folder(spark, "run", work)
    table = spark.read.schema(schema).option("basePath", path).parquet(path)
    state = table_files(table, key, dates)
    wanted = F.least("files", F.ceil(F.col("bytes") / file_bytes))
    state.withColumn("wanted", wanted).write.parquet(f"{run}/before")
    before = spark.read.parquet(f"{run}/before")

    rows, due = table, before.where((F.col("rows") > F.col("distinct_rows")) | (F.col("files") > F.col("wanted"))).select(*dates, "wanted")
    copies = unfinished_copies(spark, work)
    if copies:
        saved = spark.read.schema(schema).parquet(*copies)
        rows = table.unionByName(saved)
        lost = saved.select(*dates).distinct().join(before.select(*dates, "wanted"), dates, "left").select(*dates, F.coalesce("wanted", F.lit(1)).alias("wanted"))
        due = due.join(lost, dates, "left_anti").union(lost)

    def arranged(df: DataFrame) -> DataFrame:
        """All rows of a date and share of its keys in one task, which writes one file of them."""
        share = F.pmod(F.xxhash64(*key), "wanted").alias("share")
        return df.join(F.broadcast(due), dates).select(*schema.names, share).repartition(*dates, "share")  # one row per date

    if not due.isEmpty():
        unique = arranged(rows).dropDuplicates([*dates, "share", *key]).drop("share")
        unique.write.partitionBy(*dates).parquet(f"{run}/rows")
        whole = spark.read.schema(schema).parquet(f"{run}/rows")
        (arranged(whole).drop("share").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*dates).parquet(path))

    after = table_files(spark.read.schema(schema).option("basePath", path).parquet(path), key, dates)
    report = after.join(before.select(*dates, F.col("rows").alias("rows_before"), F.col("files").alias("files_before")), dates, "left").select(
        *dates, F.coalesce("rows_before", F.lit(0)).alias("rows_before"), F.col("rows").alias("rows_after"),
        F.coalesce("files_before", F.lit(0)).alias("files_before"), F.col("files").alias("files_after"))
    report.write.parquet(f"{run}/report")  # from here on no copy is needed; those of earlier runs stay until their owner removes them
    drop_folder(spark, f"{run}/rows")
    for copy in copies:
        finished = before.limit(0)
        finished.write.mode("overwrite").parquet(f"{copy.removesuffix('/rows')}/report")
    return spark.read.parquet(f"{run}/report")
