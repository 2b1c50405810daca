"""Intermediate tables in the shared folder, so that a lost executor loses no step and lineage stays short."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripline.session import run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet into a new shared folder and read it back.

    The size of the files is then known to the planner, which broadcasts a
    side of a join only below its own threshold.  The folder is removed when
    the application ends.
    """
    spark = df.sparkSession
    folder = run_folder(spark, label)
    df.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)
