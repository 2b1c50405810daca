"""Readers for stored tables, in batch and as incremental streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch-read the Parquet table ``name`` kept in ``folder`` (a ``name.parquet`` file or folder)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Batch snapshot of a table, e.g. one a stream appends to.

    A folder written by a streaming file sink is read through its
    ``_spark_metadata`` commit log, so files of failed or uncommitted batches
    are never seen.  With ``fmt="delta"`` the Delta log plays that role.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a date-partitioned Parquet table from its root.

    ``schema`` names the partition columns (last) with the types wanted;
    their values come from the ``year=/month=/day=`` directory names.
    """
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def _located(spark: SparkSession, path: str):
    """A path as Hadoop sees it, and its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever file system it names."""
    hpath, fs = _located(spark, path)
    return fs.exists(hpath)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The folders in a folder; none if it isn't there."""
    hpath, fs = _located(spark, path)
    return [str(s.getPath().toString()) for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []


def drop_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; callers pass only ones that they made in the same run."""
    hpath, fs = _located(spark, path)
    fs.delete(hpath, True)


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A streaming file source reads folders; a single file becomes its folder plus a name filter."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
            return str(hpath.getParent().toString()), hpath.getName()
    except Exception:
        pass
    return path, None


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    ignore_changes: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Follow a table incrementally with a declared schema (no inference).

    New files are emitted once each.  With Delta, ``ignore_changes`` lets
    rewritten files be re-emitted instead of failing the query; downstream
    deduplication absorbs the repeats.  ``options`` go to the source as they
    are (for a file source e.g. ``maxFileAge`` or ``cleanSource``, which keep
    its seen-file log from growing for ever).
    """
    reader = spark.readStream.format(fmt).schema(schema).options(**(options or {}))
    if fmt == "delta" and ignore_changes:
        reader = reader.option("ignoreChanges", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, name = stream_location(spark, path)
    if name:
        reader = reader.option("pathGlobFilter", name)
    return reader.load(folder)
