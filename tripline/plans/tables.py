"""Naming and storing the tables the jobs read and write."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators import marts
from tripline.schemas import BRONZE, ENVELOPE, SILVER
from tripline.session import run_folder
from tripline.sources.sinks import materialize
from tripline.sources.tables import load

MESSAGES = "ride_messages"
BRONZE_TABLE = "ride_bronze"
SILVER_TABLE = "ride_silver"
CHECK_SPECS = "check_specs"


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, MESSAGES).select(*[f.name for f in ENVELOPE.fields])


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, BRONZE_TABLE).select(*[f.name for f in BRONZE.fields])


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, SILVER_TABLE).select(*[f.name for f in SILVER.fields])


def check_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, CHECK_SPECS)


def gold_from_silver(spark: SparkSession, data_dir: str, label: str) -> dict[str, DataFrame]:
    """The six gold tables of the stored silver table, stored for one job and read back."""
    return store_gold(silver(spark, data_dir), run_folder(spark, label))


def register(spark: SparkSession, name: str, path: str, database: str | None = None) -> None:
    """Make a stored table readable by name.

    With ``database`` an external catalog table is created (or re-pointed at
    ``path``); otherwise a session view is defined over the files.
    """
    if database is None:
        spark.read.parquet(path).createOrReplaceTempView(name)
        return
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(f"{database}.{name}"):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {qualified}")
    else:
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")


def store_gold(silver_df: DataFrame, gold_root: str) -> dict[str, DataFrame]:
    """Rebuild the six gold tables in full under ``gold_root`` and return them as stored.

    The completed fact is written first and both driver tables are computed
    from the stored copy, so the fact is scanned from silver once.  The
    other five tables are independent, so their jobs are submitted together
    and share the cluster.  Each table is replaced by an overwrite, so
    repeating the refresh over the same silver leaves identical tables.
    """
    spark = silver_df.sparkSession
    paths = {name: f"{gold_root}/{name}" for name in marts.build_gold(silver_df)}
    materialize(marts.completed_rides(silver_df), paths["completed_rides"])
    stored_completed = spark.read.parquet(paths["completed_rides"])
    built = marts.build_gold(silver_df, completed=stored_completed)
    rest = [(df, paths[name]) for name, df in built.items() if name != "completed_rides"]
    with ThreadPoolExecutor(max_workers=len(rest)) as pool:
        for done in [pool.submit(materialize, df, path) for df, path in rest]:
            done.result()
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def refresh_gold(
    spark: SparkSession,
    silver_df: DataFrame,
    gold_root: str,
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Store the six gold tables (see ``store_gold``) and make them readable by name.

    With ``database`` the names last in that catalog database; without it
    they are views of this session.  Each refresh has a new folder under
    ``gold_root``, and the names are switched once all tables are complete:
    a refresh that fails leaves the former tables readable.  Folders of former
    refreshes stay until they are removed by hand.
    """
    folder = run_folder(spark, "refresh", gold_root)
    stored = store_gold(silver_df, folder)
    for name in stored:
        register(spark, name, f"{folder}/{name}", database)
    return stored


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table: table_name and row_count."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
