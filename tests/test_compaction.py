"""Rewriting a stored table while a stream follows it, also when the rewrite stops halfway."""

import glob
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hand_messages import envelope
from tripline.operators import ingest
from tripline.schemas import BRONZE
from tripline.session import run_folder
from tripline.sources import compaction
from tripline.streaming.pipeline import DRAIN, run_until_done, start_silver


def _rows(spark, path):
    return sorted(map(str, spark.read.schema(BRONZE).parquet(path).select(*BRONZE.names).collect()))


def _land(spark, path, indices):
    """One small file per message, with two broker dates."""
    rows = ingest.with_date_parts(ingest.land_raw(envelope(spark, indices)).withColumn(
        "timestamp", F.col("timestamp") + F.make_interval(days=F.col("offset").cast("int") % 2)))
    rows.repartition(len(indices)).write.mode("append").partitionBy("year", "month", "day").parquet(path)


@pytest.fixture
def table(spark):
    """Messages 0 to 11, of which 3 to 6 were landed twice and 5 three times."""
    root = run_folder(spark, "test-compaction")
    for indices in (range(12), range(3, 7), [5]):
        _land(spark, f"{root}/bronze", list(indices))
    return root


def _silver(spark, root):
    run_until_done(start_silver(spark, f"{root}/bronze", f"{root}/silver", f"{root}/cp", DRAIN))
    return sorted((r.ride_id, r.timestamp) for r in spark.read.parquet(f"{root}/silver").collect())


def _expected(spark, root):
    clean = ingest.clean_events(spark.read.schema(BRONZE).parquet(f"{root}/bronze"))
    return sorted((r.ride_id, r.timestamp) for r in clean.collect())


def test_copies_and_small_files_go_and_the_stream_carries_on(spark, table):
    once = sorted(set(_rows(spark, f"{table}/bronze")))
    before = _silver(spark, table)
    report = compaction.compact_table(spark, f"{table}/bronze", f"{table}/runs").orderBy("day").collect()
    assert [(r.rows_before, r.rows_after, r.files_after) for r in report] == [(8, 6, 1), (9, 6, 1)]
    assert all(r.files_before > 1 for r in report)
    assert _rows(spark, f"{table}/bronze") == once
    assert _silver(spark, table) == before == _expected(spark, table)

    files = set(glob.glob(f"{table}/bronze/**/*.parquet", recursive=True))
    again = compaction.compact_table(spark, f"{table}/bronze", f"{table}/runs").collect()
    assert all(r.rows_before == r.rows_after and r.files_before == r.files_after == 1 for r in again)
    assert set(glob.glob(f"{table}/bronze/**/*.parquet", recursive=True)) == files


def test_a_batch_that_was_under_way_finds_its_rows_in_the_new_files(spark, table):
    expected = _silver(spark, table)
    _land(spark, f"{table}/bronze", [7, 8])
    _silver(spark, table)
    for name in ("1", ".1.crc"):
        if os.path.exists(f"{table}/cp/commits/{name}"):
            os.remove(f"{table}/cp/commits/{name}")  # as if the stream had stopped during its last batch
    compaction.compact_table(spark, f"{table}/bronze", f"{table}/runs")
    assert _silver(spark, table) == expected


@pytest.mark.parametrize("step", ["rows", "bronze", "lost day"])
def test_an_interrupted_run_loses_and_doubles_nothing(spark, table, monkeypatch, step):
    once, write = sorted(set(_rows(spark, f"{table}/bronze"))), DataFrameWriter.parquet

    def stops(self, path, *args, **kwargs):
        if path.endswith("/rows") and step == "rows" or path.endswith("/bronze") and step == "bronze":
            raise KeyboardInterrupt
        write(self, path, *args, **kwargs)
        if path.endswith("/bronze"):
            day = glob.glob(f"{path}/year=*/month=*/day=*")[0]
            os.rename(day, f"{table}/gone")  # as if the new files of a day had not arrived yet
            raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", stops)
        with pytest.raises(KeyboardInterrupt):
            compaction.compact_table(spark, f"{table}/bronze", f"{table}/runs")
    if step != "lost day":
        assert sorted(set(_rows(spark, f"{table}/bronze"))) == once
    _land(spark, f"{table}/bronze", [11])  # the table lives on before the next run
    report = compaction.compact_table(spark, f"{table}/bronze", f"{table}/runs")
    assert report.agg(F.sum("rows_after")).first()[0] == 12
    assert _rows(spark, f"{table}/bronze") == once
    assert compaction.unfinished_copies(spark, f"{table}/runs") == []
