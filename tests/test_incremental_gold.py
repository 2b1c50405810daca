"""Gold tables after several deliveries equal those built at once, also when a delivery is interrupted or repeated."""

import pytest
from pyspark.sql import functions as F

from ride_rows import rows_of
from tripline.operators import marts
from tripline.plans import incremental_gold, tables
from tripline.session import run_folder


def _whole(silver):
    return {name: rows_of(df) for name, df in marts.build_gold(silver).items()}


def test_deliveries_add_up_whatever_their_split(spark, sf001, monkeypatch):
    silver, root = tables.silver(spark, sf001), run_folder(spark, "deliveries")
    part = F.pmod(F.xxhash64("ride_id", "timestamp"), F.lit(20))
    parts = [silver.where(part < 10), silver.where(part.between(10, 18)), silver.where((part == 19) & (F.col("day") == 20))]
    so_far = parts[0].limit(0)
    for number, events in enumerate(parts, 1):
        before = _whole(so_far)
        with monkeypatch.context() as patch:
            patch.setattr(incremental_gold, "_changes", None)  # stops a first attempt just before the version is complete
            with pytest.raises(TypeError):
                incremental_gold.apply_delivery(spark, events, root, number)
        if number > 1:
            assert {name: rows_of(df) for name, df in incremental_gold.read_gold(spark, root, number - 1).items()} == before
        changes = rows_of(incremental_gold.apply_delivery(spark, events, root, number))
        assert rows_of(incremental_gold.apply_delivery(spark, events, root, number)) == changes
        so_far = so_far.union(events)
        after = _whole(so_far)
        assert {name: rows_of(df) for name, df in incremental_gold.read_gold(spark, root, number).items()} == after

        def key(name, row):
            return "{}-{:02}-{:02}".format(*row[:3]) if name == "daily_cancellation_rate" else str(row[0])

        want = []
        for name in ("driver_performance", "hourly_demand", "daily_cancellation_rate", "driver_ratings"):
            old = {key(name, row): row for row in before[name]}
            want += [(name, key(name, row), "updated" if key(name, row) in old else "inserted")
                     for row in after[name] if old.get(key(name, row)) != row]
        assert changes == sorted(want, key=repr)


def test_a_failed_refresh_leaves_the_named_tables(spark, sf001, monkeypatch):
    silver, root = tables.silver(spark, sf001), run_folder(spark, "named-gold")
    tables.refresh_gold(spark, silver, root, database="switched_gold")
    rides = spark.table("switched_gold.completed_rides").count()
    written = tables.materialize

    def fails(df, path):
        if path.endswith("hourly_demand"):
            raise OSError("disk full")
        written(df, path)

    with monkeypatch.context() as patch:
        patch.setattr(tables, "materialize", fails)
        with pytest.raises(OSError):
            tables.refresh_gold(spark, silver.limit(10), root, database="switched_gold")
    assert spark.table("switched_gold.completed_rides").count() == rides > 0
    tables.refresh_gold(spark, silver.where("status <> 'completed'"), root, database="switched_gold")
    assert spark.table("switched_gold.completed_rides").count() == 0
