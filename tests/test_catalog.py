"""Jobs can run again into the same target. Every row is made up for the test."""

import os

import pytest

from petstar import runs
from petstar.sources import files
from petstar.sources.catalog import TableStore
from tests.rows import raw_rows, sale


def _forget(spark, database):
    """Take the database's tables out of the catalog, as a new session without a metastore finds it."""
    for table in spark.catalog.listTables(database):
        spark.sql(f"DROP TABLE {database}.{table.name}")


def test_another_session_replaces_the_same_tables(spark, scratch):
    store = TableStore(spark, "again", scratch)
    for n in range(1, 6):
        assert store.write("t", spark.range(n)).count() == n
        _forget(spark, "again")
        store = TableStore(spark, "again", scratch)
        assert store.read("t").count() == n and store.tables().count() == 1
    assert store.write("t", store.read("t").where("id > 0")).count() == 4
    assert store.write("t", spark.range(2).selectExpr("id", "'x' AS more")).columns == ["id", "more"]
    assert sorted(os.listdir(f"{scratch}/t")) == ["_versions", "a", "b"]


def test_a_stop_leaves_the_old_table_readable(spark, scratch, monkeypatch):
    store = TableStore(spark, "stopped", scratch)
    store.write("t", spark.range(3))
    for step in ("mark", "publish"):
        monkeypatch.setattr(files, step, lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.write("t", spark.range(9)) if step == "mark" else store.append("t", spark.range(9), "x")
        monkeypatch.undo()
        assert store.read("t").count() == 3
        _forget(spark, "stopped")
        store = TableStore(spark, "stopped", scratch)
        assert store.read("t").count() == 3
    assert store.write("t", spark.range(4)).count() == 4


def test_a_batch_is_added_once(spark, scratch):
    store = TableStore(spark, "grown", scratch)
    store.write("t", spark.range(3))
    for _ in range(2):
        assert store.append("t", spark.range(2), "monday").count() == 5
    assert store.append("t", spark.range(0), "tuesday").count() == 5
    assert store.holds("t", "monday") and not store.holds("t", "friday") and not store.holds("u")
    assert store.write("t", store.read("t")).count() == 5
    assert store.write("t", spark.range(1)).count() == 1


def test_dimensions_follow_the_raw_table(spark, scratch):
    for sellers in (3, 1):
        rows = [sale(seller=(f"s{i}", "x", "y")) for i in range(sellers)]
        raw_rows(spark, rows).write.mode("overwrite").parquet(f"{scratch}/mock_data.parquet")
        assert runs.dim_seller(spark, scratch).count() == sellers


def test_files_hold_few_enough_rows_to_be_shared(spark, scratch):
    store = TableStore(spark, "shared_files", scratch)
    store.rows_per_file = 10
    store.write("t", spark.range(35).coalesce(1))
    table = store.append("t", spark.range(15).coalesce(1), "more")
    assert table.count() == 50 and len(table.inputFiles()) == 6
