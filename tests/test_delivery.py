"""A delivery is added once, wherever its first run stopped. Every record is made up for the test."""

import os

import pytest

from petstar.plans import etl
from petstar.schema import MART_TABLES, RAW_COLUMNS, STAR_TABLES
from petstar.sources import files
from petstar.sources.catalog import TableStore
from tests.rows import raw_rows, sale


def test_a_stopped_delivery_lands_once(spark, scratch, monkeypatch):
    delivered = os.path.join(scratch, "delivered")
    os.makedirs(delivered)
    for name, lines in (("a.csv", ["1" + "," * 49, "2" + "," * 49]), ("bad.csv", ["3,4"])):
        with open(os.path.join(delivered, name), "w") as f:
            f.write("\n".join([",".join(RAW_COLUMNS), *lines]) + "\n")
    store = TableStore(spark, "delivery_test", os.path.join(scratch, "target"))
    etl.run_etl(store.write("mock_data", raw_rows(spark, [sale(), sale(customer=("Bea", "Orr", "b@x.test"))])), store)
    # Each run stops one step later than the one before: at the log, the files set aside, the raw table, the star, the marts.
    for step, done in (("publish", 0), ("publish", 1), ("publish", 1), ("mark", 0), ("mark", 6), ("mark", 9)):
        real, calls = getattr(files, step), []

        def stop(*args):
            calls.append(args)
            if len(calls) > done:
                raise RuntimeError("stopped")
            real(*args)

        monkeypatch.setattr(files, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            etl.append_delivery(spark, delivered, store, "monday")
        monkeypatch.undo()
    for _ in range(2):
        counts = {r.table_name: (r.rows_before, r.rows_after) for r in etl.append_delivery(spark, delivered, store, "monday").collect()}
        assert set(counts) == {"mock_data", *STAR_TABLES}
        assert counts["mock_data"] == counts["fact_sales"] == (2, 4) and counts["dim_customer"] == (2, 3)
    assert [r.file_name for r in store.read("rejected_files").collect()] == ["bad.csv"]
    assert {t.table_name for t in store.tables().collect()} == {"mock_data", "deliveries", "rejected_files", *STAR_TABLES, *MART_TABLES}
