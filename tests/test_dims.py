"""Dimension members found among many copies. Every row is made up for the test."""

from petstar.operators.dims import dedup_on_key
from petstar.schema import STORE
from tests.rows import raw_rows, sale


def test_copies_are_merged_before_rows_are_sorted(spark, scratch):
    rows = [sale(store_phone=p) for p in ("2", None, "1", "2")] + [sale(store=(None, "Oslo"), store_phone="3")] * 2
    raw_rows(spark, rows).write.parquet(f"{scratch}/raw")
    members = dedup_on_key(spark.read.parquet(f"{scratch}/raw"), STORE)
    assert {(r.store_name, r.store_phone) for r in members.collect()} == {("Paws", None), (None, "3")}
    plan = dedup_on_key(spark.read.parquet(f"{scratch}/raw"), STORE)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan[plan.rindex("Exchange"):]
