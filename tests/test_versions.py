"""Versions of dimension members. Every row is made up for the test."""

import datetime

from petstar.operators import versions
from petstar.plans import etl
from petstar.schema import STORE
from petstar.sources.catalog import TableStore
from tests.rows import raw_rows, sale


def test_sales_point_at_the_version_of_their_day(spark, scratch):
    phones = {"1/1/2021": "1", "1/2/2021": "1", "1/5/2021": None, "1/6/2021": "1", "1/9/2021": "1"}
    rows = [sale(date=d, store_phone=p, store=(s, "Oslo")) for d, p in phones.items() for s in ("Paws", "Claws")]
    rows += [sale(date="1/5/2021", store_phone="2"), sale(date="bad"), sale(store=("Paws", None))]
    store = TableStore(spark, "versions_of_days", scratch)
    etl.write_star_with_history(raw_rows(spark, rows), store)
    day = lambda n: datetime.date(2021, 1, n)
    got = {(r.store_name, r.valid_from): r for r in store.read("dim_store").collect()}
    for name in ("Paws", "Claws"):
        found = [(r.valid_from, r.valid_to, r.store_phone, r.num_sales) for r in sorted((r for r in got.values() if r.store_name == name), key=lambda r: r.valid_from)]
        assert found == [(day(1), day(4), "1", 2), (day(5), day(5), None, 2 if name == "Paws" else 1), (day(6), None, "1", 2)]
    ids = {r.store_id: r for r in got.values()}
    sales = store.read("fact_sales").collect()
    assert len(ids) == 6 and len(sales) == len(rows) and sum(r.store_id is None for r in sales) == 2
    assert all(ids[r.store_id].valid_from <= r.day <= (ids[r.store_id].valid_to or r.day) for r in sales if r.store_id is not None)


def test_rows_are_dealt_out_before_they_are_sorted(spark, scratch):
    raw_rows(spark, [sale()]).write.parquet(f"{scratch}/raw")
    days = versions.member_days(spark.read.parquet(f"{scratch}/raw"), STORE, 7)
    plan = days._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.rindex("Exchange"):]
    assert "Sort" not in below and "Scan parquet" in below
    # A number given is kept, where Spark would otherwise join small parts into large ones.
    assert days.rdd.getNumPartitions() == 7 and plan.count("Exchange hashpartitioning") == 2
