"""Copies compared and mended, and customers erased. Every row and address is made up for the test."""

import glob
import random
import uuid

import pyarrow.parquet as pq

from petstar.operators import erasure
from petstar.plans import etl
from petstar.sources.catalog import TableStore
from tests.rows import raw_rows, sale

PROPS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_erased_customers_are_in_no_file(spark, scratch):
    ann, bo = ("Ann", "Lee", " Ann@X.test\t"), ("Bo", "Dal", "bo@x.test")
    rows = [sale(customer=ann, customer_age="7"), sale(customer=ann, customer_age="7"), sale(customer=bo), sale(customer=("C", "D", None)), sale(customer=("E", "F", " "))]
    store = TableStore(spark, "erasing", scratch)
    etl.run_etl(store.write("mock_data", raw_rows(spark, rows)), store)
    store.write("set_aside", raw_rows(spark, rows[:1]))
    requests = spark.createDataFrame([("aNN@x.test",), ("",), (None,)], "customer_email string")
    for _ in range(2):
        got = etl.erase_customers(store, requests).collect()
        assert sorted((r.customer_first_name or "", r.customer_age, r.sale_total_price) for r in got) == [
            ("", None, "10.00"), ("", None, "10.00"), ("Bo", None, "10.00"), ("C", None, "10.00"), ("E", None, "10.00")]
        assert store.read("fact_sales").count() == 5 and store.read("mart_time_sales").first().total_sales == 50
    texts = [str(pq.ParquetFile(f).read().to_pylist()) for f in glob.glob(f"{scratch}/**/*.parquet", recursive=True)]
    assert any("bo@x.test" in t for t in texts) and not any("ann@x.test" in t.lower() for t in texts)


def test_rows_stay_where_they_are_while_few_customers_are_erased(spark):
    rows = raw_rows(spark, [sale(customer=("Bo", "Dal", "bo@x.test"))])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table asked for requests were large
    try:
        plan = erasure.erase_customers(rows, rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
