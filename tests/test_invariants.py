"""Laws that hold for any input, checked on the smallest given tables."""

import os

import pytest
from pyspark.sql import functions as F

from petstar import runs
from petstar.operators.checks import unresolved_keys
from petstar.operators.marts import REVENUE_COLUMN, build_marts
from petstar.operators.star import build_star, star_as_mart_input
from petstar.plans.concurrent import run_together
from petstar.schema import KEYED_DIMS
from petstar.sources.tables import read_raw


def _order(row):
    return tuple((v is None, v) for v in row)


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_star_laws(spark, small_dir):
    raw = read_raw(spark, small_dir)
    star = build_star(raw)
    assert star["fact_sales"].count() == raw.count()
    for spec in KEYED_DIMS:
        dim = star[spec.name]
        n = dim.count()
        assert raw.select(*spec.keys).distinct().count() == n
        ids = dim.agg(F.min(spec.id_col), F.max(spec.id_col), F.countDistinct(spec.id_col)).first()
        assert tuple(ids) == (0, n - 1, n)
        orphans = (star["fact_sales"].where(F.col(spec.id_col).isNotNull())
                   .join(dim, spec.id_col, "left_anti").count())
        assert orphans == 0


def test_every_mart_holds_the_whole_revenue(spark, small_dir):
    star = star_as_mart_input(build_star(read_raw(spark, small_dir)))
    total = star["sales"].agg(F.sum("sale_total_price")).first()[0]
    for name, mart in build_marts(star).items():
        got = mart.agg(F.sum(REVENUE_COLUMN[name])).first()[0]
        assert got == pytest.approx(total, rel=1e-9), name


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    def tables():
        star = build_star(read_raw(spark, small_dir).repartition(5))
        return {name: sorted((tuple(r) for r in df.collect()), key=_order)
                for name, df in star.items()}

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        first = tables()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        second = tables()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert first.keys() == second.keys()
    for name in first:
        assert first[name] == second[name], name


def test_run_twice_gives_the_same_counts(spark, small_dir):
    a = sorted(tuple(r) for r in runs.build_star(spark, small_dir).collect())
    b = sorted(tuple(r) for r in runs.build_star(spark, small_dir).collect())
    assert a == b


def test_concurrent_jobs_fail_fast():
    def boom():
        raise ValueError("stop")

    assert run_together({"a": lambda: 1, "b": lambda: 2}) == {"a": 1, "b": 2}
    with pytest.raises(ValueError):
        run_together({"a": lambda: 1, "b": boom})


def test_store_report_reads_two_sales_columns_and_aggregates_before_the_join(spark, small_dir):
    plan = runs.r4_2_sales_by_city(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    sales_scans = [line for line in plan.splitlines()
                   if "FileScan" in line and "star_sales.parquet" in line]
    assert sales_scans
    for line in sales_scans:
        read = line.split("FileScan parquet [", 1)[1].split("]", 1)[0]
        assert sorted(c.split("#")[0] for c in read.split(",")) == ["sale_total_price", "store_id"]
    # The sales are grouped by store id (a shuffle on that id alone) before the store join.
    shuffle_keys = [line.split("hashpartitioning(", 1)[1].split(")", 1)[0].rsplit(",", 1)[0]
                    for line in plan.splitlines() if "hashpartitioning(" in line]
    assert any(keys.startswith("store_id#") and "," not in keys for keys in shuffle_keys)


def test_unresolved_keys_are_the_null_ids_of_the_fact(spark, data_root):
    raw = read_raw(spark, os.path.join(data_root, "sf0.001"))
    raw = raw.withColumn("store_city", F.when(F.crc32("id") % 3 > 0, F.col("store_city")))
    fact = build_star(raw)["fact_sales"]
    found = {r.dimension: r.null_id_rows for r in unresolved_keys(raw).collect()}
    assert found == {d: fact.where(F.col(f"{d}_id").isNull()).count() for d in found}
    assert found["store"] > 0
