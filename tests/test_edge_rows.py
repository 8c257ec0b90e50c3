"""Hand-made raw rows with answers worked out by hand, one rule per test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from petstar.functions.convert import to_double, to_int, to_sale_date
from petstar.operators import marts as M
from petstar.operators import reports as R
from petstar.operators.dims import build_keyed_dim
from petstar.operators.star import build_star, star_as_mart_input
from petstar.schema import CUSTOMER, PRODUCT
from tests.rows import raw_rows, sale


def _marts(spark, rows):
    star = build_star(raw_rows(spark, rows))
    return star, M.build_marts(star_as_mart_input(star))


def test_dedup_keeps_one_whole_row(spark):
    rows = [sale(product_price="9.5", product_rating="1.0"),
            sale(product_price="8.5", product_rating="5.0")]
    dim = build_keyed_dim(raw_rows(spark, rows), PRODUCT).collect()
    assert len(dim) == 1
    assert (dim[0].product_price, dim[0].product_rating) == (8.5, 5.0)
    assert dim[0].product_id == 0


def test_null_key_part_gives_null_id_and_one_unreachable_member(spark):
    rows = [sale(customer=("Ann", "Lee", None)), sale(customer=("Ann", "Lee", None), total="5.00")]
    star, marts = _marts(spark, rows)
    assert star["dim_customer"].count() == 1
    ids = [r.customer_id for r in star["fact_sales"].collect()]
    assert ids == [None, None]
    got = marts["mart_customer_sales"].collect()
    assert [(r.customer_name, r.customer_country, r.num_purchases, r.total_spent) for r in got] \
        == [("", None, 2, 15.0)]


def test_namesakes_merge_in_the_customer_mart(spark):
    rows = [sale(customer=("Ann", "Lee", "a@x.test"), customer_country="NO"),
            sale(customer=("Ann", "Lee", "b@x.test"), customer_country="NO")]
    star, marts = _marts(spark, rows)
    assert star["dim_customer"].count() == 2
    got = marts["mart_customer_sales"].collect()
    assert [(r.customer_name, r.num_purchases) for r in got] == [("Ann Lee", 2)]


def test_reviews_count_once_per_sale(spark):
    rows = [sale(product_reviews="10") for _ in range(3)]
    _, marts = _marts(spark, rows)
    assert marts["mart_product_sales"].first().total_reviews == 30


def test_supplier_price_is_weighted_by_sales(spark):
    rows = [sale(product=("A", "Toys"), product_price="10") for _ in range(3)]
    rows.append(sale(product=("B", "Toys"), product_price="20"))
    _, marts = _marts(spark, rows)
    assert marts["mart_supplier_sales"].first().avg_product_price == pytest.approx(12.5)


def test_whole_number_rules(spark):
    texts = ["12.7", "abc", "", " 5 ", "-3.9", "1e3", "1,234", "99999999999", None, "+7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(to_int("t")).collect()]
    assert got == [12, None, None, 5, -3, None, None, None, None, 7]


def test_decimal_rules(spark):
    texts = ["12.50", " 3 ", "$12.50", "1,234.50", "1e3", "-0.5", ".5", "free", "", "1e400", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(to_double("t")).collect()]
    assert got == [12.5, 3.0, None, None, 1000.0, -0.5, 0.5, None, None, None, None]


def test_date_rules(spark):
    texts = ["5/7/2021", "05/07/2021", "2/30/2021", "5/17/21", "2021-05-07", " 5/7/2021",
             "13/45/2021", "2/29/2024", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(to_sale_date("t")).collect()]
    day = dt.date(2021, 5, 7)
    assert got == [day, day, None, None, None, None, None, dt.date(2024, 2, 29), None]


def test_null_ratings_sort_last_both_ways(spark):
    mart = spark.createDataFrame(
        [("a", "c", None, 1), ("b", "c", 1.0, 1), ("d", "c", 5.0, 1)],
        "product_name string, product_category string, avg_rating double, total_reviews bigint")
    assert [r.avg_rating for r in R.worst_rated(mart).collect()] == [1.0, 5.0, None]
    assert [r.avg_rating for r in R.best_rated(mart).collect()] == [5.0, 1.0, None]


def test_top_ten_ties_break_by_key(spark):
    mart = spark.createDataFrame(
        [(f"p{i:02d}", "c", 7) for i in reversed(range(11))],
        "product_name string, product_category string, total_quantity_sold bigint")
    names = [r.product_name for r in R.top_products(mart).collect()]
    assert names == [f"p{i:02d}" for i in range(10)]


def test_correlation_is_null_without_variance(spark):
    schema = "avg_rating double, total_quantity_sold bigint"
    one = spark.createDataFrame([(4.0, 3)], schema)
    flat = spark.createDataFrame([(4.0, 3), (4.0, 9)], schema)
    line = spark.createDataFrame([(1.0, 1), (2.0, 2), (None, 5)], schema)
    assert R.rating_sales_corr(one).first()[0] is None
    assert R.rating_sales_corr(flat).first()[0] is None
    assert R.rating_sales_corr(line).first()[0] == pytest.approx(1.0)


def test_fact_keeps_every_raw_row_and_resolves_ids(spark):
    rows = [sale(), sale(), sale(customer=("Bo", None, "b@x.test")), sale(date="2/30/2021"),
            sale(product=("bone", "Toys")), sale(product=("Bone ", "Toys"))]
    star = build_star(raw_rows(spark, rows))
    fact = star["fact_sales"].collect()
    assert len(fact) == len(rows)
    products = {r.product_id: r.product_name for r in star["dim_product"].collect()}
    assert sorted(products.values()) == ["Bone", "Bone ", "bone"]
    assert [products[r.product_id] for r in fact] == ["Bone", "Bone", "Bone", "Bone", "bone", "Bone "]
    assert [r.customer_id is None for r in fact] == [False, False, True, False, False, False]
    assert [r.date_id is None for r in fact] == [False, False, False, True, False, False]
    dates = star["dim_date"].orderBy(F.col("full_date").asc_nulls_first()).collect()
    assert [(d.full_date, d.date_id) for d in dates] == [(None, 0), (dt.date(2021, 5, 7), 1)]
    assert (dates[1].day, dates[1].month, dates[1].year, dates[1].quarter) == (7, 5, 2021, 2)


def test_ids_are_dense_ranks_of_the_key(spark):
    keys = [("b", "x", "1"), ("a", "y", "2"), (None, "z", "3"), ("a", "x", None), ("a", "x", "0")]
    rows = [sale(customer=k) for k in keys] + [sale(customer=keys[0])]
    dim = build_keyed_dim(raw_rows(spark, rows), CUSTOMER).collect()
    ranked = sorted(dim, key=lambda r: r.customer_id)
    assert [r.customer_id for r in ranked] == list(range(5))
    firsts = [(r.customer_first_name, r.customer_last_name, r.customer_email) for r in ranked]
    assert firsts == [(None, "z", "3"), ("a", "x", None), ("a", "x", "0"), ("a", "y", "2"),
                      ("b", "x", "1")]
