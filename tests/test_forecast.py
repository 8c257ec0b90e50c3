"""Forecasts of monthly quantities. Every sale is made up for the test."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from petstar.operators import forecast
from petstar.sources.tables import read_star


def _tables(spark, sales):
    """Sales of (product, month from 0, quantity), on the first days of months."""
    dates = spark.createDataFrame([(m, datetime.date(2020 + m // 12, m % 12 + 1, 1)) for m in range(40)] + [(99, None)], "date_id long, full_date date")
    return spark.createDataFrame(sales, "product_id long, date_id long, sale_quantity int"), dates


def test_a_rising_product_is_forecast_from_its_latest_months(spark):
    sales = [(1, m, m * m) for m in range(20)] + [(1, 20, 5), (2, 20, 9), (3, 0, None), (None, 3, 5), (3, None, 5), (3, 99, 5)]
    latest, following = forecast.latest_and_next(forecast.monthly_quantities(*_tables(spark, sales)))
    got = {r.product_id: (r.forecast_quantity, r.actual_quantity) for r in latest.collect()}
    assert set(got) == {1, 3} and got[3] == (0.0, 0)
    assert got[1][0] > 2 * sum(m * m for m in range(20)) / 20 and got[1][1] == 5
    assert {r.product_id for r in following.collect()} == {1, 2, 3}


def test_few_months_and_no_sales(spark):
    for sales, known, later in (([], 0, 0), ([(1, 5, 2)], 0, 1), ([(1, 5, 2), (1, 8, 4)], 1, 1)):
        latest, following = forecast.latest_and_next(forecast.monthly_quantities(*_tables(spark, sales)))
        assert (latest.count(), following.count()) == (known, later)
    assert latest.first().forecast_quantity == pytest.approx(2 / 3, rel=0.9)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_as_good_as_the_mean_and_blind_to_the_month_itself(spark, data_root, size):
    star = read_star(spark, os.path.join(data_root, size))
    monthly = forecast.monthly_quantities(star["sales"], star["date"]).persist()
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    latest, _ = forecast.latest_and_next(monthly)
    means = monthly.where(F.col("month") < last).groupBy("product_id").agg((F.sum("quantity") / (last - first)).alias("mean"))
    ours, plain = latest.join(means, "product_id").agg(
        F.sum(F.abs(F.col("forecast_quantity") - F.col("actual_quantity"))), F.sum(F.abs(F.col("mean") - F.col("actual_quantity")))).first()
    assert 0 < ours <= 1.1 * plain
    other, _ = forecast.latest_and_next(monthly.withColumn("quantity", F.when(F.col("month") == last, 7777).otherwise(F.col("quantity"))))
    want = {r.product_id: r.forecast_quantity for r in latest.collect()}
    assert {r.product_id: r.forecast_quantity for r in other.collect()} == pytest.approx(want, rel=1e-12)
    monthly.unpersist()
