"""Different customers of any period, from small stored summaries of single days.

A summary is a HyperLogLog sketch: summaries of several days unite into that of the whole period, in
which a customer counts once. The sales are read once, when the days are summed up.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Size of a sketch as a power of two; the typical error is 0.8 percent.
SKETCH_BITS = 14


def daily_customers(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """``full_date`` and ``customers``, the summary of the day's customers, for each day with sales to known customers."""
    days = dates.where("full_date IS NOT NULL").select("date_id", "full_date")
    seen = sales.where("customer_id IS NOT NULL").select("customer_id", "date_id").join(days, "date_id")
    return seen.groupBy("full_date").agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))


def customers_between(daily: DataFrame, first: date, last: date) -> int:
    """About how many different customers bought from ``first`` to ``last``, both included."""
    period = daily.where(F.col("full_date").between(F.lit(first), F.lit(last)))
    return period.agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0] or 0


def period_customers(daily: DataFrame) -> DataFrame:
    """About how many different customers bought from the start of one month to the end of another, for all pairs of months with sales."""
    months = daily.groupBy(F.trunc("full_date", "month").alias("month")).agg(F.hll_union_agg("customers").alias("customers"))
    first = months.agg(F.min("month")).first()[0]
    # Each month is put into the periods that began by then, which grow month by month.
    begun = months.select("month", "customers", F.explode(F.sequence(F.lit(first), "month", F.expr("INTERVAL 1 MONTH"))).alias("first_month"))
    so_far = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = begun.select("first_month", F.col("month").alias("last_month"), F.hll_sketch_estimate(F.hll_union_agg("customers").over(so_far)).cast("double").alias("num_customers"))
    return counted.join(months.select(F.col("month").alias("first_month")), "first_month", "left_semi")
