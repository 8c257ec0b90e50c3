"""How sales develop over time: returning customers, sellers by quarter, listed prices.

Sales are first added up per pair of ids, inside each task and before any shuffle, so the
calendar is joined to these totals and a busy seller or customer is few rows by then. Sales
without a customer or seller, or without a known date, belong to no period and are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petstar.functions.convert import to_double, to_int, to_sale_date
from petstar.functions.sql_text import date_sql, double_sql, int_sql
from petstar.functions.totals import stable, stable_sum, sum_sql


def _per_period(sales: DataFrame, date: DataFrame, member: str, period: str) -> DataFrame:
    """Revenue and sales rows of each ``member`` id in each month or quarter (``start``, its first day)."""
    per_day = sales.where(F.col(member).isNotNull() & F.col("date_id").isNotNull()).groupBy(member, "date_id").agg(
        F.sum("sale_total_price").alias("revenue"), F.count(F.lit(1)).alias("num_sales"))
    days = date.where("full_date is not null").select("date_id", F.trunc("full_date", period).alias("start"))
    return per_day.join(days, "date_id").groupBy(member, "start").agg(
        F.sum("revenue").alias("revenue"), F.sum("num_sales").alias("num_sales"))


def customer_retention(sales: DataFrame, date: DataFrame) -> DataFrame:
    """Per month of first purchase, the customers and revenue of that month and each later one."""
    monthly = _per_period(sales, date, "customer_id", "month")
    first = F.min("start").over(Window.partitionBy("customer_id"))
    later = (F.year("start") - F.year("cohort_month")) * 12 + F.month("start") - F.month("cohort_month")
    found = (monthly.withColumn("cohort_month", first).groupBy("cohort_month", later.cast("int").alias("months_since"))
             .agg(F.count(F.lit(1)).alias("customers"), stable_sum("revenue").alias("revenue")))
    # Every customer of a cohort buys in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return found.select("cohort_month", "months_since", size.alias("cohort_size"), "customers", "revenue")


def seller_quarter_sales(sales: DataFrame, seller: DataFrame, date: DataFrame) -> DataFrame:
    """Revenue of each seller per quarter, its share of the quarter, and the revenue of the quarter before."""
    quarterly = _per_period(sales, date, "seller_id", "quarter")
    totals = quarterly.groupBy("start").agg(stable_sum("revenue").alias("total"))
    in_order = Window.partitionBy("seller_id").orderBy("start")
    follows = F.lag("start").over(in_order) == F.add_months("start", -3)
    names = seller.select("seller_id", "seller_first_name", "seller_last_name")
    return (quarterly.withColumn("revenue", stable(F.col("revenue")))
            .withColumn("previous_revenue", F.when(follows, F.lag("revenue").over(in_order)))
            .join(totals, "start").join(names, "seller_id", "left")
            .select("seller_id", F.col("start").alias("quarter_start"), "seller_first_name", "seller_last_name", "revenue",
                    "num_sales", F.try_divide("revenue", "total").alias("revenue_share"), "previous_revenue"))


def product_price_history(raw: DataFrame) -> DataFrame:
    """Every price a product was sold at, with the first and last day, the sales and the quantity sold."""
    return (raw.select("product_name", "product_category", to_double("product_price").alias("product_price"),
                       to_sale_date("sale_date").alias("day"), to_int("sale_quantity").alias("quantity"))
            .where("product_price is not null")
            .groupBy("product_name", "product_category", "product_price")
            .agg(F.min("day").alias("first_date"), F.max("day").alias("last_date"),
                 F.count(F.lit(1)).alias("num_sales"), F.sum("quantity").alias("quantity_sold")))


# Reference SQL over the star snapshot and the raw table.
CUSTOMER_RETENTION_SQL = f"""
WITH dated AS (
    SELECT customer_id, CAST(date_trunc('month', full_date) AS DATE) AS m, sale_total_price AS price
    FROM star_sales JOIN star_date USING (date_id) WHERE customer_id IS NOT NULL AND full_date IS NOT NULL),
cohorts AS (SELECT customer_id, MIN(m) AS cohort_month FROM dated GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, ANY_VALUE(cohort_size) AS cohort_size,
    COUNT(DISTINCT customer_id) AS customers, {sum_sql('price')} AS revenue
FROM dated JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2"""

SELLER_QUARTER_SALES_SQL = f"""
WITH q AS (
    SELECT seller_id, CAST(date_trunc('quarter', full_date) AS DATE) AS quarter_start,
        {sum_sql('sale_total_price')} AS revenue, COUNT(*) AS num_sales
    FROM star_sales JOIN star_date USING (date_id) WHERE seller_id IS NOT NULL AND full_date IS NOT NULL GROUP BY 1, 2),
t AS (SELECT quarter_start, {sum_sql('revenue')} AS total FROM q GROUP BY 1)
SELECT q.seller_id, q.quarter_start, s.seller_first_name, s.seller_last_name, q.revenue, q.num_sales,
    q.revenue / NULLIF(t.total, 0) AS revenue_share, p.revenue AS previous_revenue
FROM q JOIN t USING (quarter_start) LEFT JOIN star_seller s ON s.seller_id = q.seller_id
LEFT JOIN q p ON p.seller_id = q.seller_id AND p.quarter_start = q.quarter_start - INTERVAL 3 MONTH"""

PRODUCT_PRICE_HISTORY_SQL = f"""
SELECT product_name, product_category, {double_sql('product_price')} AS product_price,
    MIN({date_sql('sale_date')}) AS first_date, MAX({date_sql('sale_date')}) AS last_date, COUNT(*) AS num_sales,
    CAST(SUM({int_sql('sale_quantity')}) AS BIGINT) AS quantity_sold
FROM mock_data WHERE {double_sql('product_price')} IS NOT NULL GROUP BY 1, 2, 3"""
