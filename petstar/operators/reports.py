"""The nineteen analyst reports over the marts.

Top-k reports sort by their measure with nulls last and break ties by the
mart's key (ascending, nulls last), so results repeat exactly from run to run;
``orderBy(...).limit(k)`` plans as a per-task top-k merged on one task
(TakeOrderedAndProject), never a full sort. Roll-ups group the already small
marts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.functions.totals import CORR_DECIMALS, stable_sum, sum_sql

_PRODUCT_KEY = ("product_name", "product_category")
_CUSTOMER_KEY = ("customer_name", "customer_country")
_STORE_KEY = ("store_name", "store_city", "store_country")
_SUPPLIER_KEY = ("supplier_name", "supplier_country")


def _asc(cols) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def _top(df: DataFrame, measure: str, key, k: int, cols, descending: bool = True) -> DataFrame:
    m = F.col(measure).desc_nulls_last() if descending else F.col(measure).asc_nulls_last()
    return df.orderBy(m, *_asc(key)).limit(k).select(*cols)


def _sorted(df: DataFrame, measure: str, key, cols) -> DataFrame:
    return df.orderBy(F.col(measure).desc_nulls_last(), *_asc(key)).select(*cols)


# Product sales mart.
def top_products(mart: DataFrame) -> DataFrame:
    return _top(mart, "total_quantity_sold", _PRODUCT_KEY, 10,
                ["product_name", "product_category", "total_quantity_sold"])


def category_revenue(mart: DataFrame) -> DataFrame:
    return (mart.groupBy("product_category").agg(stable_sum("total_revenue").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_category").asc_nulls_last()))


def product_ratings(mart: DataFrame) -> DataFrame:
    return _sorted(mart, "avg_rating", _PRODUCT_KEY,
                   ["product_name", "product_category", "avg_rating", "total_reviews"])


# Customer sales mart.
def top_customers(mart: DataFrame) -> DataFrame:
    return _top(mart, "total_spent", _CUSTOMER_KEY, 10,
                ["customer_name", "customer_country", "total_spent"])


def customers_by_country(mart: DataFrame) -> DataFrame:
    return (mart.groupBy("customer_country")
            .agg(F.count(F.lit(1)).alias("num_customers"),
                 stable_sum("total_spent").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc_nulls_last(),
                     F.col("customer_country").asc_nulls_last()))


def customer_avg_check(mart: DataFrame) -> DataFrame:
    return _sorted(mart, "avg_check", _CUSTOMER_KEY,
                   ["customer_name", "customer_country", "avg_check"])


# Time sales mart.
def monthly_trend(mart: DataFrame) -> DataFrame:
    return mart.orderBy(*_asc(("year", "month"))).select(
        "year", "month", "total_sales", "num_orders")


def yearly_trend(mart: DataFrame) -> DataFrame:
    return (mart.groupBy("year")
            .agg(stable_sum("total_sales").alias("year_revenue"),
                 F.sum("num_orders").alias("year_orders"))
            .orderBy(F.col("year").asc_nulls_last()))


def avg_order_size(mart: DataFrame) -> DataFrame:
    return mart.orderBy(*_asc(("year", "month"))).select("year", "month", "avg_order_size")


# Store sales mart.
def top_stores(mart: DataFrame) -> DataFrame:
    return _top(mart, "total_revenue", _STORE_KEY, 5,
                ["store_name", "store_city", "store_country", "total_revenue"])


def sales_by_city(mart: DataFrame) -> DataFrame:
    return (mart.groupBy("store_country", "store_city")
            .agg(stable_sum("total_revenue").alias("revenue"), F.sum("num_sales").alias("sales"))
            .orderBy(F.col("revenue").desc_nulls_last(),
                     *_asc(("store_country", "store_city"))))


def store_avg_check(mart: DataFrame) -> DataFrame:
    return _sorted(mart, "avg_check", _STORE_KEY, ["store_name", "store_city", "avg_check"])


# Supplier sales mart.
def top_suppliers(mart: DataFrame) -> DataFrame:
    return _top(mart, "total_revenue", _SUPPLIER_KEY, 5,
                ["supplier_name", "supplier_country", "total_revenue"])


def supplier_avg_price(mart: DataFrame) -> DataFrame:
    return _sorted(mart, "avg_product_price", _SUPPLIER_KEY,
                   ["supplier_name", "supplier_country", "avg_product_price"])


def sales_by_supplier_country(mart: DataFrame) -> DataFrame:
    return (mart.groupBy("supplier_country")
            .agg(stable_sum("total_revenue").alias("revenue"),
                 F.count(F.lit(1)).alias("num_suppliers"))
            .orderBy(F.col("revenue").desc_nulls_last(),
                     F.col("supplier_country").asc_nulls_last()))


# Product quality mart.
def best_rated(mart: DataFrame) -> DataFrame:
    return _top(mart, "avg_rating", _PRODUCT_KEY, 10,
                ["product_name", "product_category", "avg_rating", "total_reviews"])


def worst_rated(mart: DataFrame) -> DataFrame:
    return _top(mart, "avg_rating", _PRODUCT_KEY, 10,
                ["product_name", "product_category", "avg_rating", "total_reviews"],
                descending=False)


def rating_sales_corr(mart: DataFrame) -> DataFrame:
    """Pearson correlation over mart rows with both values; null for < 2 rows or no variance.

    Stated as covariance over the root of the variance product with a
    null-on-zero division, because ``corr`` raises on a zero variance when ANSI
    mode is on.
    """
    pairs = mart.where(F.col("avg_rating").isNotNull()
                       & F.col("total_quantity_sold").isNotNull())
    x, y = F.col("avg_rating"), F.col("total_quantity_sold").cast("double")
    r = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    clipped = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)), CORR_DECIMALS)
    # greatest/least skip nulls, so a null correlation must be kept null explicitly.
    return pairs.agg(F.when(r.isNotNull() & ~F.isnan(r), clipped).alias("rating_vs_sales_corr"))


def most_reviewed(mart: DataFrame) -> DataFrame:
    return _top(mart, "total_reviews", _PRODUCT_KEY, 10,
                ["product_name", "product_category", "total_reviews", "avg_rating"])


# Report name -> (mart it reads, report function), in analyst order.
REPORTS = {
    "r1_1_top_products": ("mart_product_sales", top_products),
    "r1_2_category_revenue": ("mart_product_sales", category_revenue),
    "r1_3_product_ratings": ("mart_product_sales", product_ratings),
    "r2_1_top_customers": ("mart_customer_sales", top_customers),
    "r2_2_customers_by_country": ("mart_customer_sales", customers_by_country),
    "r2_3_customer_avg_check": ("mart_customer_sales", customer_avg_check),
    "r3_1_monthly_trend": ("mart_time_sales", monthly_trend),
    "r3_2_yearly_trend": ("mart_time_sales", yearly_trend),
    "r3_3_avg_order_size": ("mart_time_sales", avg_order_size),
    "r4_1_top_stores": ("mart_store_sales", top_stores),
    "r4_2_sales_by_city": ("mart_store_sales", sales_by_city),
    "r4_3_store_avg_check": ("mart_store_sales", store_avg_check),
    "r5_1_top_suppliers": ("mart_supplier_sales", top_suppliers),
    "r5_2_supplier_avg_price": ("mart_supplier_sales", supplier_avg_price),
    "r5_3_sales_by_supplier_country": ("mart_supplier_sales", sales_by_supplier_country),
    "r6_1_best_rated": ("mart_product_quality", best_rated),
    "r6_2_worst_rated": ("mart_product_quality", worst_rated),
    "r6_3_rating_sales_corr": ("mart_product_quality", rating_sales_corr),
    "r6_4_most_reviewed": ("mart_product_quality", most_reviewed),
}


# Reference SQL of each report over its mart, the mart given as a view named ``mart``.
REPORT_SQL_OVER_MART = {
    "r1_1_top_products":
        "SELECT product_name, product_category, total_quantity_sold FROM mart "
        "ORDER BY total_quantity_sold DESC NULLS LAST, product_name ASC NULLS LAST, "
        "product_category ASC NULLS LAST LIMIT 10",
    "r1_2_category_revenue":
        f"SELECT product_category, {sum_sql('total_revenue')} AS revenue FROM mart GROUP BY 1 "
        "ORDER BY revenue DESC NULLS LAST, product_category ASC NULLS LAST",
    "r1_3_product_ratings":
        "SELECT product_name, product_category, avg_rating, total_reviews FROM mart "
        "ORDER BY avg_rating DESC NULLS LAST, product_name ASC NULLS LAST, "
        "product_category ASC NULLS LAST",
    "r2_1_top_customers":
        "SELECT customer_name, customer_country, total_spent FROM mart "
        "ORDER BY total_spent DESC NULLS LAST, customer_name ASC NULLS LAST, "
        "customer_country ASC NULLS LAST LIMIT 10",
    "r2_2_customers_by_country":
        "SELECT customer_country, COUNT(*) AS num_customers, "
        f"{sum_sql('total_spent')} AS total_revenue "
        "FROM mart GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST, "
        "customer_country ASC NULLS LAST",
    "r2_3_customer_avg_check":
        "SELECT customer_name, customer_country, avg_check FROM mart "
        "ORDER BY avg_check DESC NULLS LAST, customer_name ASC NULLS LAST, "
        "customer_country ASC NULLS LAST",
    "r3_1_monthly_trend":
        "SELECT year, month, total_sales, num_orders FROM mart "
        "ORDER BY year ASC NULLS LAST, month ASC NULLS LAST",
    "r3_2_yearly_trend":
        f"SELECT year, {sum_sql('total_sales')} AS year_revenue, CAST(SUM(num_orders) AS BIGINT) "
        "AS year_orders FROM mart GROUP BY 1 ORDER BY year ASC NULLS LAST",
    "r3_3_avg_order_size":
        "SELECT year, month, avg_order_size FROM mart "
        "ORDER BY year ASC NULLS LAST, month ASC NULLS LAST",
    "r4_1_top_stores":
        "SELECT store_name, store_city, store_country, total_revenue FROM mart "
        "ORDER BY total_revenue DESC NULLS LAST, store_name ASC NULLS LAST, "
        "store_city ASC NULLS LAST, store_country ASC NULLS LAST LIMIT 5",
    "r4_2_sales_by_city":
        f"SELECT store_country, store_city, {sum_sql('total_revenue')} AS revenue, "
        "CAST(SUM(num_sales) AS BIGINT) AS sales FROM mart GROUP BY 1, 2 "
        "ORDER BY revenue DESC NULLS LAST, store_country ASC NULLS LAST, "
        "store_city ASC NULLS LAST",
    "r4_3_store_avg_check":
        "SELECT store_name, store_city, avg_check FROM mart "
        "ORDER BY avg_check DESC NULLS LAST, store_name ASC NULLS LAST, "
        "store_city ASC NULLS LAST, store_country ASC NULLS LAST",
    "r5_1_top_suppliers":
        "SELECT supplier_name, supplier_country, total_revenue FROM mart "
        "ORDER BY total_revenue DESC NULLS LAST, supplier_name ASC NULLS LAST, "
        "supplier_country ASC NULLS LAST LIMIT 5",
    "r5_2_supplier_avg_price":
        "SELECT supplier_name, supplier_country, avg_product_price FROM mart "
        "ORDER BY avg_product_price DESC NULLS LAST, supplier_name ASC NULLS LAST, "
        "supplier_country ASC NULLS LAST",
    "r5_3_sales_by_supplier_country":
        f"SELECT supplier_country, {sum_sql('total_revenue')} AS revenue, COUNT(*) AS num_suppliers "
        "FROM mart GROUP BY 1 ORDER BY revenue DESC NULLS LAST, supplier_country ASC NULLS LAST",
    "r6_1_best_rated":
        "SELECT product_name, product_category, avg_rating, total_reviews FROM mart "
        "ORDER BY avg_rating DESC NULLS LAST, product_name ASC NULLS LAST, "
        "product_category ASC NULLS LAST LIMIT 10",
    "r6_2_worst_rated":
        "SELECT product_name, product_category, avg_rating, total_reviews FROM mart "
        "ORDER BY avg_rating ASC NULLS LAST, product_name ASC NULLS LAST, "
        "product_category ASC NULLS LAST LIMIT 10",
    "r6_3_rating_sales_corr":
        "SELECT CASE WHEN COUNT(*) >= 2 AND stddev_pop(avg_rating) > 0 "
        "AND stddev_pop(total_quantity_sold) > 0 "
        "THEN ROUND(greatest(-1.0, least(1.0, corr(avg_rating, total_quantity_sold))), "
        f"{CORR_DECIMALS}) END "
        "AS rating_vs_sales_corr FROM mart "
        "WHERE avg_rating IS NOT NULL AND total_quantity_sold IS NOT NULL",
    "r6_4_most_reviewed":
        "SELECT product_name, product_category, total_reviews, avg_rating FROM mart "
        "ORDER BY total_reviews DESC NULLS LAST, product_name ASC NULLS LAST, "
        "product_category ASC NULLS LAST LIMIT 10",
}


def report_sql(name: str) -> str:
    """Reference SQL of report ``name`` over the star snapshot tables ``star_*``."""
    from petstar.operators.marts import MART_SQL

    mart_name, _ = REPORTS[name]
    return f"WITH mart AS ({MART_SQL[mart_name]}) {REPORT_SQL_OVER_MART[name]}"
