"""The six aggregated data marts over the star.

Each mart is defined over sales enriched with one dimension, grouped by
attributes of that dimension. Sums and counts are additive, so the sales are
first aggregated by dimension id (map-side partial aggregation, then a shuffle
of at most one row per id and task), the small per-id result is joined to the
dimension, and the joined rows are grouped again by the mart's key. The large
sales table is never shuffled or broadcast against, and a hot id (one product
on a tenth of the sales) is already one row per task before the shuffle.

Means weighted by sales are carried as (sum of value x sales, sales with a
value); a dimension value that is constant per id, such as a product's rating,
thus weighs by its number of sales exactly as a mean over enriched rows does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.functions.totals import avg_sql, mean_of, stable_sum, sum_sql


def _mean(weighted_sum: Column, weight: Column) -> Column:
    """Weighted mean over groups (rounded total over weight); null when no row had a value."""
    return mean_of(F.sum(weighted_sum), F.sum(weight))


def _weighted_mean(value: Column, n: Column) -> Column:
    """Mean of ``value`` repeated ``n`` times per row; exactly the value when all agree."""
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(
        _mean(value * n, F.when(value.isNotNull(), n)))


def _per_id(sales: DataFrame, *ids: str) -> DataFrame:
    """Totals of the sales of each combination of ``ids``; such totals themselves are taken as they are."""
    if "_n" in sales.columns:
        return sales
    return sales.groupBy(*ids).agg(
        F.sum("sale_quantity").alias("_qty"),
        F.sum("sale_total_price").alias("_rev"),
        F.count(F.lit(1)).alias("_n"),
        F.count("sale_total_price").alias("_n_price"),
        F.count("sale_quantity").alias("_n_qty"),
    )


def _product_measures(sales: DataFrame, product: DataFrame) -> DataFrame:
    per = _per_id(sales, "product_id")
    p = product.select("product_id", "product_name", "product_category", "product_rating",
                       "product_reviews")
    rating, n = F.col("product_rating"), F.col("_n")
    return (per.join(p, "product_id", "left")
            .groupBy("product_name", "product_category")
            .agg(F.sum("_qty").alias("total_quantity_sold"),
                 stable_sum("_rev").alias("total_revenue"),
                 _weighted_mean(rating, n).alias("avg_rating"),
                 F.sum(F.col("product_reviews").cast("bigint") * n).alias("total_reviews")))


def mart_product_sales(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Quantity, revenue, sales-weighted rating and reviews x sales per product name and category."""
    return _product_measures(sales, product).select(
        "product_name", "product_category", "total_quantity_sold", "total_revenue",
        "avg_rating", "total_reviews")


def mart_product_quality(sales: DataFrame, product: DataFrame) -> DataFrame:
    """The product sales measures with rating and reviews first."""
    return _product_measures(sales, product).select(
        "product_name", "product_category", "avg_rating", "total_reviews",
        "total_quantity_sold", "total_revenue")


def customer_name(first: str | Column = "customer_first_name",
                  last: str | Column = "customer_last_name") -> Column:
    """First and last name joined by one space; a null part is skipped, both null give ''."""
    return F.concat_ws(" ", first, last)


def mart_customer_sales(sales: DataFrame, customer: DataFrame) -> DataFrame:
    """Spend, purchases and average check per (full name, country); namesakes merge."""
    per = _per_id(sales, "customer_id")
    c = customer.select("customer_id", "customer_first_name", "customer_last_name",
                        "customer_country")
    # The name is built after the join: a sale without a customer gets ''.
    return (per.join(c, "customer_id", "left")
            .groupBy(customer_name().alias("customer_name"), "customer_country")
            .agg(stable_sum("_rev").alias("total_spent"),
                 F.sum("_n").alias("num_purchases"),
                 _mean(F.col("_rev"), F.col("_n_price")).alias("avg_check")))


def mart_time_sales(sales: DataFrame, date: DataFrame) -> DataFrame:
    """Revenue, orders and average order value per (year, month)."""
    per = _per_id(sales, "date_id")
    d = date.select("date_id", "year", "month")
    return (per.join(d, "date_id", "left")
            .groupBy("year", "month")
            .agg(stable_sum("_rev").alias("total_sales"),
                 F.sum("_n").alias("num_orders"),
                 _mean(F.col("_rev"), F.col("_n_price")).alias("avg_order_size")))


def mart_store_sales(sales: DataFrame, store: DataFrame) -> DataFrame:
    """Revenue, number of sales and average check per (store name, city, country)."""
    per = _per_id(sales, "store_id")
    s = store.select("store_id", "store_name", "store_city", "store_country")
    return (per.join(s, "store_id", "left")
            .groupBy("store_name", "store_city", "store_country")
            .agg(stable_sum("_rev").alias("total_revenue"),
                 F.sum("_n").alias("num_sales"),
                 _mean(F.col("_rev"), F.col("_n_price")).alias("avg_check")))


def mart_store_monthly(sales: DataFrame, store: DataFrame, date: DataFrame) -> DataFrame:
    """Revenue, number of sales and average check per store (name, city, country) and month.

    The drill-down below the store and time marts: the sales are first reduced
    to one row per (store id, date id), a table bounded by stores x days, before
    either dimension is joined.
    """
    per = _per_id(sales, "store_id", "date_id")
    s = store.select("store_id", "store_name", "store_city", "store_country")
    d = date.select("date_id", "year", "month")
    return (per.join(s, "store_id", "left")
            .join(d, "date_id", "left")
            .groupBy("store_name", "store_city", "store_country", "year", "month")
            .agg(stable_sum("_rev").alias("total_revenue"),
                 F.sum("_n").alias("num_sales"),
                 _mean(F.col("_rev"), F.col("_n_price")).alias("avg_check")))


def mart_supplier_sales(sales: DataFrame, supplier: DataFrame, product: DataFrame) -> DataFrame:
    """Revenue, sales-weighted product price and sales per (supplier name, country)."""
    per = _per_id(sales, "supplier_id", "product_id")
    s = supplier.select("supplier_id", "supplier_name", "supplier_country")
    p = product.select("product_id", "product_price")
    price, n = F.col("product_price"), F.col("_n")
    return (per.join(s, "supplier_id", "left")
            .join(p, "product_id", "left")
            .groupBy("supplier_name", "supplier_country")
            .agg(stable_sum("_rev").alias("total_revenue"),
                 _weighted_mean(price, n).alias("avg_product_price"),
                 F.sum("_n").alias("num_products_sold")))


# Revenue column of each mart, used to reconcile marts against the sales total.
REVENUE_COLUMN = {
    "mart_product_sales": "total_revenue",
    "mart_customer_sales": "total_spent",
    "mart_time_sales": "total_sales",
    "mart_store_sales": "total_revenue",
    "mart_supplier_sales": "total_revenue",
    "mart_product_quality": "total_revenue",
}


def build_marts(star: dict[str, DataFrame], totals: dict[tuple[str, ...], DataFrame] | None = None) -> dict[str, DataFrame]:
    """All six marts from star tables keyed sales, customer, product, store, supplier, date.

    With ``totals`` (see ``totals_by_id``) the sales are not needed.
    """
    def sales(mart: str) -> DataFrame:
        return star["sales"] if totals is None else totals[MART_IDS[mart]]

    return {
        "mart_product_sales": mart_product_sales(sales("mart_product_sales"), star["product"]),
        "mart_customer_sales": mart_customer_sales(sales("mart_customer_sales"), star["customer"]),
        "mart_time_sales": mart_time_sales(sales("mart_time_sales"), star["date"]),
        "mart_store_sales": mart_store_sales(sales("mart_store_sales"), star["store"]),
        "mart_supplier_sales": mart_supplier_sales(sales("mart_supplier_sales"), star["supplier"], star["product"]),
        "mart_product_quality": mart_product_quality(sales("mart_product_quality"), star["product"]),
    }


# Ids whose totals each mart is made from, and the columns that form its groups.
MART_IDS = {
    "mart_product_sales": ("product_id",), "mart_customer_sales": ("customer_id",), "mart_time_sales": ("date_id",),
    "mart_store_sales": ("store_id",), "mart_supplier_sales": ("supplier_id", "product_id"), "mart_product_quality": ("product_id",),
}
MART_KEYS = {
    "mart_product_sales": ("product_name", "product_category"), "mart_customer_sales": ("customer_name", "customer_country"),
    "mart_time_sales": ("year", "month"), "mart_store_sales": ("store_name", "store_city", "store_country"),
    "mart_supplier_sales": ("supplier_name", "supplier_country"), "mart_product_quality": ("product_name", "product_category"),
}


def totals_by_id(sales: DataFrame) -> dict[tuple[str, ...], DataFrame]:
    """The totals that all marts can be made from, by the ids that they are for. They are small, and can be changed later."""
    return {ids: _per_id(sales, *ids) for ids in set(MART_IDS.values())}


def changed_totals(changes: DataFrame) -> dict[tuple[str, ...], DataFrame]:
    """What ``changes`` add to the totals: sales with a column ``change``, 1 for each added and -1 for each removed.

    A corrected sale is removed as it was and added as it is.
    """
    sign = F.col("change").cast("long")
    return {ids: changes.groupBy(*ids).agg(
        F.sum(F.col("sale_quantity") * sign).alias("_qty"), F.sum(F.col("sale_total_price") * sign).alias("_rev"), F.sum(sign).alias("_n"),
        F.coalesce(F.sum(F.when(F.col("sale_total_price").isNotNull(), sign)), F.lit(0)).alias("_n_price"),
        F.coalesce(F.sum(F.when(F.col("sale_quantity").isNotNull(), sign)), F.lit(0)).alias("_n_qty")) for ids in set(MART_IDS.values())}


def add_up(totals: DataFrame, ids: tuple[str, ...]) -> DataFrame:
    """One row for each combination of ``ids`` from ``totals`` and what changes added to them; those without sales left disappear."""
    summed = totals.groupBy(*ids).agg(*[F.sum(c).alias(c) for c in ("_qty", "_rev", "_n", "_n_price", "_n_qty")]).where("_n > 0")
    return summed.withColumns({"_qty": F.when(F.col("_n_qty") > 0, F.col("_qty")), "_rev": F.when(F.col("_n_price") > 0, F.col("_rev"))})


def mart_summary(marts: dict[str, DataFrame]) -> DataFrame:
    """Revenue and average of every group of all marts, its keys as a list of texts."""
    parts = []
    for name, mart in marts.items():
        average = next(c for c in mart.columns if c.startswith("avg_"))
        parts.append(mart.select(F.lit(name).alias("mart_name"), F.array(*[F.col(k).cast("string") for k in MART_KEYS[name]]).alias("group_key"),
                                 F.col(REVENUE_COLUMN[name]).alias("revenue"), F.col(average).alias("average")))
    return reduce(DataFrame.unionAll, parts)


# Reference SQL over the star snapshot tables ``star_*``: each mart as a plain
# GROUP BY over the sales rows joined to their dimension. The mean of values
# that all agree is stated as that value, which a running sum can miss by ulps.
MART_PRODUCT_SALES_SQL = (
    "SELECT p.product_name, p.product_category, "
    "CAST(SUM(s.sale_quantity) AS BIGINT) AS total_quantity_sold, "
    f"{sum_sql('s.sale_total_price')} AS total_revenue, "
    "CASE WHEN MIN(p.product_rating) = MAX(p.product_rating) THEN MIN(p.product_rating) "
    f"ELSE {avg_sql('p.product_rating')} END AS avg_rating, "
    "CAST(SUM(p.product_reviews) AS BIGINT) AS total_reviews "
    "FROM star_sales s LEFT JOIN star_product p ON s.product_id = p.product_id "
    "GROUP BY p.product_name, p.product_category")
MART_PRODUCT_QUALITY_SQL = (
    "SELECT product_name, product_category, avg_rating, total_reviews, total_quantity_sold, "
    f"total_revenue FROM ({MART_PRODUCT_SALES_SQL})")
MART_CUSTOMER_SALES_SQL = (
    "SELECT concat_ws(' ', c.customer_first_name, c.customer_last_name) AS customer_name, "
    f"c.customer_country, {sum_sql('s.sale_total_price')} AS total_spent, "
    f"COUNT(*) AS num_purchases, {avg_sql('s.sale_total_price')} AS avg_check "
    "FROM star_sales s LEFT JOIN star_customer c ON s.customer_id = c.customer_id "
    "GROUP BY 1, 2")
MART_TIME_SALES_SQL = (
    f"SELECT d.year, d.month, {sum_sql('s.sale_total_price')} AS total_sales, COUNT(*) AS num_orders, "
    f"{avg_sql('s.sale_total_price')} AS avg_order_size "
    "FROM star_sales s LEFT JOIN star_date d ON s.date_id = d.date_id GROUP BY 1, 2")
MART_STORE_SALES_SQL = (
    f"SELECT t.store_name, t.store_city, t.store_country, {sum_sql('s.sale_total_price')} AS total_revenue, "
    f"COUNT(*) AS num_sales, {avg_sql('s.sale_total_price')} AS avg_check "
    "FROM star_sales s LEFT JOIN star_store t ON s.store_id = t.store_id GROUP BY 1, 2, 3")
MART_STORE_MONTHLY_SQL = (
    "SELECT t.store_name, t.store_city, t.store_country, d.year, d.month, "
    f"{sum_sql('s.sale_total_price')} AS total_revenue, COUNT(*) AS num_sales, "
    f"{avg_sql('s.sale_total_price')} AS avg_check "
    "FROM star_sales s LEFT JOIN star_store t ON s.store_id = t.store_id "
    "LEFT JOIN star_date d ON s.date_id = d.date_id GROUP BY 1, 2, 3, 4, 5")
MART_SUPPLIER_SALES_SQL = (
    f"SELECT u.supplier_name, u.supplier_country, {sum_sql('s.sale_total_price')} AS total_revenue, "
    "CASE WHEN MIN(p.product_price) = MAX(p.product_price) THEN MIN(p.product_price) "
    f"ELSE {avg_sql('p.product_price')} END AS avg_product_price, COUNT(*) AS num_products_sold "
    "FROM star_sales s LEFT JOIN star_supplier u ON s.supplier_id = u.supplier_id "
    "LEFT JOIN star_product p ON s.product_id = p.product_id GROUP BY 1, 2")

MART_SQL = {
    "mart_product_sales": MART_PRODUCT_SALES_SQL,
    "mart_customer_sales": MART_CUSTOMER_SALES_SQL,
    "mart_time_sales": MART_TIME_SALES_SQL,
    "mart_store_sales": MART_STORE_SALES_SQL,
    "mart_supplier_sales": MART_SUPPLIER_SALES_SQL,
    "mart_product_quality": MART_PRODUCT_QUALITY_SQL,
}
