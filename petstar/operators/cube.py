"""One table for pivot reports: sales by year, product category, store country and customer country, with all subtotals.

Sales are first reduced to one row per combination of ids, and then per combination of headings and
customer. A customer's rows are put in order, so that the first of them in each group can be told from the row
before it; only that one counts the customer. What is then left, one row per combination of headings, is
repeated for the sixteen selections of headings.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petstar.functions.totals import stable, sum_sql

HEADINGS = ("year", "product_category", "store_country", "customer_country")
_SELECTIONS = [chosen for n in range(len(HEADINGS) + 1) for chosen in combinations(HEADINGS, n)]
# Every selection is, in some order, the beginning of one of these.
_ORDERS = [tuple(HEADINGS[i] for i in order) for order in (
    (0, 1, 2, 3), (1, 2, 3, 0), (2, 3, 0, 1), (3, 0, 1, 2), (0, 2, 1, 3), (1, 3, 0, 2))]


def _with_new_from(rows: DataFrame) -> DataFrame:
    """For each of ``_ORDERS``, the number of its headings from which on a customer's row differs from all before it."""
    for i, order in enumerate(_ORDERS):
        rows = rows.withColumn("_before", F.lag(F.struct(*order)).over(Window.partitionBy("customer_id").orderBy(*order)))
        new_from = F.when(F.col("_before").isNull(), 0)
        for n, heading in enumerate(order, 1):
            new_from = new_from.when(~F.col(heading).eqNullSafe(F.col(f"_before.{heading}")), n)
        rows = rows.withColumn(f"_new_from_{i}", new_from).drop("_before")
    return rows


def _customers(chosen: tuple[str, ...]) -> Column:
    """The number of different customers in a group by the ``chosen`` headings, as a sum over its rows."""
    i = next(i for i, order in enumerate(_ORDERS) if set(order[:len(chosen)]) == set(chosen))
    return F.count(F.when(F.col(f"_new_from_{i}") <= len(chosen), F.col("customer_id")))


def sales_cube(star: dict[str, DataFrame]) -> DataFrame:
    """Revenue, sales and different customers for each combination of values of each selection of ``HEADINGS``.

    ``grouped_by`` names the selected headings, the others are null. A heading whose id is null or unknown is
    null too, which is a value of its own. Sales without a customer count, but add no customer.
    """
    per_id = star["sales"].groupBy("date_id", "product_id", "store_id", "customer_id").agg(
        F.sum("sale_total_price").alias("revenue"), F.count(F.lit(1)).alias("num_sales"))
    headed = (per_id.join(star["date"].select("date_id", F.year("full_date").alias("year")), "date_id", "left")
              .join(star["product"].select("product_id", "product_category"), "product_id", "left")
              .join(star["store"].select("store_id", "store_country"), "store_id", "left")
              .join(star["customer"].select("customer_id", "customer_country"), "customer_id", "left"))
    sums = [F.sum(c).alias(c) for c in ("revenue", "num_sales")]
    headed = _with_new_from(headed.groupBy(*HEADINGS, "customer_id").agg(*sums))
    combined = headed.groupBy(*HEADINGS).agg(*sums, *[_customers(chosen).alias(f"_customers_{i}") for i, chosen in enumerate(_SELECTIONS)])
    selections = F.array(*[F.struct(F.lit(",".join(chosen)).alias("grouped_by"), *[
        (F.col(h) if h in chosen else F.lit(None).cast("int" if h == "year" else "string")).alias(h) for h in HEADINGS],
        F.col(f"_customers_{i}").alias("num_customers")) for i, chosen in enumerate(_SELECTIONS)])
    groups = combined.select(F.explode(selections).alias("group"), "revenue", "num_sales").select("group.*", "revenue", "num_sales")
    return (groups.groupBy("grouped_by", *HEADINGS).agg(*sums, F.sum("num_customers").alias("num_customers"))
            .select("grouped_by", *HEADINGS, stable(F.col("revenue")).alias("revenue"), "num_sales", "num_customers"))


# Reference SQL over the star snapshot: the sales with their headings, grouped by the engine's own cube.
SALES_CUBE_SQL = (
    "SELECT concat_ws(',', " + ", ".join(f"CASE WHEN GROUPING({h}) = 0 THEN '{h}' END" for h in HEADINGS) + ") AS grouped_by, "
    f"{', '.join(HEADINGS)}, {sum_sql('sale_total_price')} AS revenue, COUNT(*) AS num_sales, COUNT(DISTINCT customer_id) AS num_customers FROM ("
    "SELECT CAST(year(d.full_date) AS INTEGER) AS year, p.product_category, t.store_country, c.customer_country, s.customer_id, s.sale_total_price "
    "FROM star_sales s LEFT JOIN star_date d ON s.date_id = d.date_id LEFT JOIN star_product p ON s.product_id = p.product_id "
    "LEFT JOIN star_store t ON s.store_id = t.store_id LEFT JOIN star_customer c ON s.customer_id = c.customer_id) "
    f"GROUP BY CUBE ({', '.join(HEADINGS)})")
