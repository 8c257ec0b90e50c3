"""Ready-to-run jobs over a folder of Parquet tables.

Every function takes a Spark session and the folder holding the input tables
(``mock_data.parquet``, ``star_*.parquet``, ``raw_files.parquet``) and returns a
lazy DataFrame; the caller decides whether to show, count or write it.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from petstar.operators import baskets, cube, forecast, namesakes, periods
from petstar.operators import checks as C
from petstar.operators import dims as D
from petstar.operators import enrich as E
from petstar.operators import history as H
from petstar.operators import marts as M
from petstar.operators import reports as R
from petstar.operators import snapshot_diff as SD
from petstar.functions.sql_text import date_sql, double_sql, int_sql
from petstar.functions.totals import sum_sql
from petstar.operators.fact import build_fact
from petstar.operators import star as S
from petstar.operators import upsert as U
from petstar.plans import etl
from petstar.schema import CUSTOMER, PRODUCT, SELLER, STORE, SUPPLIER
from petstar.sources.catalog import TableStore, row_counts
from petstar.sources.csv_files import header_check
from petstar.sources.tables import read_raw, read_star, read_table


def star_from_raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The star built from the raw table of ``data_dir`` as it is now."""
    return S.build_star(read_raw(spark, data_dir))


# Raw table to star.
def typed_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.typed_raw(read_raw(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.build_keyed_dim(read_raw(spark, data_dir), CUSTOMER)


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.build_keyed_dim(read_raw(spark, data_dir), SELLER)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.build_keyed_dim(read_raw(spark, data_dir), PRODUCT)


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.build_keyed_dim(read_raw(spark, data_dir), STORE)


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.build_keyed_dim(read_raw(spark, data_dir), SUPPLIER)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.build_date_dim(read_raw(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_from_raw(spark, data_dir)["fact_sales"]


# Star snapshot to enriched sales.
def fact_product(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return E.sales_with_product(s["sales"], s["product"])


def fact_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return E.sales_with_customer(s["sales"], s["customer"])


def fact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return E.sales_with_date(s["sales"], s["date"])


def fact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return E.sales_with_store(s["sales"], s["store"])


def fact_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return E.sales_with_supplier(s["sales"], s["supplier"], s["product"])


# Star snapshot to marts.
def marts_from_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return M.build_marts(read_star(spark, data_dir))


def mart_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return M.mart_product_sales(s["sales"], s["product"])


def mart_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return M.mart_customer_sales(s["sales"], s["customer"])


def mart_time_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return M.mart_time_sales(s["sales"], s["date"])


def mart_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return M.mart_store_sales(s["sales"], s["store"])


def star_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension, keys the star rebuilt from the raw table adds, drops, changes and keeps
    relative to the star snapshot of the same folder."""
    rebuilt = S.star_as_mart_input(star_from_raw(spark, data_dir))
    return SD.star_snapshot_diff(read_star(spark, data_dir), rebuilt)


def mart_store_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return M.mart_store_monthly(s["sales"], s["store"], s["date"])


def mart_supplier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return M.mart_supplier_sales(s["sales"], s["supplier"], s["product"])


def mart_product_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return M.mart_product_quality(s["sales"], s["product"])


# Sales over time.
def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return H.customer_retention(s["sales"], s["date"])


def seller_quarter_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return H.seller_quarter_sales(s["sales"], s["seller"], s["date"])


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.related_products(read_table(spark, data_dir, "star_sales"))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and true quantity of each product in the latest month; writes the forecast for the month after it as ``next_month``."""
    s, store = read_star(spark, data_dir), target_store(spark, "forecast", data_dir)
    monthly = store.write("monthly_quantities", forecast.monthly_quantities(s["sales"], s["date"]))
    latest, following = forecast.latest_and_next(monthly)
    store.write("next_month", following)
    return latest


def mistyped_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return namesakes.mistyped_customers(read_raw(spark, data_dir))


def period_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of each day's customers, and count those of all spans of months from the summaries."""
    s = read_star(spark, data_dir)
    return periods.period_customers(target_store(spark, "periods", data_dir).write("daily_customers", periods.daily_customers(s["sales"], s["date"])))


def star_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.write_star_with_history(read_raw(spark, data_dir), target_store(spark, "history", data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.sales_cube(read_star(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.product_price_history(read_raw(spark, data_dir))


# Reports over the marts of the star snapshot.
def _report(name: str):
    mart_name, fn = R.REPORTS[name]

    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(marts_from_star(spark, data_dir)[mart_name])

    run.__name__ = name
    run.__doc__ = f"Report {name} over {mart_name} built from the star snapshot."
    return run


r1_1_top_products = _report("r1_1_top_products")
r1_2_category_revenue = _report("r1_2_category_revenue")
r1_3_product_ratings = _report("r1_3_product_ratings")
r2_1_top_customers = _report("r2_1_top_customers")
r2_2_customers_by_country = _report("r2_2_customers_by_country")
r2_3_customer_avg_check = _report("r2_3_customer_avg_check")
r3_1_monthly_trend = _report("r3_1_monthly_trend")
r3_2_yearly_trend = _report("r3_2_yearly_trend")
r3_3_avg_order_size = _report("r3_3_avg_order_size")
r4_1_top_stores = _report("r4_1_top_stores")
r4_2_sales_by_city = _report("r4_2_sales_by_city")
r4_3_store_avg_check = _report("r4_3_store_avg_check")
r5_1_top_suppliers = _report("r5_1_top_suppliers")
r5_2_supplier_avg_price = _report("r5_2_supplier_avg_price")
r5_3_sales_by_supplier_country = _report("r5_3_sales_by_supplier_country")
r6_1_best_rated = _report("r6_1_best_rated")
r6_2_worst_rated = _report("r6_2_worst_rated")
r6_3_rating_sales_corr = _report("r6_3_rating_sales_corr")
r6_4_most_reviewed = _report("r6_4_most_reviewed")


# End to end from the raw table.
def raw_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw table -> product dimension and product ids of the fact -> product mart -> top 10.

    Only the product dimension and the product lookup are built: the other
    dimensions do not feed this answer.
    """
    raw = read_raw(spark, data_dir)
    product = D.build_keyed_dim(raw, PRODUCT)
    sales = build_fact(raw, {"dim_product": product})
    return R.top_products(M.mart_product_sales(sales, product))


def raw_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw table -> date dimension and date ids of the fact -> time mart -> months in order."""
    raw = read_raw(spark, data_dir)
    date = D.build_date_dim(raw)
    sales = build_fact(raw, {"dim_date": date})
    return R.monthly_trend(M.mart_time_sales(sales, date))


# Loading checks.
COUNTED_TABLES = ("mock_data", "star_customer", "star_seller", "star_product", "star_store",
                  "star_supplier", "star_date", "star_sales")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw table and of each star snapshot table, repeats counted."""
    return row_counts({t: read_table(spark, data_dir, t) for t in COUNTED_TABLES})


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in COUNTED_TABLES)


# Validation of the raw table, the built star and the star snapshot.
def raw_conversion_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.conversion_errors(read_raw(spark, data_dir))


def raw_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.exact_duplicates(read_raw(spark, data_dir))


def fact_unresolved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.unresolved_keys(read_raw(spark, data_dir))


def unreachable_dim_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.unreachable_members(read_raw(spark, data_dir))


def dedup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.dedup_conflicts(read_raw(spark, data_dir))


def customer_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.customer_namesakes(read_table(spark, data_dir, "star_customer"))


def mart_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.revenue_reconciliation(marts_from_star(spark, data_dir), M.REVENUE_COLUMN)


def star_orphan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.orphan_ids(read_star(spark, data_dir))


def target_store(spark: SparkSession, job: str, data_dir: str) -> TableStore:
    """The lasting target database of ``job`` over one data folder, in the session's warehouse.

    Every run over that folder replaces the tables of the one before, also in a new session.
    """
    return TableStore(spark, f"{job}_{zlib.crc32(data_dir.rstrip('/').encode()):08x}")


def quarantine_bad_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean raw rows as the raw table of the star job's target, and the others beside it; return those."""
    store = target_store(spark, "star", data_dir)
    clean, bad = C.split_bad_rows(read_raw(spark, data_dir))
    written = etl.write_all(store, {"mock_data": clean, "mock_data_quarantine": bad})
    return written["mock_data_quarantine"]


# Jobs that write tables into a target database and report counts.
def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.build_star_job(read_raw(spark, data_dir), target_store(spark, "star", data_dir))


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.build_marts_job(read_star(spark, data_dir), target_store(spark, "marts", data_dir))


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.run_etl(read_raw(spark, data_dir), target_store(spark, "etl", data_dir))


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables present in the target database after a full run over the raw table."""
    store = target_store(spark, "etl", data_dir)
    etl.run_etl(read_raw(spark, data_dir), store)
    return store.tables()


def star_upsert_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw table, as a new batch, into the star snapshot, writing only what is new.

    Existing members keep their ids, new natural keys get ids above the existing ones, and the batch's
    sales are added. The snapshot's files are not touched: the merged star is the snapshot and the
    written tables together, and a repeated run replaces these. Returns rows before, added and after.
    """
    star = read_star(spark, data_dir)
    merged = U.upsert_batch(star, read_raw(spark, data_dir))
    added = etl.write_all(target_store(spark, "upsert", data_dir), {f"star_{t}": merged[f"new_{t}"] for t in U.UPSERT_TABLES})
    after = {t: star[t].unionByName(added[f"star_{t}"]) for t in U.UPSERT_TABLES}
    return U.upsert_summary(star, after)


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.run_reports(marts_from_star(spark, data_dir), target_store(spark, "reports", data_dir))


# Reference SQL of the end-to-end and mart checks.
MART_REVENUE_RECONCILIATION_SQL = C.revenue_reconciliation_sql(M.MART_SQL, M.REVENUE_COLUMN)
RAW_TOP_PRODUCTS_SQL = (
    f"WITH dim_product AS ({D.DIM_PRODUCT_SQL}), fact AS (SELECT f.product_id, "
    f"{int_sql('r.sale_quantity')} AS sale_quantity FROM mock_data r LEFT JOIN dim_product f "
    f"ON r.product_name = f.product_name AND r.product_category = f.product_category) "
    "SELECT p.product_name, p.product_category, CAST(SUM(s.sale_quantity) AS BIGINT) "
    "AS total_quantity_sold FROM fact s LEFT JOIN dim_product p ON s.product_id = p.product_id "
    "GROUP BY 1, 2 ORDER BY total_quantity_sold DESC NULLS LAST, product_name ASC NULLS LAST, "
    "product_category ASC NULLS LAST LIMIT 10")
RAW_MONTHLY_TREND_SQL = (
    f"SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, "
    f"{sum_sql('p')} AS total_sales, COUNT(*) AS num_orders FROM (SELECT {date_sql('sale_date')} AS d, "
    f"{double_sql('sale_total_price')} AS p FROM mock_data) GROUP BY 1, 2 "
    "ORDER BY year ASC NULLS LAST, month ASC NULLS LAST")


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file of ``raw_files``: does it start with the expected header?"""
    return header_check(read_table(spark, data_dir, "raw_files"))
