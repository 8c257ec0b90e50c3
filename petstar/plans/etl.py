"""The two batch jobs and the runs that chain them.

Stage 1 (star): raw table -> six dimensions, written; the fact looks its ids up
in the dimensions as written, so ids in the fact and in the dimension tables
always agree, and is written next. Stage 2 (marts): the written star -> six
marts, written. Every write replaces the table of the same name, so a rerun
after a failure at any point rebuilds the same contents. A failure raises and
stops the run before the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.operators import marts as M
from petstar.operators import reports as R
from petstar.operators import versions as V
from petstar.operators.erasure import erase_customers as erase_from
from petstar.operators.fact import build_fact
from petstar.operators.marts import build_marts
from petstar.operators.star import build_dims
from petstar.plans.concurrent import run_together
from petstar.schema import KEYED_DIMS, MART_TABLES, STAR_TABLES
from petstar.sources.catalog import TableStore, row_counts
from petstar.sources.csv_files import load_csv_folder

# Star tables as the mart stage reads them.
_MART_INPUT = {
    "customer": "dim_customer", "seller": "dim_seller", "product": "dim_product",
    "store": "dim_store", "supplier": "dim_supplier", "date": "dim_date", "sales": "fact_sales",
}


def write_all(store: TableStore, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write every table (independent jobs, submitted together); the written tables by name."""
    return run_together({name: (lambda name=name, df=df: store.write(name, df))
                         for name, df in tables.items()})


def write_star(raw: DataFrame, store: TableStore) -> dict[str, DataFrame]:
    """Write the six dimensions, then the fact built against the written dimensions."""
    written = write_all(store, build_dims(raw))
    written["fact_sales"] = store.write("fact_sales", build_fact(raw, written))
    return written


def build_star_job(raw: DataFrame, store: TableStore) -> DataFrame:
    """Stage 1. Row counts of the raw input and of the 7 written star tables."""
    written = write_star(raw, store)
    return row_counts({"mock_data": raw, **{t: written[t] for t in STAR_TABLES}})


def write_marts(star: dict[str, DataFrame], store: TableStore) -> dict[str, DataFrame]:
    """Write the six marts built from star tables keyed sales, customer, product, ..."""
    return write_all(store, build_marts(star))


def build_marts_job(star: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Stage 2. Number of groups of each written mart."""
    written = write_marts(star, store)
    return row_counts({t: written[t] for t in MART_TABLES})


def read_written_star(store: TableStore) -> dict[str, DataFrame]:
    """The star tables of ``store`` keyed the way the mart stage reads a star."""
    return {k: store.read(t) for k, t in _MART_INPUT.items()}


def run_etl(raw: DataFrame, store: TableStore) -> DataFrame:
    """Both stages in order; stage 2 reads the star that stage 1 wrote."""
    star = write_star(raw, store)
    marts = write_marts(read_written_star(store), store)
    return row_counts({**{t: star[t] for t in STAR_TABLES}, **{t: marts[t] for t in MART_TABLES}})


def run_reports(marts: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Write the six marts, then run the nineteen reports over the written marts.

    Each report result is written as its own table.
    """
    saved = write_all(store, marts)
    written = write_all(store, {name: report(saved[mart_name])
                                for name, (mart_name, report) in R.REPORTS.items()})
    return row_counts({name: written[name] for name in R.REPORTS}, name_col="report_name")


def csv_to_marts(spark, csv_root: str, store: TableStore) -> DataFrame:
    """Stage 0 loads the CSV files under ``csv_root`` into ``mock_data``; then both stages.

    Returns the row counts of ``mock_data``, the 7 star tables and the 6 marts.
    """
    load = load_csv_folder(spark, csv_root)
    raw = store.write("mock_data", load.rows)
    load.rejected.unpersist()
    return row_counts({"mock_data": raw}).unionAll(run_etl(raw, store))


def _totals_table(ids: tuple[str, ...]) -> str:
    return "totals_by_" + "_".join(ids)


def store_totals(star: dict[str, DataFrame], store: TableStore) -> dict[str, DataFrame]:
    """Store the totals of all sales that later changes are added to, and the marts made from them."""
    totals = M.totals_by_id(star["sales"])
    kept = write_all(store, {_totals_table(ids): t for ids, t in totals.items()})
    return write_all(store, M.build_marts(star, {ids: kept[_totals_table(ids)] for ids in totals}))


def change_marts(star: dict[str, DataFrame], changes: DataFrame, store: TableStore, batch: str) -> dict[str, DataFrame]:
    """Update the marts in ``store`` by ``changes`` (see ``changed_totals``), without reading other sales.

    ``star`` gives the dimensions; ``store_totals`` must have run before. A ``batch`` counts once, so a run that was
    stopped can start again.
    """
    added = M.changed_totals(changes)
    totals = run_together({ids: (lambda ids=ids: store.append(_totals_table(ids), added[ids], batch)) for ids in added})
    return write_all(store, M.build_marts(star, {ids: M.add_up(t, ids) for ids, t in totals.items()}))


def write_star_with_history(raw: DataFrame, store: TableStore) -> DataFrame:
    """Write the five keyed dimensions with a row for each version, and the sales that point at them; returns the versions."""
    tasks = raw.count() // V.SALES_PER_TASK + 1
    days = write_all(store, {f"{spec.name}_days": V.member_days(raw, spec, tasks) for spec in KEYED_DIMS})
    days = {spec.name: days[f"{spec.name}_days"] for spec in KEYED_DIMS}
    versions = run_together({spec.name: (lambda spec=spec: store.write(spec.name, V.member_versions(days[spec.name], spec))) for spec in KEYED_DIMS})
    store.write("fact_sales", V.sales_with_versions(raw, days))
    return V.list_versions(versions)


def append_delivery(spark, csv_root: str, store: TableStore, delivery: str) -> DataFrame:
    """Add the files under ``csv_root`` to the loaded raw table, then rebuild star and marts in place of the old ones.

    ``store`` holds ``mock_data`` and the star made from it. ``delivery`` names the delivery: a run that was
    stopped at any step can start again under the same name and adds nothing twice. The row counts from before
    are kept in the table ``deliveries``, files set aside in ``rejected_files``. Returns the rows of the raw table
    and of each star table before and after.
    """
    counted = ("mock_data", *STAR_TABLES)
    if not store.holds("deliveries", delivery):
        before = row_counts({t: store.read(t) for t in counted}).select(
            F.lit(delivery).alias("delivery"), "table_name", F.col("row_count").alias("rows_before"))
        store.append("deliveries", before, delivery)
    if not store.holds("mock_data", delivery):
        load = load_csv_folder(spark, csv_root)
        store.append("rejected_files", load.rejected, delivery)
        store.append("mock_data", load.rows, delivery)
        load.rejected.unpersist()
    run_etl(store.read("mock_data"), store)
    before = store.read("deliveries").where(F.col("delivery") == delivery).drop("delivery")
    after = row_counts({t: store.read(t) for t in counted}).withColumnRenamed("row_count", "rows_after")
    return before.join(after, "table_name")


def erase_customers(store: TableStore, requests: DataFrame) -> DataFrame:
    """Erase the customers of ``requests`` (see ``erasure.erase_customers``) from all tables of ``store``; returns the raw table.

    Star and marts are built again from the changed ``mock_data``; other tables with addresses, such as rows set
    aside, are changed themselves. No earlier version of any table stays on disk. A run that was stopped can start again.
    """
    built = {*STAR_TABLES, *MART_TABLES}
    names = [t.table_name for t in store.tables().collect()]
    write_all(store, {t: erase_from(store.read(t), requests) for t in names if t not in built and "customer_email" in store.read(t).columns})
    run_etl(store.read("mock_data"), store)
    run_together({t: (lambda t=t: store.forget_previous(t)) for t in {*names, *built}})
    return store.read("mock_data")


# Reference SQL of the jobs' row-count reports, over the raw table ``mock_data``
# and the star snapshot tables ``star_*``, built from each table's own SQL.
def _counts_sql(tables: dict[str, str], name_col: str = "table_name") -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS {name_col}, COUNT(*) AS row_count FROM ({sql})"
        for name, sql in tables.items())


def _star_sql() -> dict[str, str]:
    from petstar.operators import dims as D
    from petstar.operators.fact import FACT_SALES_SQL

    return {"dim_customer": D.DIM_CUSTOMER_SQL, "dim_seller": D.DIM_SELLER_SQL,
            "dim_product": D.DIM_PRODUCT_SQL, "dim_store": D.DIM_STORE_SQL,
            "dim_supplier": D.DIM_SUPPLIER_SQL, "dim_date": D.DIM_DATE_SQL,
            "fact_sales": FACT_SALES_SQL}


def _marts_over_raw_sql() -> dict[str, str]:
    """Each mart's SQL with the star snapshot replaced by the star built from ``mock_data``."""
    from petstar.operators.marts import MART_SQL

    star = _star_sql()
    ctes = ", ".join(f"{snap} AS ({star[built]})" for snap, built in (
        ("star_customer", "dim_customer"), ("star_product", "dim_product"),
        ("star_store", "dim_store"), ("star_supplier", "dim_supplier"),
        ("star_date", "dim_date"), ("star_sales", "fact_sales")))
    return {name: f"WITH {ctes} {sql}" for name, sql in MART_SQL.items()}


def _report_sql() -> dict[str, str]:
    return {name: R.report_sql(name) for name in R.REPORTS}


def _mart_sql() -> dict[str, str]:
    from petstar.operators.marts import MART_SQL

    return MART_SQL


BUILD_STAR_COUNTS_SQL = _counts_sql({"mock_data": "SELECT * FROM mock_data", **_star_sql()})
BUILD_MARTS_COUNTS_SQL = _counts_sql(_mart_sql())
RUN_ETL_COUNTS_SQL = _counts_sql({**_star_sql(), **_marts_over_raw_sql()})
LIST_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name" for t in (*STAR_TABLES, *MART_TABLES))
RUN_REPORTS_COUNTS_SQL = _counts_sql(_report_sql(), name_col="report_name")
