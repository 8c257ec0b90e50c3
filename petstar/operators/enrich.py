"""Sales enriched with the attributes of the dimension members they point at.

Every sales row survives (left join); an id that is null or not found gives
nulls for that dimension's columns. Spark broadcasts a dimension only when its
measured size is under the broadcast threshold; otherwise both sides shuffle on
the id, and adaptive execution splits the sales of a hot id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from petstar.schema import CUSTOMER, DATE_DIM_COLUMNS, FACT_COLUMNS, PRODUCT, STORE, SUPPLIER


def _enrich(sales: DataFrame, dim: DataFrame, id_col: str) -> DataFrame:
    """``id_col``, the other sales columns, then the dimension columns without the id."""
    return sales.join(dim, id_col, "left")


def sales_with_product(sales: DataFrame, product: DataFrame) -> DataFrame:
    return _enrich(sales, product, "product_id")


def sales_with_customer(sales: DataFrame, customer: DataFrame) -> DataFrame:
    return _enrich(sales, customer, "customer_id")


def sales_with_date(sales: DataFrame, date: DataFrame) -> DataFrame:
    return _enrich(sales, date, "date_id")


def sales_with_store(sales: DataFrame, store: DataFrame) -> DataFrame:
    return _enrich(sales, store, "store_id")


def sales_with_supplier(sales: DataFrame, supplier: DataFrame, product: DataFrame) -> DataFrame:
    """Product id, supplier id, the other sales columns, supplier then product columns."""
    return _enrich(_enrich(sales, supplier, "supplier_id"), product, "product_id")


# Reference SQL over the star snapshot tables ``star_*``.
def _columns_sql(alias: str, columns, *ids: str) -> str:
    return ", ".join(f"{alias}.{c}" for c in columns if c not in ids)


def _enrich_sql(table: str, id_col: str, dim_cols) -> str:
    return (f"SELECT s.{id_col}, {_columns_sql('s', FACT_COLUMNS, id_col)}, {_columns_sql('d', dim_cols, id_col)} "
            f"FROM star_sales s LEFT JOIN {table} d ON s.{id_col} = d.{id_col}")


FACT_PRODUCT_SQL = _enrich_sql("star_product", "product_id", PRODUCT.columns)
FACT_CUSTOMER_SQL = _enrich_sql("star_customer", "customer_id", CUSTOMER.columns)
FACT_DATE_SQL = _enrich_sql("star_date", "date_id", DATE_DIM_COLUMNS)
FACT_STORE_SQL = _enrich_sql("star_store", "store_id", STORE.columns)
FACT_SUPPLIER_SQL = (
    f"SELECT s.product_id, s.supplier_id, {_columns_sql('s', FACT_COLUMNS, 'product_id', 'supplier_id')}, "
    f"{_columns_sql('u', SUPPLIER.columns)}, {_columns_sql('p', PRODUCT.columns)} "
    "FROM star_sales s LEFT JOIN star_supplier u ON s.supplier_id = u.supplier_id"
    " LEFT JOIN star_product p ON s.product_id = p.product_id")
