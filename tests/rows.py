"""Small raw-table inputs built in the tests: every row is made up for the test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petstar.schema import RAW_COLUMNS, RAW_SCHEMA


def raw_rows(spark: SparkSession, rows: list[dict[str, str | None]]) -> DataFrame:
    """A raw table of the given rows; columns not named in a row are null."""
    unknown = {k for r in rows for k in r} - set(RAW_COLUMNS)
    assert not unknown, unknown
    data = [tuple(r.get(c) for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def sale(customer=("Ann", "Lee", "ann@x.test"), product=("Bone", "Toys"), store=("Paws", "Oslo"),
         supplier=("Acme", "acme@x.test"), seller=("Bo", "Dal", "bo@x.test"),
         date="5/7/2021", quantity="1", total="10.00", **extra) -> dict[str, str | None]:
    """One raw sale; key parts given as tuples, other columns by name."""
    row = {
        "customer_first_name": customer[0], "customer_last_name": customer[1],
        "customer_email": customer[2],
        "seller_first_name": seller[0], "seller_last_name": seller[1], "seller_email": seller[2],
        "product_name": product[0], "product_category": product[1],
        "store_name": store[0], "store_city": store[1],
        "supplier_name": supplier[0], "supplier_email": supplier[1],
        "sale_date": date, "sale_quantity": quantity, "sale_total_price": total,
    }
    row.update(extra)
    return row
