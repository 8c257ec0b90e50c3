"""Table layouts of the raw sales table, the star schema and the marts.

The raw table holds 50 text columns, one per field of a delivered CSV line. The
dimension specs say which raw columns form each natural key, which ones are
attributes, how attributes are typed and in which order the columns come out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 50 raw columns in delivery (and table) order.
RAW_COLUMNS = [
    "id", "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed", "seller_first_name", "seller_last_name", "seller_email",
    "seller_country", "seller_postal_code", "product_name", "product_category",
    "product_price", "product_quantity", "sale_date", "sale_customer_id", "sale_seller_id",
    "sale_product_id", "sale_quantity", "sale_total_price", "store_name", "store_location",
    "store_city", "store_state", "store_country", "store_phone", "store_email", "pet_category",
    "product_weight", "product_color", "product_size", "product_brand", "product_material",
    "product_description", "product_rating", "product_reviews", "product_release_date",
    "product_expiry_date", "supplier_name", "supplier_contact", "supplier_email",
    "supplier_phone", "supplier_address", "supplier_city", "supplier_country",
]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Raw text columns that hold whole numbers, decimals and the sale date.
INT_COLUMNS = ["customer_age", "product_quantity", "product_reviews", "sale_quantity"]
DOUBLE_COLUMNS = ["product_price", "product_weight", "product_rating", "sale_total_price"]
DATE_COLUMN = "sale_date"

# Converted columns in the order validation reports list them.
CONVERTED_COLUMNS = [
    "customer_age", "product_price", "product_quantity", "product_weight", "product_rating",
    "product_reviews", "sale_quantity", "sale_total_price", "sale_date",
]


@dataclass(frozen=True)
class DimSpec:
    """A dimension built by deduplicating raw rows on a natural key.

    ``columns`` is the output column order without the id; ``keys`` is the
    natural key, a subset of ``columns``. Attributes are the remaining columns.
    """

    name: str
    short: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    id_col: str

    @property
    def attrs(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.keys)


CUSTOMER = DimSpec(
    "dim_customer", "customer",
    ("customer_first_name", "customer_last_name", "customer_email"),
    ("customer_first_name", "customer_last_name", "customer_age", "customer_email",
     "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
     "customer_pet_breed", "pet_category"),
    "customer_id",
)
SELLER = DimSpec(
    "dim_seller", "seller",
    ("seller_first_name", "seller_last_name", "seller_email"),
    ("seller_first_name", "seller_last_name", "seller_email", "seller_country",
     "seller_postal_code"),
    "seller_id",
)
PRODUCT = DimSpec(
    "dim_product", "product",
    ("product_name", "product_category"),
    ("product_name", "product_category", "product_price", "product_quantity", "product_weight",
     "product_color", "product_size", "product_brand", "product_material",
     "product_description", "product_rating", "product_reviews", "product_release_date",
     "product_expiry_date"),
    "product_id",
)
STORE = DimSpec(
    "dim_store", "store",
    ("store_name", "store_city"),
    ("store_name", "store_location", "store_city", "store_state", "store_country",
     "store_phone", "store_email"),
    "store_id",
)
SUPPLIER = DimSpec(
    "dim_supplier", "supplier",
    ("supplier_name", "supplier_email"),
    ("supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
     "supplier_address", "supplier_city", "supplier_country"),
    "supplier_id",
)

KEYED_DIMS = (CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER)

DATE_DIM_COLUMNS = ("full_date", "date_id", "day", "month", "year", "quarter")

FACT_COLUMNS = (
    "customer_id", "seller_id", "product_id", "store_id", "supplier_id", "date_id",
    "sale_quantity", "sale_total_price",
)

STAR_TABLES = (
    "dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier", "dim_date",
    "fact_sales",
)

MART_TABLES = (
    "mart_product_sales", "mart_customer_sales", "mart_time_sales", "mart_store_sales",
    "mart_supplier_sales", "mart_product_quality",
)
