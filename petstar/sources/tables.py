"""Reading the project's Parquet tables from a folder of ``<name>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petstar.schema import RAW_COLUMNS

STAR_INPUTS = ("customer", "seller", "product", "store", "supplier", "date", "sales")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str, name: str = "mock_data") -> DataFrame:
    """The raw sales table, its 50 text columns in table order."""
    return read_table(spark, data_dir, name).select(*RAW_COLUMNS)


def read_star(spark: SparkSession, data_dir: str, prefix: str = "star_") -> dict[str, DataFrame]:
    """Star snapshot tables keyed customer, seller, product, store, supplier, date, sales."""
    return {t: read_table(spark, data_dir, f"{prefix}{t}") for t in STAR_INPUTS}
