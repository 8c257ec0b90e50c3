"""Raw sales table to star schema: six dimensions and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from petstar.operators.dims import build_date_dim, build_keyed_dim
from petstar.operators.fact import build_fact
from petstar.plans.concurrent import run_together
from petstar.schema import KEYED_DIMS


def build_dims(raw: DataFrame) -> dict[str, DataFrame]:
    """The six dimensions by table name; ids are frozen by a checkpoint.

    The six builds are independent jobs and are submitted together.
    """
    tasks = {spec.name: (lambda spec=spec: build_keyed_dim(raw, spec)) for spec in KEYED_DIMS}
    tasks["dim_date"] = lambda: build_date_dim(raw)
    return run_together(tasks)


def build_star(raw: DataFrame) -> dict[str, DataFrame]:
    """Dimensions and ``fact_sales``; the fact looks ids up in these same dimensions."""
    dims = build_dims(raw)
    return {**dims, "fact_sales": build_fact(raw, dims)}


def star_as_mart_input(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """A built star keyed the way the mart builders read a star snapshot."""
    return {
        "customer": star["dim_customer"], "seller": star["dim_seller"],
        "product": star["dim_product"], "store": star["dim_store"],
        "supplier": star["dim_supplier"], "date": star["dim_date"],
        "sales": star["fact_sales"],
    }
