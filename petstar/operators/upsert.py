"""Merging a new batch of raw sales into an existing star.

A member whose natural key (null parts equal to each other) is already in the
dimension keeps its row and id; a new key is added with an id above every id
the dimension holds, numbered by key rank, so existing ids never move. The
batch's sales are looked up in the merged dimensions and appended to the
existing sales.

Work is proportional to the batch plus one pass over each dimension: new
members are found by an anti-join of the batch's distinct keys (map-side
deduplicated first) against the dimension's keys, and the only values that
reach the Spark driver are one maximum id per dimension and one row count per
partition of the new members.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.functions.convert import to_sale_date
from petstar.operators.dims import build_date_dim_rows, dedup_on_key, with_dense_ids
from petstar.operators.fact import build_fact
from petstar.plans.concurrent import run_together
from petstar.schema import DATE_DIM_COLUMNS, KEYED_DIMS, DimSpec


def _null_safe_on(left: DataFrame, right: DataFrame, cols) -> list:
    return [left[c].eqNullSafe(right[c]) for c in cols]


def _after(existing: DataFrame, fresh: DataFrame, key_cols, id_col: str) -> DataFrame:
    """``fresh`` numbered from one past the largest id of ``existing``."""
    top = existing.agg(F.max(id_col)).first()[0]
    start = -1 if top is None else int(top)
    numbered = with_dense_ids(fresh, key_cols, id_col)
    return numbered.withColumn(id_col, F.col(id_col) + F.lit(start + 1))


def members_of(dim: DataFrame, batch_keys: DataFrame) -> DataFrame:
    """Rows of ``dim`` whose key is in ``batch_keys`` (its columns, null parts equal): few, for a small batch.

    The large dimension is only scanned, as Spark can broadcast the batch's keys to it.
    """
    return dim.join(batch_keys, _null_safe_on(dim, batch_keys, batch_keys.columns), "left_semi")


def new_keyed_members(existing: DataFrame, batch: DataFrame, spec: DimSpec) -> DataFrame:
    """Members of the batch whose natural key is not in ``existing``, with new ids."""
    candidates = dedup_on_key(batch, spec)
    known = members_of(existing.select(*spec.keys), batch.select(*spec.keys).distinct())
    fresh = candidates.join(known, _null_safe_on(candidates, known, spec.keys), "left_anti")
    return _after(existing, fresh, spec.keys, spec.id_col).select(*spec.columns, spec.id_col)


def new_dates(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Parsed sale dates of the batch (null included) missing from ``existing``."""
    dates = batch.select(to_sale_date("sale_date").alias("full_date")).distinct()
    known = existing.select("full_date")
    fresh = dates.join(known, dates["full_date"].eqNullSafe(known["full_date"]), "left_anti")
    return build_date_dim_rows(_after(existing, fresh, ["full_date"], "date_id"))


def _one_id_per_key(dim: DataFrame, keys, id_col: str) -> DataFrame:
    """Keys and the smallest id per key: a lookup that never fans a sale out."""
    return dim.groupBy(*keys).agg(F.min(id_col).alias(id_col))


def upsert_batch(star: dict[str, DataFrame], batch: DataFrame) -> dict[str, DataFrame]:
    """The merged star, keyed like the input (customer, ..., date, sales), plus the added rows.

    ``star`` holds the existing tables; ``batch`` has the 50 raw columns. The
    result has the merged tables under the same keys and the added rows under
    ``new_<key>``.
    """
    olds = {spec.short: star[spec.short].select(*spec.columns, spec.id_col) for spec in KEYED_DIMS}
    old_dates = star["date"].select(*DATE_DIM_COLUMNS)
    tasks = {spec.short: (lambda spec=spec: new_keyed_members(olds[spec.short], batch, spec))
             for spec in KEYED_DIMS}
    tasks["date"] = lambda: new_dates(old_dates, batch)
    added = run_together(tasks)
    out: dict[str, DataFrame] = {}
    lookups: dict[str, DataFrame] = {}
    for spec in KEYED_DIMS:
        merged = olds[spec.short].unionByName(added[spec.short])
        out[spec.short], out[f"new_{spec.short}"] = merged, added[spec.short]
        lookups[spec.name] = _one_id_per_key(merged, spec.keys, spec.id_col)
    out["date"] = old_dates.unionByName(added["date"])
    out["new_date"] = added["date"]
    lookups["dim_date"] = _one_id_per_key(out["date"], ["full_date"], "date_id")
    new_sales = build_fact(batch, lookups)
    out["new_sales"] = new_sales
    out["sales"] = star["sales"].select(*new_sales.columns).unionByName(new_sales)
    return out


UPSERT_TABLES = ("customer", "seller", "product", "store", "supplier", "date", "sales")


def upsert_summary(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per star table: rows before the merge, rows added and rows after it."""
    parts = []
    for t in UPSERT_TABLES:
        name = F.lit(f"star_{t}").alias("table_name")
        parts.append(before[t].select(name, F.lit(1).alias("b"), F.lit(0).alias("a")))
        parts.append(after[t].select(name, F.lit(0).alias("b"), F.lit(1).alias("a")))
    counts = reduce(DataFrame.unionAll, parts).groupBy("table_name").agg(
        F.sum("b").cast("bigint").alias("rows_before"),
        F.sum("a").cast("bigint").alias("rows_after"))
    return counts.select("table_name", "rows_before",
                         (F.col("rows_after") - F.col("rows_before")).alias("rows_added"),
                         "rows_after")


def _upsert_summary_sql() -> str:
    from petstar.functions.sql_text import date_sql

    added = {}
    for spec in KEYED_DIMS:
        match = " AND ".join(f"s.{k} IS NOT DISTINCT FROM b.{k}" for k in spec.keys)
        added[spec.short] = (
            f"SELECT COUNT(*) FROM (SELECT DISTINCT {', '.join(spec.keys)} FROM mock_data) b "
            f"WHERE NOT EXISTS (SELECT 1 FROM star_{spec.short} s WHERE {match})")
    added["date"] = (
        f"SELECT COUNT(*) FROM (SELECT DISTINCT {date_sql('sale_date')} AS full_date "
        "FROM mock_data) b WHERE NOT EXISTS (SELECT 1 FROM star_date s "
        "WHERE s.full_date IS NOT DISTINCT FROM b.full_date)")
    added["sales"] = "SELECT COUNT(*) FROM mock_data"
    return " UNION ALL ".join(
        f"SELECT 'star_{t}' AS table_name, (SELECT COUNT(*) FROM star_{t}) AS rows_before, "
        f"({added[t]}) AS rows_added, (SELECT COUNT(*) FROM star_{t}) + ({added[t]}) AS rows_after"
        for t in UPSERT_TABLES)


# Reference SQL of the merge summary: the raw table ``mock_data`` as the batch,
# the star snapshot tables ``star_*`` as the existing star.
UPSERT_SUMMARY_SQL = _upsert_summary_sql()
