"""Data-quality checks over the raw table, the star and the marts.

Each check is one aggregation (or a few, one per dimension) with map-side
partial aggregation, so its shuffle carries a handful of rows per task or one
row per group, never the raw rows themselves, except where rows are set aside
whole (quarantine).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.functions.convert import converters, to_sale_date
from petstar.functions.row_hash import row_hashes
from petstar.functions.sql_text import typed_sql
from petstar.functions.totals import stable_sum, sum_sql
from petstar.operators.dims import typed
from petstar.schema import CONVERTED_COLUMNS, KEYED_DIMS, RAW_COLUMNS, DimSpec

_CONVERT = converters()

# Dimension names as validation reports list them.
DIMENSIONS = ("customer", "seller", "product", "store", "supplier", "date")
_ID = {"customer": "customer_id", "seller": "seller_id", "product": "product_id",
       "store": "store_id", "supplier": "supplier_id", "date": "date_id"}


def _rows(values: list[tuple[str, list[Column]]], names: list[str]) -> Column:
    """An array of structs, one per labelled tuple, to explode into report rows."""
    return F.array(*[F.struct(F.lit(label).alias(names[0]),
                              *[c.alias(n) for c, n in zip(cols, names[1:])])
                     for label, cols in values])


def failed_conversion(c: str) -> Column:
    """True when raw text ``c`` is present but its typed value is null."""
    return F.col(c).isNotNull() & _CONVERT[c](c).isNull()


def conversion_errors(raw: DataFrame) -> DataFrame:
    """Per converted column: non-null texts and texts that fail to convert."""
    aggs = []
    for c in CONVERTED_COLUMNS:
        aggs.append(F.count(c).alias(f"n_{c}"))
        aggs.append(F.count(F.when(failed_conversion(c), 1)).alias(f"f_{c}"))
    totals = raw.agg(*aggs)
    rows = _rows([(c, [F.col(f"n_{c}"), F.col(f"f_{c}")]) for c in CONVERTED_COLUMNS],
                 ["column_name", "non_null", "failed"])
    return totals.select(F.explode(rows).alias("r")).select("r.*")


def exact_duplicates(raw: DataFrame) -> DataFrame:
    """Total, distinct and repeated rows by all 50 columns, each row standing as 128 bits of hashes."""
    per_row = raw.groupBy(*row_hashes(RAW_COLUMNS)).agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select("total_rows", "distinct_rows",
             (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"))


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _unmatchable(dimension: str) -> Column:
    """Whether a raw row has a null part in its key for ``dimension``, or no valid sale date."""
    keys = {spec.short: spec.keys for spec in KEYED_DIMS}
    return to_sale_date("sale_date").isNull() if dimension == "date" else _any_null(keys[dimension])


def unresolved_keys(raw: DataFrame) -> DataFrame:
    """Per dimension, raw rows whose sale gets no id, counted in one pass.

    Every complete key of a raw row is a member of the dimension built from the same rows, so
    a sale lacks an id exactly where a key part is null.
    """
    totals = raw.agg(*[F.count(F.when(_unmatchable(d), 1)).alias(d) for d in DIMENSIONS])
    rows = _rows([(d, [F.col(d)]) for d in DIMENSIONS], ["dimension", "null_id_rows"])
    return totals.select(F.explode(rows).alias("r")).select("r.*")


def unreachable_members(raw: DataFrame) -> DataFrame:
    """Per dimension, members with a null natural-key part (date: the null-date row), from one pass over the rows."""
    keys = {spec.short: [F.col(k) for k in spec.keys] for spec in KEYED_DIMS}
    keys["date"] = [F.lit(None).cast("string")]
    found = F.array_compact(F.array(*[F.when(_unmatchable(d), F.struct(F.lit(d).alias("dimension"), F.array(*keys[d]).alias("key")))
                                      for d in DIMENSIONS]))
    members = raw.select(F.explode(found).alias("m")).select("m.*").distinct()
    totals = members.agg(*[F.count(F.when(F.col("dimension") == d, 1)).alias(d) for d in DIMENSIONS])
    rows = _rows([(d, [F.col(d)]) for d in DIMENSIONS], ["dimension", "unreachable_rows"])
    return totals.select(F.explode(rows).alias("r")).select("r.*")


def _key_conflicts(raw: DataFrame, spec: DimSpec) -> DataFrame:
    """One row: distinct natural keys and keys whose typed attribute tuples differ.

    Per key the smallest and largest attribute tuple are kept (two partial
    values per key and task); the tuples differ iff the smallest sorts before
    the largest.
    """
    tup = F.struct(*[typed(a) for a in spec.attrs])
    per_key = raw.groupBy(*spec.keys).agg(F.min(tup).alias("lo"), F.max(tup).alias("hi"))
    return per_key.agg(
        F.count(F.lit(1)).alias("natural_keys"),
        F.count(F.when(F.col("lo") < F.col("hi"), 1)).alias("conflicting_keys"),
    ).select(F.lit(spec.short).alias("dimension"), "natural_keys", "conflicting_keys")


def dedup_conflicts(raw: DataFrame) -> DataFrame:
    """Per keyed dimension: natural keys and keys with differing attributes."""
    return reduce(DataFrame.unionAll, [_key_conflicts(raw, spec) for spec in KEYED_DIMS])


def customer_namesakes(customer: DataFrame) -> DataFrame:
    """(full name, country) groups shared by more than one customer row."""
    name = F.concat_ws(" ", "customer_first_name", "customer_last_name")
    return (customer.groupBy(name.alias("customer_name"), "customer_country")
            .agg(F.count(F.lit(1)).alias("customers"))
            .where(F.col("customers") > 1))


def revenue_reconciliation(marts: dict[str, DataFrame], revenue_column: dict[str, str]) -> DataFrame:
    """Sum of the revenue column of each mart."""
    parts = [df.agg(stable_sum(revenue_column[name]).alias("revenue_total"))
             .select(F.lit(name).alias("mart_name"), "revenue_total")
             for name, df in marts.items()]
    return reduce(DataFrame.unionAll, parts)


def orphan_ids(star: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: sales with a null id, and sales whose id is in no dimension row.

    The sales are counted per id first (map-side), so the anti-join sees one
    row per distinct id instead of one per sale.
    """
    parts = []
    for d in DIMENSIONS:
        id_col = _ID[d]
        per_id = star["sales"].groupBy(id_col).agg(F.count(F.lit(1)).alias("n"))
        known = star[d].select(id_col).distinct()
        nulls = per_id.where(F.col(id_col).isNull()).agg(F.sum("n").alias("v"))
        orphans = per_id.where(F.col(id_col).isNotNull()).join(known, id_col, "left_anti") \
            .agg(F.sum("n").alias("v"))
        parts.append(
            nulls.select(F.lit(d).alias("dimension"), F.lit("null").alias("kind"), "v")
            .unionAll(orphans.select(F.lit(d), F.lit("orphan"), "v")))
    both = reduce(DataFrame.unionAll, parts)
    return (both.groupBy("dimension")
            .agg(F.coalesce(F.sum(F.when(F.col("kind") == "null", F.col("v"))), F.lit(0))
                 .cast("bigint").alias("null_ids"),
                 F.coalesce(F.sum(F.when(F.col("kind") == "orphan", F.col("v"))), F.lit(0))
                 .cast("bigint").alias("orphan_ids")))


def bad_columns(raw: DataFrame) -> Column:
    """Comma-joined names of the converted columns whose text fails, '' when none."""
    return F.concat_ws(",", *[F.when(failed_conversion(c), F.lit(c)) for c in CONVERTED_COLUMNS])


def split_bad_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, bad rows with ``bad_columns``); together they are ``raw`` exactly."""
    tagged = raw.select(*RAW_COLUMNS, bad_columns(raw).alias("bad_columns"))
    clean = tagged.where(F.col("bad_columns") == "").select(*RAW_COLUMNS)
    bad = tagged.where(F.col("bad_columns") != "")
    return clean, bad


# Reference SQL of the checks, over the raw table ``mock_data`` and the star
# snapshot tables ``star_*``.
def _failed_sql(c: str) -> str:
    expr = typed_sql(c).rsplit(" AS ", 1)[0]
    return f"({c} IS NOT NULL AND {expr} IS NULL)"


RAW_CONVERSION_ERRORS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS non_null, "
    f"COUNT(*) FILTER (WHERE {_failed_sql(c)}) AS failed FROM mock_data"
    for c in CONVERTED_COLUMNS)

RAW_EXACT_DUPLICATES_SQL = (
    "SELECT COUNT(*) AS total_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM mock_data)) "
    "AS distinct_rows, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM mock_data)) "
    "AS repeated_rows FROM mock_data")


def _conflicts_sql(spec: DimSpec) -> str:
    keys = ", ".join(spec.keys)
    attrs = ", ".join(typed_sql(a) for a in spec.attrs)
    return (f"SELECT '{spec.short}' AS dimension, COUNT(*) AS natural_keys, "
            f"COUNT(*) FILTER (WHERE n > 1) AS conflicting_keys FROM ("
            f"SELECT {keys}, COUNT(*) AS n FROM (SELECT DISTINCT {keys}, {attrs} FROM mock_data) "
            f"GROUP BY ALL)")


DEDUP_CONFLICTS_SQL = " UNION ALL ".join(_conflicts_sql(spec) for spec in KEYED_DIMS)

CUSTOMER_NAMESAKES_SQL = (
    "SELECT concat_ws(' ', customer_first_name, customer_last_name) AS customer_name, "
    "customer_country, COUNT(*) AS customers FROM star_customer GROUP BY 1, 2 HAVING COUNT(*) > 1")

STAR_ORPHAN_IDS_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, COUNT(*) FILTER (WHERE s.{_ID[d]} IS NULL) AS null_ids, "
    f"COUNT(*) FILTER (WHERE s.{_ID[d]} IS NOT NULL AND s.{_ID[d]} NOT IN "
    f"(SELECT {_ID[d]} FROM star_{d})) AS orphan_ids FROM star_sales s"
    for d in DIMENSIONS)

QUARANTINE_BAD_RAW_ROWS_SQL = (
    f"SELECT * FROM (SELECT {', '.join(RAW_COLUMNS)}, concat_ws(',', "
    + ", ".join(f"CASE WHEN {_failed_sql(c)} THEN '{c}' END" for c in CONVERTED_COLUMNS)
    + ") AS bad_columns FROM mock_data) WHERE bad_columns <> ''")


def _null_key_sql(keys) -> str:
    return " OR ".join(f"{k} IS NULL" for k in keys)


FACT_UNRESOLVED_KEYS_SQL = " UNION ALL ".join(
    [f"SELECT '{spec.short}' AS dimension, COUNT(*) FILTER (WHERE {_null_key_sql(spec.keys)}) "
     f"AS null_id_rows FROM mock_data" for spec in KEYED_DIMS]
    + [f"SELECT 'date' AS dimension, COUNT(*) FILTER (WHERE "
       f"{typed_sql('sale_date').rsplit(' AS ', 1)[0]} IS NULL) AS null_id_rows FROM mock_data"])

UNREACHABLE_DIM_MEMBERS_SQL = " UNION ALL ".join(
    [f"SELECT '{spec.short}' AS dimension, COUNT(*) AS unreachable_rows FROM "
     f"(SELECT DISTINCT {', '.join(spec.keys)} FROM mock_data WHERE {_null_key_sql(spec.keys)})"
     for spec in KEYED_DIMS]
    + [f"SELECT 'date' AS dimension, COUNT(*) AS unreachable_rows FROM (SELECT DISTINCT "
       f"{typed_sql('sale_date').rsplit(' AS ', 1)[0]} AS d FROM mock_data) WHERE d IS NULL"])


def revenue_reconciliation_sql(mart_sql: dict[str, str], revenue_column: dict[str, str]) -> str:
    """Reference SQL: the revenue total of each mart given by its own SQL."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS mart_name, {sum_sql(revenue_column[name])} AS revenue_total "
        f"FROM ({sql})" for name, sql in mart_sql.items())
