"""Dimensions of the star: deduplicate raw rows on a natural key and number them.

Deduplication keeps one whole raw row per natural key: the smallest struct of
the typed attributes (nulls first). It is deterministic, never mixes columns of
different rows, and aggregates map-side before the shuffle, so a key that holds
a large share of the rows collapses to one partial row per task. Spark has to
sort rows to find a smallest struct, so equal rows are merged by hashing first:
a member is sold many times, mostly with the same attributes.

Surrogate ids are the 0-based rank of the natural key in ascending order (nulls
first). They are computed without a single-partition window: a range-partitioned
sort is checkpointed to the shared checkpoint folder, the rows per partition
are counted (one small number per partition reaches the driver), and each row
gets its partition's offset plus its position in the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.functions.convert import converters, to_sale_date
from petstar.functions.sql_text import date_sql, nulls_first, typed_sql
from petstar.schema import CONVERTED_COLUMNS, CUSTOMER, PRODUCT, SELLER, STORE, SUPPLIER, DimSpec
from petstar.session import checkpoint_dir

_CONVERT = converters()


def typed(c: str) -> Column:
    """The raw column ``c``, converted to its type when it is a numeric or date column."""
    fn = _CONVERT.get(c)
    return (fn(c) if fn else F.col(c)).alias(c)


def typed_raw(raw: DataFrame) -> DataFrame:
    """The nine converted columns of every raw row, bad values null, repeats kept."""
    return raw.select(*[typed(c) for c in (
        "customer_age", "product_price", "product_quantity", "product_weight",
        "product_rating", "product_reviews", "sale_quantity", "sale_total_price", "sale_date")])


def dedup_on_key(raw: DataFrame, spec: DimSpec) -> DataFrame:
    """One row per natural key (nulls equal), attributes from one single raw row."""
    survivor = F.min(F.struct(*[typed(a) for a in spec.attrs])).alias("_row")
    # The filter is always true. Without it Spark would take the first grouping for needless and drop it.
    return (raw.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 0")
            .groupBy(*spec.keys)
            .agg(survivor)
            .select(*[F.col(c) if c in spec.keys else F.col(f"_row.{c}").alias(c)
                      for c in spec.columns]))


def with_dense_ids(df: DataFrame, order_cols, id_col: str) -> DataFrame:
    """Add ``id_col`` = 0-based rank of ``order_cols`` (ascending, nulls first).

    ``order_cols`` must be unique in ``df``. The sorted rows are checkpointed so
    that the count pass and the numbering pass see the same partitions, and a
    lost executor re-reads the checkpoint instead of re-running the sort.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    frozen = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols]).checkpoint(eager=True)
    pid = F.spark_partition_id()
    counts = dict(frozen.groupBy(pid.alias("p")).count().collect())
    offsets, running = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    if not offsets:
        return frozen.withColumn(id_col, F.lit(None).cast("bigint"))
    position = F.monotonically_increasing_id() - pid.cast("bigint") * F.lit(1 << 33)
    offset = F.array(*[F.lit(o).cast("bigint") for o in offsets])[pid]
    return frozen.withColumn(id_col, offset + position)


def build_keyed_dim(raw: DataFrame, spec: DimSpec) -> DataFrame:
    """A keyed dimension in contract column order with its surrogate id last."""
    return with_dense_ids(dedup_on_key(raw, spec), spec.keys, spec.id_col)


def build_date_dim(raw: DataFrame) -> DataFrame:
    """One row per distinct parsed sale date (one null row if any date fails)."""
    dates = raw.select(to_sale_date("sale_date").alias("full_date")).distinct()
    return build_date_dim_rows(with_dense_ids(dates, ["full_date"], "date_id"))


def build_date_dim_rows(numbered: DataFrame) -> DataFrame:
    """Date dimension rows from numbered dates (``full_date``, ``date_id``)."""
    d = F.col("full_date")
    return numbered.select(
        d, "date_id",
        F.dayofmonth(d).alias("day"), F.month(d).alias("month"),
        F.year(d).alias("year"), F.quarter(d).alias("quarter"))


# Reference SQL over the raw table ``mock_data``: the same tables stated as
# window queries (first row per key by attributes, rank of the key).
TYPED_RAW_SQL = "SELECT " + ", ".join(typed_sql(c) for c in CONVERTED_COLUMNS) + " FROM mock_data"


def keyed_dim_sql(spec: DimSpec) -> str:
    """A keyed dimension: the attribute-wise first raw row per key, numbered by key rank."""
    cols = ", ".join(typed_sql(c) for c in spec.columns)
    keys = ", ".join(spec.keys)
    return (
        f"SELECT {', '.join(spec.columns)}, "
        f"row_number() OVER (ORDER BY {nulls_first(spec.keys)}) - 1 AS {spec.id_col} "
        f"FROM (SELECT *, row_number() OVER (PARTITION BY {keys} "
        f"ORDER BY {nulls_first(spec.attrs)}) AS _rn FROM (SELECT {cols} FROM mock_data)) "
        f"WHERE _rn = 1")


DIM_CUSTOMER_SQL = keyed_dim_sql(CUSTOMER)
DIM_SELLER_SQL = keyed_dim_sql(SELLER)
DIM_PRODUCT_SQL = keyed_dim_sql(PRODUCT)
DIM_STORE_SQL = keyed_dim_sql(STORE)
DIM_SUPPLIER_SQL = keyed_dim_sql(SUPPLIER)
DIM_DATE_SQL = (
    "SELECT full_date, row_number() OVER (ORDER BY full_date NULLS FIRST) - 1 AS date_id, "
    "CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month, "
    "CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter "
    f"FROM (SELECT DISTINCT {date_sql('sale_date')} AS full_date FROM mock_data)")
