"""A star that keeps its history: versions of dimension members, and sales tied to the version valid on their day.

The raw rows are first reduced to one row per key and sale day, so a key that holds a third of all sales
is no more than its number of days. Versions are runs of days with equal attributes. Sales find theirs by key and
day, an equality join, since every sale's day is one of these days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petstar.functions.convert import to_double, to_int, to_sale_date
from petstar.functions.sql_text import date_sql, nulls_first, typed_sql
from petstar.operators.dims import typed
from petstar.schema import KEYED_DIMS, DimSpec

# Sales that a task which sorts whole members takes on average.
SALES_PER_TASK = 100_000


def member_days(raw: DataFrame, spec: DimSpec, tasks: int) -> DataFrame:
    """Key, ``day``, the id of the version valid then, its ``valid_to`` (null for the last) and ``num_sales``.

    ``attributes``, the smallest row of them that day, stand only where a version ``starts``. Rows with a null key part or
    without a valid sale date are left out. Ids hold for one evaluation, so the result has to be written before it is used twice.
    """
    days = (raw.select(*spec.keys, to_sale_date("sale_date").alias("day"), F.struct(*[typed(a) for a in spec.attrs]).alias("attributes"))
            .dropna(subset=[*spec.keys, "day"])
            # Rows are sorted by day and by version. They take up much more memory than in files and shuffles, so their number sets
            # that of the tasks, and none sorts all that one part of a file holds.
            .repartition(tasks, *spec.keys, "day").groupBy(*spec.keys, "day")
            .agg(F.min("attributes").alias("attributes"), F.count(F.lit(1)).alias("sales"))
            .repartition(tasks, *spec.keys))
    member = Window.partitionBy(*spec.keys)
    by_day, later = member.orderBy("day"), member.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("starts", ~F.col("attributes").eqNullSafe(F.lag("attributes").over(by_day))).withColumn("row", F.monotonically_increasing_id())
    return (days.withColumn(spec.id_col, F.last(F.when(F.col("starts"), F.col("row")), ignorenulls=True).over(by_day))
            .withColumn("valid_to", F.date_sub(F.last(F.when(F.col("starts"), F.col("day")), ignorenulls=True).over(later), 1))
            .withColumn("num_sales", F.sum("sales").over(Window.partitionBy(*spec.keys, spec.id_col)))
            .select(*spec.keys, "day", spec.id_col, "valid_to", "num_sales", "starts", F.when(F.col("starts"), F.col("attributes")).alias("attributes")))


def member_versions(days: DataFrame, spec: DimSpec) -> DataFrame:
    """The dimension with one row for each version: its columns, ``valid_from``, ``valid_to`` (null for the last), ``num_sales`` and an id."""
    columns = [F.col(c) if c in spec.keys else F.col(f"attributes.{c}").alias(c) for c in spec.columns]
    return days.where("starts").select(*columns, F.col("day").alias("valid_from"), "valid_to", "num_sales", spec.id_col)


def sales_with_versions(raw: DataFrame, days: dict[str, DataFrame]) -> DataFrame:
    """One row per raw sale with the ids of the versions valid on its day; null for an incomplete key or no valid date."""
    keys = sorted({k for spec in KEYED_DIMS for k in spec.keys})
    sales = raw.select(*keys, to_sale_date("sale_date").alias("day"), to_int("sale_quantity").alias("sale_quantity"),
                       to_double("sale_total_price").alias("sale_total_price"))
    for spec in KEYED_DIMS:
        # There may be nearly as many days as sales, too many to send to every task, although they are small in a file.
        sales = sales.join(days[spec.name].select(*spec.keys, "day", spec.id_col).hint("merge"), [*spec.keys, "day"], "left")
    return sales.select(*[spec.id_col for spec in KEYED_DIMS], "day", "sale_quantity", "sale_total_price")


def list_versions(versions: dict[str, DataFrame]) -> DataFrame:
    """All versions of all dimensions in one table, without their attributes."""
    return reduce(DataFrame.unionAll, [versions[spec.name].select(
        F.lit(spec.short).alias("dimension"), F.array(*spec.keys).alias("natural_key"), "valid_from", "valid_to", "num_sales") for spec in KEYED_DIMS])


def _versions_sql(spec: DimSpec) -> str:
    keys, columns = ", ".join(spec.keys), ", ".join(typed_sql(c) for c in spec.columns)
    complete = " AND ".join(f"{k} IS NOT NULL" for k in (*spec.keys, "day"))
    return (
        f"SELECT '{spec.short}' AS dimension, [{keys}] AS natural_key, valid_from, "
        f"CAST(lead(valid_from) OVER (PARTITION BY {keys} ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to, num_sales FROM ("
        f"SELECT {keys}, v, min(day) AS valid_from, CAST(sum(n) AS BIGINT) AS num_sales FROM ("
        f"SELECT *, sum(new) OVER (PARTITION BY {keys} ORDER BY day) AS v FROM ("
        f"SELECT *, CASE WHEN a IS DISTINCT FROM lag(a) OVER (PARTITION BY {keys} ORDER BY day) THEN 1 ELSE 0 END AS new FROM ("
        f"SELECT {keys}, day, ROW({', '.join(spec.attrs)}) AS a, n FROM (SELECT *, "
        f"row_number() OVER (PARTITION BY {keys}, day ORDER BY {nulls_first(spec.attrs)}) AS r, count(*) OVER (PARTITION BY {keys}, day) AS n "
        f"FROM (SELECT {columns}, {date_sql('sale_date')} AS day FROM mock_data) WHERE {complete}) WHERE r = 1))) GROUP BY {keys}, v)")


# Reference SQL over the raw table ``mock_data``.
STAR_VERSIONS_SQL = " UNION ALL ".join(_versions_sql(spec) for spec in KEYED_DIMS)
