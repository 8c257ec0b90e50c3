"""Customer names that one typed character turns into each other, to find people entered twice.

Names are never compared all with all. Two names that differ in one character are equal once that place is
cut out of both; a name with one character too many equals the other once it is cut out of the longer one. So
every name is listed with each of its characters cut out, and equal results are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mistyped_customers(raw: DataFrame) -> DataFrame:
    """All pairs of customer names one inserted, deleted or replaced character apart, with the rows of each.

    A name is first and last name with a space between, compared exactly; rows without one of them are left
    out. ``name_a`` is the smaller of both by code points.
    """
    names = (raw.where("customer_first_name IS NOT NULL AND customer_last_name IS NOT NULL")
             .groupBy(F.concat_ws(" ", "customer_first_name", "customer_last_name").alias("name")).agg(F.count(F.lit(1)).alias("sales")))
    cut = names.select("name", "sales", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("place")).withColumn(
        "rest", F.expr("concat(substr(name, 1, place - 1), substr(name, place + 1))"))
    a, b = (cut.select("rest", "place", F.struct("name", "sales").alias(c)) for c in "ab")
    replaced = a.join(b, ["rest", "place"]).where("a.name < b.name").select("a", "b")
    # Cutting either of two equal neighbours gives the same rest.
    longer = names.select(F.col("name").alias("rest"), F.struct("name", "sales").alias("a")).join(b, "rest").select("a", "b").distinct()
    ordered = longer.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return replaced.union(ordered).select(F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"),
                                          F.col("a.sales").alias("sales_a"), F.col("b.sales").alias("sales_b"))


# Reference SQL over the raw table ``mock_data``: patterns with one character left open, and names with one added.
MISTYPED_CUSTOMERS_SQL = (
    "WITH n AS (SELECT customer_first_name || ' ' || customer_last_name AS s, COUNT(*) AS c FROM mock_data "
    "WHERE customer_first_name IS NOT NULL AND customer_last_name IS NOT NULL GROUP BY 1), "
    "d AS (SELECT s, i, substring(s, 1, i - 1) AS head, substring(s, i + 1) AS tail FROM (SELECT s, unnest(range(1, length(s) + 1)) AS i FROM n)), "
    "p AS (SELECT x.s AS a, y.s AS b FROM d x JOIN d y ON x.i = y.i AND x.head = y.head AND x.tail = y.tail AND x.s < y.s "
    "UNION SELECT least(n.s, d.s), greatest(n.s, d.s) FROM n JOIN d ON n.s = d.head || d.tail) "
    "SELECT p.a AS name_a, p.b AS name_b, m.c AS sales_a, n.c AS sales_b FROM p JOIN n m ON p.a = m.s JOIN n ON p.b = n.s")
