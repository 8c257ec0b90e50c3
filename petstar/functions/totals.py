"""Totals of doubles that do not depend on the order rows are added in.

Spark adds partial sums in an order set by partitioning and task timing, so a
plain double sum can differ in its last bits from run to run and from any other
engine. Totals are therefore rounded to ``DECIMALS`` places: for money with two
decimals this is the exact decimal total, and it is the same number whichever
way the rows were split. Means are the rounded total over the count, one
division, so they agree as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places totals and means are stated to (well below a cent).
DECIMALS = 6
# Decimal places a correlation coefficient is stated to.
CORR_DECIMALS = 12


def stable(total: Column) -> Column:
    """An already summed double, rounded to ``DECIMALS`` places."""
    return F.round(total, DECIMALS)


def stable_sum(c: str | Column) -> Column:
    """Sum of a double column, rounded to ``DECIMALS`` places; null when no value."""
    return stable(F.sum(c))


def mean_of(total: Column, count: Column) -> Column:
    """Rounded ``total`` over ``count`` (both already aggregated); null when ``count`` is 0."""
    return F.when(count > 0, stable(total) / count)


# The same rules in SQL, for reference queries.
def sum_sql(expr: str) -> str:
    return f"ROUND(SUM({expr}), {DECIMALS})"


def avg_sql(expr: str) -> str:
    return f"(ROUND(SUM({expr}), {DECIMALS}) / NULLIF(COUNT({expr}), 0))"
