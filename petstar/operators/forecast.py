"""How many pieces of each product will sell in a month, learned from the months before it.

The forecast is a mean of the product's monthly quantities in which older months count less. How much
less is learned too: of several rates, the one is taken that would have forecast the latest known months
best, over all products. The rate 1, the plain mean, is among them.

Months are whole numbers (year * 12 + month), so that a month without sales needs no row: it adds
nothing to the weighted sum, and its weight is in the divisor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a month counts, compared with the one after it.
RATES = (1.0, 0.97, 0.9, 0.8, 0.6)
#: Latest known months that each rate is tried on.
TRIED_MONTHS = 6


def monthly_quantities(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """``product_id``, ``month`` and ``quantity`` of each month in which a product sold; sales without product or date are left out.

    An unknown quantity counts as 0.
    """
    per_day = sales.where("product_id IS NOT NULL AND date_id IS NOT NULL").groupBy("product_id", "date_id").agg(
        F.coalesce(F.sum("sale_quantity"), F.lit(0)).alias("quantity"))
    days = dates.where("full_date IS NOT NULL").select("date_id", (F.year("full_date") * 12 + F.month("full_date")).alias("month"))
    return per_day.join(days, "date_id").groupBy("product_id", "month").agg(F.sum("quantity").alias("quantity"))


def _weighted_mean(first: int, month: int, rate: float) -> Column:
    """Mean quantity of the months from ``first`` to the one before ``month``, in a group of one product's months."""
    weights = sum(rate ** age for age in range(month - first))
    weight = F.pow(F.lit(rate), F.lit(month - 1) - F.col("month"))
    return F.coalesce(F.sum(F.when(F.col("month") < month, F.col("quantity") * weight)), F.lit(0.0)) / weights


def best_rate(monthly: DataFrame, first: int, month: int, rates: Sequence[float] = RATES, tried: int = TRIED_MONTHS) -> float:
    """The rate whose forecasts for the ``tried`` months before ``month`` miss by the fewest pieces; of equals, the first one."""
    trials = [(m, i) for m in range(max(first + 1, month - tried), month) for i in range(len(rates))]
    if not trials:
        return rates[0]
    sold = {m: F.coalesce(F.sum(F.when(F.col("month") == m, F.col("quantity"))), F.lit(0)) for m, _ in trials}
    misses = monthly.where(F.col("month") < month).groupBy("product_id").agg(
        *(F.abs(_weighted_mean(first, m, rates[i]) - sold[m]).alias(f"{m}_{i}") for m, i in trials))
    total = misses.agg(*(F.sum(sum(F.col(f"{m}_{i}") for m, j in trials if j == i)).alias(str(i)) for i in range(len(rates)))).first()
    return min(zip((x if x is not None else 0.0 for x in total), range(len(rates)), rates))[2]


def forecast_month(monthly: DataFrame, first: int, month: int) -> DataFrame:
    """``product_id`` and ``forecast_quantity`` for ``month``, of each product sold before; later months have no influence."""
    rate = best_rate(monthly, first, month)
    return monthly.where(F.col("month") < month).groupBy("product_id").agg(_weighted_mean(first, month, rate).alias("forecast_quantity"))


def latest_and_next(monthly: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Forecasts for the latest month with sales, beside what was sold in it, and for the month after it.

    The first has ``actual_quantity`` besides. Without sales both are empty.
    """
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    if last is None:
        first = last = 0
    sold = monthly.where(F.col("month") == last).select("product_id", F.col("quantity").alias("actual_quantity"))
    latest = forecast_month(monthly, first, last).join(sold, "product_id", "left").fillna(0, ["actual_quantity"])
    return latest, forecast_month(monthly, first, last + 1)
