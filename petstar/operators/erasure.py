"""Taking customers out of tables at their own request, while their sales stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.functions.convert import trimmed
from petstar.schema import CUSTOMER

# So many addresses are sent to all tasks; for more, the rows are shuffled.
BROADCAST_ADDRESSES = 100_000


def _address(email: str | Column) -> Column:
    """An address as it is compared: without case and surrounding white space; null if blank."""
    return F.nullif(F.lower(trimmed(email)), F.lit(""))


def erase_customers(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """``rows`` with everything about customers made null where ``customer_email`` is one of ``requests``.

    ``requests`` has a column ``customer_email``. Case and surrounding white space do not matter; null and blank
    addresses request and match nothing. All other cells stay as they are, and so do repeated rows.
    """
    asked = requests.select(_address("customer_email").alias("_asked")).where("_asked IS NOT NULL").distinct()
    if asked.count() <= BROADCAST_ADDRESSES:
        asked = F.broadcast(asked)
    personal = [c for c in rows.columns if c in CUSTOMER.columns]
    matched = rows.join(asked, _address(F.col("customer_email")) == F.col("_asked"), "left")
    return matched.withColumns({c: F.when(F.col("_asked").isNull(), F.col(c)) for c in personal}).select(*rows.columns)
