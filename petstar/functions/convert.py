"""Text to typed value conversions for the raw sales columns.

Every conversion is a built-in Spark expression (JVM side, inside whole-stage
codegen) and never throws: text that does not fit the rule becomes null, with
ANSI mode on or off.

Rules:
- whole numbers: after trimming white space, an optional sign, digits and an
  optional '.' plus digits; the fraction is truncated toward zero. Exponents,
  thousands marks, words and out-of-range values give null.
- decimals: after trimming, an optional sign, digits with an optional fraction,
  and an optional exponent. Currency signs, thousands marks and words give null.
- sale date: the whole text is month/day/year with one or two digit month and
  day and a four digit year, and a real calendar date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends before numbers are read: space, tab, line feed,
# vertical tab, form feed, carriage return (the \s class of Java regular expressions).
_WHITE_SPACE = " \t\n\u000b\f\r"
_INT_TEXT = r"^([+-]?[0-9]+)(\.[0-9]+)?$"
_DOUBLE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    return F.trim(_col(c), F.lit(_WHITE_SPACE))


def to_int(c: str | Column) -> Column:
    """Whole-number text to int, truncating a fraction; null when it does not fit."""
    t = trimmed(c)
    whole = F.substring_index(t, ".", 1)
    return F.when(t.rlike(_INT_TEXT), whole.try_cast("int"))


def to_double(c: str | Column) -> Column:
    """Decimal text to double; null when it is not a plain decimal number."""
    t = trimmed(c)
    v = F.when(t.rlike(_DOUBLE_TEXT), t.try_cast("double"))
    # An exponent beyond the double range reads as infinity: out of range, so null.
    return F.when(~F.abs(v).eqNullSafe(F.lit(float("inf"))), v)


def to_sale_date(c: str | Column) -> Column:
    """M/d/yyyy text to a date; null for other layouts and impossible dates."""
    s = _col(c)
    return F.when(s.rlike(_DATE_TEXT), F.try_to_date(s, "M/d/yyyy"))


def converters() -> dict[str, callable]:
    """Map of converted raw column name to its conversion function."""
    out = {c: to_int for c in ("customer_age", "product_quantity", "product_reviews",
                               "sale_quantity")}
    out.update({c: to_double for c in ("product_price", "product_weight", "product_rating",
                                       "sale_total_price")})
    out["sale_date"] = to_sale_date
    return out
