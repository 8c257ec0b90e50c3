"""SQL text of the raw-value conversions, for reference queries run in another SQL engine.

The fragments state the conversion rules of ``petstar.functions.convert`` in
plain SQL (regular expressions, TRY_CAST, strptime) so that an independent
engine can recompute every table from the same raw inputs.
"""

from __future__ import annotations


def _trim(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def int_sql(c: str) -> str:
    t = _trim(c)
    return (rf"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\.[0-9]+)?') "
            rf"THEN TRY_CAST(regexp_extract({t}, '^[+-]?[0-9]+') AS INTEGER) END)")


def double_sql(c: str) -> str:
    t = _trim(c)
    return (rf"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
            rf"AND NOT isinf(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)")


def date_sql(c: str) -> str:
    return (rf"(CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            rf"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END)")


_KIND = {
    "customer_age": int_sql, "product_quantity": int_sql, "product_reviews": int_sql,
    "sale_quantity": int_sql, "product_price": double_sql, "product_weight": double_sql,
    "product_rating": double_sql, "sale_total_price": double_sql, "sale_date": date_sql,
}


def typed_sql(c: str) -> str:
    """The raw column ``c`` converted by its rule (or as is), aliased to its own name."""
    fn = _KIND.get(c)
    return f"{fn(c)} AS {c}" if fn else c


def nulls_first(cols) -> str:
    return ", ".join(f"{c} NULLS FIRST" for c in cols)


def nulls_last(cols) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)
