"""Mistyped names, customers of a period, and marts changed without their old sales. Every row is made up for the test."""

import datetime
import random

from petstar.operators import marts, periods
from petstar.operators.namesakes import mistyped_customers
from petstar.plans import etl
from petstar.sources.catalog import TableStore
from tests.rows import raw_rows, sale


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def test_names_one_character_apart(spark):
    rng = random.Random(4)
    names = [("Anna", "Berg"), ("Ana", "Berg"), ("anna", "Berg"), ("Anna", "Berg "), ("Anan", "Berg"), ("Annaa", "Berg"), ("", "Berg"), ("B", "erg"), (None, "Berg"), ("用é", "x")]
    names += [("".join(rng.choices("abé", k=rng.randint(0, 4))), rng.choice(["x", "用", ""])) for _ in range(80)]
    got = mistyped_customers(raw_rows(spark, [sale(customer=(a, b, None)) for a, b in names + names[:5]])).collect()
    full = [f"{a} {b}" for a, b in names + names[:5] if a is not None]
    want = {(a, b, full.count(a), full.count(b)) for a in set(full) for b in set(full) if a < b and _one_edit(a, b)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_customers_of_any_period_within_five_percent(spark):
    rng, start = random.Random(5), datetime.date(2021, 1, 1)
    days = [(i, start + datetime.timedelta(i)) for i in range(0, 200) if i // 30 != 3]
    sales = [(rng.choice([None, *range(3_000)]), rng.choice(days)[0]) for _ in range(12_000)] + [(1, None)]
    daily = periods.daily_customers(spark.createDataFrame(sales, "customer_id long, date_id long"),
                                    spark.createDataFrame([*days, (999, None)], "date_id long, full_date date")).cache()
    day = dict(days)

    def exact(first, last):
        return len({c for c, d in sales if c is not None and d is not None and first <= day[d] <= last})

    def close(a, b):
        return abs(a - b) <= 0.05 * b

    for a, b in ((0, 0), (3, 80), (0, 199), (95, 95)):
        first, last = start + datetime.timedelta(a), start + datetime.timedelta(b)
        assert close(periods.customers_between(daily, first, last), exact(first, last))
    months = sorted({d.replace(day=1) for _, d in days})
    got = {(r.first_month, r.last_month): r.num_customers for r in periods.period_customers(daily).collect()}
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), n in got.items():
        assert close(n, exact(a, (b + datetime.timedelta(31)).replace(day=1) - datetime.timedelta(1)))


def test_changes_in_any_order_equal_a_rebuild(spark, scratch):
    rng, columns = random.Random(6), "customer_id long, seller_id long, product_id long, store_id long, supplier_id long, date_id long, sale_quantity int, sale_total_price double"
    rows = [(*(rng.choice([None, 1, 2, 3]) for _ in range(6)), rng.choice([None, 1, 2]), rng.choice([None, 0.1, 2.25, 7.3])) for _ in range(60)]
    star = {"product": spark.sql("SELECT id AS product_id, 'p' || id AS product_name, NULL AS product_category, id / 3D AS product_rating, CAST(id AS INT) AS product_reviews, id * 1.1D AS product_price FROM range(1, 4)"),
            "customer": spark.sql("SELECT id AS customer_id, 'c' AS customer_first_name, 'd' || id % 2 AS customer_last_name, 'x' AS customer_country FROM range(1, 4)"),
            "store": spark.sql("SELECT id AS store_id, 's' || id AS store_name, 't' AS store_city, 'u' AS store_country FROM range(1, 4)"),
            "supplier": spark.sql("SELECT id AS supplier_id, 's' || id AS supplier_name, 'u' AS supplier_country FROM range(1, 4)"),
            "date": spark.sql("SELECT id AS date_id, 2021 AS year, CAST(id AS INT) AS month FROM range(1, 4)")}
    old, added, removed = rows[:40], rows[40:], [r for r in rows[:40] if r[3] == 2 or r[5] == 1]
    store = TableStore(spark, "changed_marts", scratch)
    etl.store_totals({**star, "sales": spark.createDataFrame(old, columns)}, store)
    changes = [(*r, 1) for r in added] + [(*r, -1) for r in removed]
    rng.shuffle(changes)
    for batch, part in (("a", changes[:7]), ("b", changes[7:]), ("a", changes[:7])):
        got = etl.change_marts(star, spark.createDataFrame(part, columns + ", change int"), store, batch)
    left = list(rows)
    for r in removed:
        left.remove(r)
    want = marts.build_marts({**star, "sales": spark.createDataFrame(left, columns)})
    for name, mart in want.items():
        def rounded(df):
            return sorted(str(tuple(round(v, 6) if isinstance(v, float) else v for v in r)) for r in df.collect())
        assert rounded(got[name]) == rounded(mart), name
