"""Merging a raw batch into an existing star, checked against a brute-force answer.

The star and the batch are made up for the test.
"""

import datetime as dt

from petstar.operators.star import build_star, star_as_mart_input
from petstar.operators.upsert import upsert_batch
from petstar.schema import KEYED_DIMS
from tests.rows import raw_rows, sale


def test_existing_ids_stay_and_new_members_follow(spark):
    old_rows = [sale(), sale(customer=("Cy", None, "c@x.test")), sale(product=("Ball", "Toys"))]
    star = star_as_mart_input(build_star(raw_rows(spark, old_rows)))
    batch_rows = [sale(), sale(customer=("Cy", None, "c@x.test")),
                  sale(customer=("Di", "Ng", "d@x.test"), date="6/1/2022"),
                  sale(product=("ball", "Toys"), date="13/45/2021", customer_age="41"),
                  sale(product=("ball", "Toys"))]
    merged = upsert_batch(star, raw_rows(spark, batch_rows))

    for spec in KEYED_DIMS:
        before = {tuple(r[k] for k in spec.keys): r[spec.id_col] for r in star[spec.short].collect()}
        after = {}
        for r in merged[spec.short].collect():
            key = tuple(r[k] for k in spec.keys)
            assert key not in after, (spec.name, key)
            after[key] = r[spec.id_col]
        for key, i in before.items():
            assert after[key] == i
        batch_keys = {tuple(r.get(k) for k in spec.keys) for r in batch_rows}
        assert set(after) == set(before) | batch_keys
        new_ids = sorted(i for k, i in after.items() if k not in before)
        top = max(before.values())
        assert new_ids == list(range(top + 1, top + 1 + len(new_ids)))

    dates = {r.full_date: r.date_id for r in merged["date"].collect()}
    assert set(dates) == {dt.date(2021, 5, 7), dt.date(2022, 6, 1), None}

    old_sales = star["sales"].count()
    sales = merged["sales"].collect()
    assert len(sales) == old_sales + len(batch_rows)
    customers = {r.customer_id: (r.customer_first_name, r.customer_last_name, r.customer_email)
                 for r in merged["customer"].collect()}
    products = {r.product_id: r.product_name for r in merged["product"].collect()}
    new = merged["new_sales"].collect()
    assert [customers.get(r.customer_id) for r in new] == [
        ("Ann", "Lee", "ann@x.test"), None, ("Di", "Ng", "d@x.test"),
        ("Ann", "Lee", "ann@x.test"), ("Ann", "Lee", "ann@x.test")]
    assert [products[r.product_id] for r in new] == ["Bone", "Bone", "Bone", "ball", "ball"]
    assert [r.date_id is None for r in new] == [False, False, False, True, False]
