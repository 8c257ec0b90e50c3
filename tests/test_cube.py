"""The cube of sales against counting by hand. Every sale is made up for the test."""

import random
from itertools import combinations

from petstar.operators.cube import HEADINGS, sales_cube


def star(spark, sales):
    return {
        "sales": spark.createDataFrame(sales, "date_id long, product_id long, store_id long, customer_id long, sale_total_price double"),
        "date": spark.sql("SELECT id AS date_id, make_date(2020 + CAST(id AS INT), 1, 1) AS full_date FROM range(3)"),
        "product": spark.sql("SELECT id AS product_id, IF(id = 0, NULL, concat('p', id % 2)) AS product_category FROM range(4)"),
        "store": spark.sql("SELECT id AS store_id, concat('s', id % 2) AS store_country FROM range(3)"),
        "customer": spark.sql("SELECT id AS customer_id, concat('c', id % 3) AS customer_country FROM range(8)"),
    }


def test_customers_are_counted_once_in_every_group(spark):
    rng = random.Random(5)
    sales = [(*(rng.choice([None, *range(n)]) for n in (4, 5, 3, 9)), 2.0) for _ in range(300)]
    groups = {}
    for date, product, store, customer, _ in sales:
        values = (2020 + date if date in range(3) else None, f"p{product % 2}" if product in range(1, 4) else None,
                  f"s{store % 2}" if store is not None else None, f"c{customer % 3}" if customer in range(8) else None)
        for n in range(5):
            for chosen in combinations(range(4), n):
                key = (",".join(HEADINGS[i] for i in chosen), *(values[i] if i in chosen else None for i in range(4)))
                groups.setdefault(key, []).append(customer)
    want = {(*key, 2.0 * len(c), len(c), len(set(c) - {None})) for key, c in groups.items()}
    got = [tuple(r) for r in sales_cube(star(spark, sales)).collect()]
    assert set(got) == want and len(got) == len(want)


def test_only_rows_of_all_customers_together_are_repeated(spark):
    plan = sales_cube(star(spark, [(0, 1, 1, 1, 2.0)]))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    repeated = next(i for i, line in enumerate(plan) if "Generate" in line)
    grouped_by = plan[repeated + 1].split("]")[0]
    assert "Aggregate [year" in grouped_by and "customer_id" not in grouped_by
