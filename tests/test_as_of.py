"""As-of lookups against a plain version, with one key that holds most rows."""

import datetime as dt
import random
from decimal import Decimal

from emporium.operators.as_of import as_of
from emporium.plans.as_of_reports import month_end_stock_value, sales_as_of_order_day
from emporium.schemas import INVENTORY_FEED

from tests import feeds as made_up

DAY0 = dt.date(2024, 1, 1)


def test_as_of_equals_brute_force(spark):
    rng = random.Random(5)
    key = lambda: rng.choice([1, 1, 1, 1, 2, 3, 4])
    day = lambda: DAY0 + dt.timedelta(rng.randrange(60))
    moments = [(key(), day()) for _ in range(3000)] + [(9, DAY0)]
    versions = [(key(), day(), n, f"v{n}") for n in range(400)] + [(5, DAY0, 1, "unasked")]
    got = as_of(spark.createDataFrame(moments, "k int, day date"), spark.createDataFrame(versions, "k int, day date, n int, v string"),
                ["k"], "day", ["n"], ["v"]).collect()
    wanted = set()
    for k, d in set(moments):
        own = sorted((n, at, v) for i, at, n, v in versions if i == k)
        held = [v for _, at, v in own if at <= d] or [v for _, _, v in own[:1]]
        wanted.add((k, d, held[-1] if held else None))
    assert len(got) == len(wanted) and {tuple(r) for r in got} == wanted


def test_sales_take_what_held_on_their_day(spark):
    # Deliveries 0, 1 and 2 were received on 3, 10 and 17 January 2022.
    customers = [made_up.customer(1, 1, 0, city="Old"), made_up.customer(1, 2, 1, city="New"), made_up.customer(1, 3, 2, city="New")]
    products = [made_up.product(7, 1, 0, price=None), made_up.product(7, 2, 1, price="2.50"), made_up.product(7, 3, 2, price="3.10")]
    sales = [(order, 7, 1, dt.date(2022, 1, day), 2) for order, day in ((1, 1), (2, 9), (3, 10), (4, 17), (5, 30))]
    sales = spark.createDataFrame(sales, "orderid long, productid long, customerid long, date date, quantity_sold int")
    c, p, _ = made_up.frames(spark, customers, products, [])
    got = {r.orderid: (r.version, r.city, r.list_value) for r in sales_as_of_order_day(sales, c, p).collect()}
    assert got == {1: (1, "Old", Decimal("5.00")), 2: (1, "Old", Decimal("5.00")), 3: (2, "New", Decimal("5.00")),
                   4: (2, "New", Decimal("6.20")), 5: (2, "New", Decimal("6.20"))}


def test_months_without_a_count_carry_the_last_one(spark):
    at = lambda m, d, h=0: dt.datetime(2022, m, d, h)
    counts = [(1, 7, 10, at(1, 31, 23), at(4, 2)), (2, 7, 5, at(1, 31, 23), at(2, 1)), (3, 7, None, at(2, 2), at(2, 2)),
              (4, 7, -4, at(4, 1), at(4, 1)), (5, 8, 3, at(3, 5), at(3, 5)), (5, 8, 3, at(3, 5), at(3, 5))]
    _, products, _ = made_up.frames(spark, [], [made_up.product(7, 1, 0, price="1.00"), made_up.product(7, 2, 9, price="1.25")], [])
    got = month_end_stock_value(spark.createDataFrame(counts, INVENTORY_FEED), products).collect()
    assert sorted((r.product_id, r.month_end.month, r.quantity, r.value) for r in got) == [
        (7, 1, 5, Decimal("5.00")), (7, 2, 5, Decimal("5.00")), (7, 3, 5, Decimal("6.25")), (7, 4, -4, Decimal("-5.00")),
        (8, 3, 3, None), (8, 4, 3, None)]
    assert month_end_stock_value(spark.createDataFrame([], INVENTORY_FEED), products).collect() == []
