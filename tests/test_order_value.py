"""Payments split over products, price changes and the backlog on small made-up feeds."""

import datetime as dt
from decimal import Decimal as D

from emporium.plans.order_value import allocate_order_revenue, order_backlog, price_change_effect
from emporium.schemas import INVENTORY_FEED

from tests import feeds as made_up

DAY = dt.date(2022, 1, 5)


def split(spark, lines, payments):
    sales = spark.createDataFrame([(o, p, 1, DAY, None if v is None else D(v)) for o, p, v in lines],
                                  "orderid bigint, productid bigint, customerid bigint, date date, list_value decimal(23,2)")
    paid = spark.createDataFrame([(o, D(v)) for o, v in payments], "orderid bigint, amount decimal(10,2)")
    return {(r.orderid, r.productid): str(r.revenue) for r in allocate_order_revenue(sales, paid).collect()}


def test_revenue_adds_up_to_the_payment(spark):
    lines = [(1, 1, "1.00"), (1, 2, "1.00"), (1, 3, "1.00"),  # a tie: the odd cent goes to the smallest id
             (2, 1, "0.00"), (2, 2, "-5.00"), (2, 3, None),  # nothing weighs: equal shares
             (3, 1, "2.00"), (3, 2, "1.00"),  # a refund is rounded down too
             (4, 1, "-3.00"), (4, 2, "0.01"), (5, 1, "99999999999999999999.99"), (5, 2, "99999999999999999999.98")]
    payments = [(1, "10.00"), (2, "1.00"), (3, "-10.00"), (4, "7.00"), (5, "99999999.99")]
    assert split(spark, lines, payments) == {
        (1, 1): "3.34", (1, 2): "3.33", (1, 3): "3.33", (2, 1): "0.34", (2, 2): "0.33", (2, 3): "0.33",
        (3, 1): "-6.67", (3, 2): "-3.33", (4, 1): "0.00", (4, 2): "7.00", (5, 1): "50000000.00", (5, 2): "49999999.99"}


def test_units_around_a_price_change(spark):
    # Deliveries 4 and 5 were received on 31 January and 7 February 2022.
    products = [made_up.product(7, 1, 0), made_up.product(7, 2, 1, price=None), made_up.product(7, 3, 2), made_up.product(7, 4, 4, price="12.00"),
                made_up.product(7, 4, 4, price="12.00"), made_up.product(7, 5, 5, price="9.00"), made_up.product(8, 6, 0)]
    sold = [("2022-01-02", 1), ("2022-01-03", 2), ("2022-01-30", 4), ("2022-01-31", 8), ("2022-02-27", 16), ("2022-02-28", 32)]
    lines = [made_up.line(n, 1, 7, n, order_date=day, quantity=q) for n, (day, q) in enumerate(sold)]
    _, p, o = made_up.frames(spark, [], products, [*lines, lines[0], made_up.line(9, 1, 7, 9, order_date="2022-01-99")])
    got = {r.line_no: (str(r.old_price), str(r.new_price), r.units_before, r.units_after, r.complete) for r in price_change_effect(p, o).collect()}
    assert got == {4: ("10.00", "12.00", 6, 24, True), 5: ("12.00", "9.00", 12, 48, False)}
    got = price_change_effect(p, o.limit(0)).collect()
    assert [(r.units_before, r.units_after, r.complete) for r in got] == [(0, 0, False)] * 2


def test_first_orders_get_the_stock(spark):
    made = made_up.T0 + dt.timedelta(seconds=1)
    counts = [(1, 7, 99, made - dt.timedelta(1), made), (2, 7, 5, made, made), (2, 7, 5, made, made), (3, 8, -2, made, made), (4, 7, None, made, made + dt.timedelta(9))]
    lines = [made_up.line(1, 1, 7, 1, quantity=50),  # received when the count was made: already off the shelf
             made_up.line(2, 1, 7, 2, quantity=3), made_up.line(2, 1, 7, 2, quantity=3), made_up.line(3, 1, 7, 9000, quantity=4),
             made_up.line(4, 1, 7, 9001, quantity=1), made_up.line(2, 1, 8, 5, quantity=1), made_up.line(5, 1, 9, 6), made_up.line(6, 1, 7, 7, quantity=-1)]
    got = order_backlog(made_up.frames(spark, [], [], lines)[2], spark.createDataFrame(counts, INVENTORY_FEED)).collect()
    assert {r.line_no: (r.served, r.waiting, r.order_ready) for r in got} == {
        2: (3, 0, False), 5: (0, 1, False), 9000: (2, 2, False), 9001: (0, 1, False)} and len(got) == 4
