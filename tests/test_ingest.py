from collections import Counter

import pytest

from emporium.plans.ingest import loaded_model, screen_lines
from emporium.plans.warehouse import build_warehouse
from emporium.sources.feeds import Feeds
from tests.feeds import customer, frames, line, product, write_feeds


@pytest.fixture(scope="module")
def model(spark):
    customers = [
        customer(1, 1, city="Paris", country="France", postal="75001", address="1 Rue"),
        customer(2, 2, lastname=None),                                     # missing
        customer(3, 3, birthdate="31/12/1980"),                            # bad_date
        customer(4, 4, email="c1@example.test"),                           # duplicate email of 1
        customer(5, 5, phone="5550000004"),                                # phone of rejected 4: accepted
        customer(6, 6, city="Paris", country="USA", address="1 Rue", postal="99999"),  # city stays French
        customer(1, 7, batch_no=1, email="new@example.test"),            # later version: repeat
        customer(7, 8, address="1 Rue", city="Lyon", country="France", postal="69001"),
    ]
    customers.append(customers[0])                                        # exact copy: repeat
    products = [
        product(10, 1, price="12.50", category=1, category_name="Handsets"),
        product(11, 2, category=7, category_name="Audio", supplier="Supplier B"),
        product(12, 3, category=9, category_name="Handsets"),             # category 9 reuses a name: duplicate
        product(13, 4, name="Product 10"),                                # duplicate name
        product(14, 5, price=None),                                       # missing
        product(10, 6, batch_no=1, price="99.00"),                        # repeat
    ]
    lines = [
        line(100, 1, 10, 1, quantity=3, total_amount="10.00"),
        line(100, 1, 11, 2, quantity=2, total_amount="10.00"),
        line(101, 5, 10, 3, quantity=1, total_amount="10.10"),
        line(101, 5, 11, 4, quantity=1, total_amount="10.20"),            # conflict, although both round to 10
        line(102, 5, 10, 5, quantity=1, total_amount="2.50"),
        line(102, 5, 10, 6, quantity=5, total_amount="2.50"),             # same pair: dropped from facts
        line(103, 2, 10, 7),                                              # unknown_ref (customer 2 rejected)
        line(104, 1, None, 8),                                            # missing
        line(105, 1, 10, 9, order_date="2022-02-30"),                     # bad_date
        line(106, 7, 11, 10, order_date="2022-03-01", total_amount="5.00"),
    ]
    lines.append(lines[0])                                                # exact copy: kept
    c, p, o = frames(spark, customers, products, lines)
    return loaded_model(c, p, o)


def test_quarantine_reasons(model):
    got = Counter((r.feed, r.line_no, r.reason) for r in model.quarantine.collect())
    assert got == Counter({
        ("customer_feed", 2, "missing"): 1, ("customer_feed", 3, "bad_date"): 1,
        ("customer_feed", 4, "duplicate"): 1, ("customer_feed", 7, "repeat"): 1,
        ("customer_feed", 1, "repeat"): 1,
        ("product_feed", 3, "duplicate"): 1, ("product_feed", 4, "duplicate"): 1,
        ("product_feed", 5, "missing"): 1, ("product_feed", 6, "repeat"): 1,
        ("order_feed", 4, "conflict"): 1, ("order_feed", 7, "unknown_ref"): 1,
        ("order_feed", 8, "missing"): 1, ("order_feed", 9, "bad_date"): 1,
    })


def test_places_first_wins(model):
    t = model.tables
    assert sorted((r.id, r.country) for r in t.country.collect()) == [(1, "France"), (2, "Aldoria"), (3, "USA")]
    cities = {r.city: r.country_id for r in t.city.collect()}
    assert cities["Paris"] == 1 and cities["Lyon"] == 1
    addresses = sorted((r.address, r.city_id, r.postal_code) for r in t.address.collect())
    paris, lyon = [c.id for c in t.city.collect() if c.city in ("Paris",)][0], \
        [c.id for c in t.city.collect() if c.city == "Lyon"][0]
    assert ("1 Rue", paris, "75001") in addresses and ("1 Rue", lyon, "69001") in addresses
    assert sorted(r.id for r in t.customer.collect()) == [1, 5, 6, 7]
    assert {r.id: r.email for r in t.customer.collect()}[1] == "c1@example.test"


def test_products_and_categories(model):
    t = model.tables
    assert sorted((r.id, r.price) for r in t.product.collect()) == [(10, 13), (11, 10)]
    assert sorted((r.id, r.name) for r in t.category.collect()) == [(1, "Handsets"), (7, "Audio")]
    assert sorted((r.id, r.name) for r in t.supplier.collect()) == [(1, "Supplier A"), (2, "Supplier B")]


def test_lines_and_headers(model):
    t = model.tables
    details = sorted((r.id, r.order_id, r.product_id, r.quantity, r.unit_price) for r in t.orderdetail.collect())
    assert [d[0] for d in details] == list(range(1, 8))
    assert Counter((d[1], d[2]) for d in details)[(100, 10)] == 2       # exact copy kept
    headers = sorted((r.id, r.customer_id, str(r.date), r.amount) for r in t.orders.collect())
    assert headers == [(100, 1, "2022-01-05", 10), (101, 5, "2022-01-05", 10), (102, 5, "2022-01-05", 3),
                       (106, 7, "2022-03-01", 5)]


def test_warehouse_facts(model):
    wh = build_warehouse(model.tables)
    facts = sorted((r.orderid, r.productid, r.quantity_sold, float(r.total_sales)) for r in wh.fact_sales.collect())
    assert facts == [(100, 10, 3, 30.0), (100, 11, 2, 20.0), (101, 10, 1, 10.0), (102, 10, 1, 3.0),
                     (106, 11, 1, 5.0)]
    assert sorted(r.salesid for r in wh.fact_sales.collect()) == [1, 2, 3, 4, 5]
    payments = sorted((r.paymentid, float(r.amount)) for r in wh.fact_payment.collect())
    assert payments == [(100, 10.0), (101, 10.0), (102, 3.0), (106, 5.0)]
    assert sorted(r.category for r in wh.dim_product.collect()) == ["1", "7"]
    assert sorted((r.customerid, r.address) for r in wh.dim_customer.collect())[0] == (1, "1 Rue")
    months = sorted((str(r.date), r.month, r.quarter, r.year) for r in wh.dim_time.collect())
    assert months == [("2022-01-05", 1, 1, 2022), ("2022-03-01", 3, 1, 2022)]


def test_order_lines_are_screened_once(spark):
    folder = write_feeds(spark, [customer(1, 1)], [product(10, 1)], [line(100, 1, 10, 1), line(101, 2, 10, 2), line(100, 1, 10, 3, total_amount="9.00")])
    feeds = Feeds(spark, folder)
    accepted, rejected = screen_lines(feeds.orders, feeds.customers, feeds.products)
    assert [r.line_no for r in accepted.collect()] == [1]
    assert {(r.line_no, r.reason) for r in rejected.collect()} == {(2, "unknown_ref"), (3, "conflict")}
    # Both read the same judged lines, not the feed with all its joins again.
    assert set(accepted.inputFiles()) == set(rejected.inputFiles())
    assert not any(folder in file for file in accepted.inputFiles())
