"""Reports and tables on small made-up rows with results worked out by hand, and the error of approximate ones."""

import datetime as dt
from decimal import Decimal

from emporium.plans import approx, customers, normalize, reports, stock
from emporium.schemas import ORDER_FEED
from tests.feeds import customer, frames, line, product


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_customer_and_product_tables(spark):
    feeds = frames(spark, [customer(1, 1, address="1 Main St", city="Lakewick"), customer(2, 2, city="Elsewhere")],
                   [product(10, 1, price="2.50", supplier="B"), product(11, 2, price="2.49", supplier="A")], [])
    addresses = spark.createDataFrame([(7, "1 Main St", "Lakewick"), (8, "1 Main St", "Hillford")],
                                      "id long, address string, city string")
    born, created = dt.date(1980, 1, 2), dt.date(2020, 5, 6)
    assert rows(normalize.customer_table(feeds[0], addresses)) == [
        (1, "Ana", "Lee", born, "c1@example.test", "5550000001", 7, created),
        (2, "Ana", "Lee", born, "c2@example.test", "5550000002", None, created)]
    suppliers = spark.createDataFrame([(1, "A"), (2, "B")], "id long, name string")
    assert rows(normalize.product_table(feeds[1], suppliers)) == [
        (10, "Product 10", "A thing", 3, 5, 1, 2), (11, "Product 11", "A thing", 2, 5, 1, 1)]


def test_running_totals_skip_missing_months(spark):
    monthly = spark.createDataFrame([(2024, 3, Decimal(7)), (2023, 12, Decimal(10)), (2024, 1, Decimal(5))],
                                    "year int, month int, total_sales decimal(20,2)")
    assert rows(reports.running_monthly_sales(monthly)) == [
        (2023, 12, 10, 10, 10, None), (2024, 1, 5, 5, 15, 10), (2024, 3, 7, 12, 22, 5)]


def test_stock_cover_counts_the_last_four_weeks(spark):
    inventory = spark.createDataFrame([(1, 10, 7), (2, 11, 3)], "id long, product_id long, quantity long")
    sales = spark.createDataFrame([(10, dt.date(2024, 1, 1), 14), (10, dt.date(2023, 12, 31), 50), (12, dt.date(2024, 1, 28), 1)],
                                  "productid long, date date, quantity_sold int")
    assert rows(stock.stock_cover(inventory, sales)) == [(10, 7, 14, 14.0), (11, 3, 0, None)]


def test_customers_are_one_person_by_email_or_phone(spark):
    feed = frames(spark, [customer(1, 1, email=" Same@Example.test\t", phone="1"), customer(2, 2, email="same@example.TEST", phone="2"),
                          customer(4, 3, phone="2"), customer(3, 4, phone="2 "), customer(5, 5, email="", phone=""),
                          customer(6, 6, email=" ", phone="")], [], [])[0]
    assert rows(customers.identity_clusters(feed)) == [(1, 1, 3), (2, 1, 3), (3, 3, 1), (4, 1, 3), (5, 5, 1), (6, 6, 1)]


def test_approximate_reports_keep_their_error(spark):
    lines = [line(i, i, 10 if i % 200 else 11, i, total_amount=f"{i}.00") for i in range(1, 3001)]
    lines += [lines[0], line(9000, None, None, 9000, total_amount=None), line(9001, 1, 10, 9001, order_date="2022-1-5")]
    feed = spark.createDataFrame(lines, ORDER_FEED)
    (year, month, count, distinct), = rows(approx.approx_customers_by_month(feed))
    assert (year, month, count) == (2022, 1, 3000) and abs(distinct - 3000) <= 150
    (_, _, orders, p50, p90), = rows(approx.approx_order_amount_quantiles(feed))
    assert orders == 3000 and abs(p50 - 1500) <= 30 and abs(p90 - 2700) <= 30
    (heavy, share), = rows(approx.heavy_products(feed))
    assert heavy == 10 and abs(share - 2987 / 3003) < 0.001
    sample = rows(approx.sample_orders_by_month(feed))
    assert sample == rows(approx.sample_orders_by_month(feed.repartition(3)))
    assert abs(len(sample) - 30) <= 4 * (3001 * 0.01 * 0.99) ** 0.5 and {r[1:] for r in sample} == {(2022, 1)}
