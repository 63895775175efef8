"""Small hand-built feeds for tests.  Every name, email and phone is made up for the tests."""

from __future__ import annotations

import datetime
import os
import tempfile
from decimal import Decimal

from emporium.schemas import CUSTOMER_FEED, ORDER_FEED, PRODUCT_FEED

T0 = datetime.datetime(2022, 1, 3, 6, 0, 0)


def customer(id, line_no, batch_no=0, firstname="Ana", lastname="Lee", birthdate="1980-01-02", email=None,
             phone=None, createdate="2020-05-06", address="1 Main St", city="Lakewick", country="Aldoria",
             postal="01234"):
    email = email if email is not None else f"c{id}@example.test"
    phone = phone if phone is not None else f"555{id:07d}"
    return (id, firstname, lastname, birthdate, email, phone, createdate, address, city, country, postal, batch_no,
            line_no, T0 + datetime.timedelta(days=7 * batch_no, seconds=line_no))


def product(id, line_no, batch_no=0, name=None, description="A thing", price="10.00", quantity=5, category=1,
            category_name="Handsets", category_description="Handsets and gear", supplier="Supplier A"):
    name = name if name is not None else f"Product {id}"
    return (id, name, description, Decimal(price) if price is not None else None, quantity, category, category_name,
            category_description, supplier, batch_no, line_no, T0 + datetime.timedelta(days=7 * batch_no))


def line(order_id, customer_id, product_id, line_no, batch_no=0, order_date="2022-01-05", quantity=1,
         total_amount="10.00"):
    return (order_id, customer_id, product_id, order_date, quantity,
            Decimal(total_amount) if total_amount is not None else None, batch_no, line_no,
            T0 + datetime.timedelta(days=7 * batch_no, seconds=line_no))


def frames(spark, customers, products, lines):
    return (spark.createDataFrame(customers, CUSTOMER_FEED), spark.createDataFrame(products, PRODUCT_FEED),
            spark.createDataFrame(lines, ORDER_FEED))


def write_feeds(spark, customers, products, lines, extra=None) -> str:
    """Write the feeds as Parquet to a fresh folder and return it."""
    folder = tempfile.mkdtemp(prefix="emporium-feeds-")
    c, p, o = frames(spark, customers, products, lines)
    for name, df in [("customer_feed", c), ("product_feed", p), ("order_feed", o)] + list((extra or {}).items()):
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
