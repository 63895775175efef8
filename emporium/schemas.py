"""Schemas of the raw feeds, the operational model and the star schema.

Constraints are kept as plain data next to the column lists so that the
integrity checks and the writers read them from one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

L, I, S, D, B = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.BooleanType()
TS = T.TimestampNTZType()
MONEY_FEED = T.DecimalType(12, 2)
MONEY_DWH = T.DecimalType(10, 2)


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


# --- raw feeds, as delivered ---------------------------------------------------------------
CUSTOMER_FEED = _schema(
    ("id", L), ("firstname", S), ("lastname", S), ("birthdate", S), ("email", S), ("phone", S),
    ("createdate", S), ("address", S), ("city", S), ("country", S), ("postal", S),
    ("batch_no", I), ("line_no", L), ("received_at", TS))
PRODUCT_FEED = _schema(
    ("id", L), ("name", S), ("description", S), ("price", MONEY_FEED), ("quantity", L), ("category", L),
    ("category_name", S), ("category_description", S), ("supplier", S),
    ("batch_no", I), ("line_no", L), ("received_at", TS))
ORDER_FEED = _schema(
    ("order_id", L), ("customer_id", L), ("product_id", L), ("order_date", S), ("quantity", L),
    ("total_amount", MONEY_FEED), ("batch_no", I), ("line_no", L), ("received_at", TS))
REVIEW_FEED = _schema(
    ("review_id", L), ("product_id", L), ("customer_id", L), ("rating", I), ("comment", S),
    ("review_date", S), ("received_at", TS))
CART_FEED = _schema(("cart_id", L), ("customer_id", L), ("creation_date", S))
CART_LINE_FEED = _schema(
    ("cart_line_id", L), ("cart_id", L), ("product_id", L), ("quantity", L), ("price", MONEY_FEED),
    ("added_at", TS))
INVENTORY_FEED = _schema(
    ("count_id", L), ("product_id", L), ("quantity", L), ("counted_at", TS), ("received_at", TS))

FEEDS = {
    "customer_feed": CUSTOMER_FEED,
    "product_feed": PRODUCT_FEED,
    "order_feed": ORDER_FEED,
    "review_feed": REVIEW_FEED,
    "cart_feed": CART_FEED,
    "cart_line_feed": CART_LINE_FEED,
    "inventory_feed": INVENTORY_FEED,
}


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str = "id"


@dataclass(frozen=True)
class TableSpec:
    """A stored table: columns in table order, and the constraints it must satisfy."""

    name: str
    schema: T.StructType
    primary_key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    not_null: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> tuple[str, ...]:
        return self.not_null or self.primary_key


def _op(name, cols, unique=(), fks=()):
    schema = _schema(*cols)
    # Every operational column is declared NOT NULL.
    return TableSpec(name, schema, ("id",), tuple(unique), tuple(fks), tuple(f.name for f in schema.fields))


# --- operational model ---------------------------------------------------------------------
OPERATIONAL = {
    t.name: t for t in [
        _op("country", [("id", L), ("country", S)], unique=[("country",)]),
        _op("city", [("id", L), ("city", S), ("country_id", L)], unique=[("city",)],
            fks=[ForeignKey("country_id", "country")]),
        _op("address", [("id", L), ("address", S), ("city_id", L), ("postal_code", S)],
            unique=[("address", "city_id")], fks=[ForeignKey("city_id", "city")]),
        _op("customer", [("id", L), ("first_name", S), ("last_name", S), ("birthdate", D), ("email", S),
                         ("phone", S), ("address_id", L), ("create_date", D)],
            unique=[("email",), ("phone",)], fks=[ForeignKey("address_id", "address")]),
        _op("category", [("id", L), ("name", S), ("description", S)], unique=[("name",)]),
        _op("supplier", [("id", L), ("name", S)], unique=[("name",)]),
        _op("product", [("id", L), ("name", S), ("description", S), ("price", L), ("quantity", L),
                        ("category_id", L), ("supplier_id", L)],
            unique=[("name",)], fks=[ForeignKey("category_id", "category"), ForeignKey("supplier_id", "supplier")]),
        _op("orders", [("id", L), ("customer_id", L), ("date", D), ("amount", L)],
            fks=[ForeignKey("customer_id", "customer")]),
        _op("orderdetail", [("id", L), ("order_id", L), ("product_id", L), ("quantity", L), ("unit_price", L)],
            fks=[ForeignKey("order_id", "orders"), ForeignKey("product_id", "product")]),
        _op("inventory", [("id", L), ("product_id", L), ("quantity", L)], unique=[("product_id",)],
            fks=[ForeignKey("product_id", "product")]),
        _op("review", [("id", L), ("product_id", L), ("customer_id", L), ("rating", I), ("comment", S), ("date", D)],
            fks=[ForeignKey("product_id", "product"), ForeignKey("customer_id", "customer")]),
        _op("cart", [("id", L), ("customer_id", L), ("creation_date", D)],
            fks=[ForeignKey("customer_id", "customer")]),
        _op("cartitem", [("id", L), ("cart_id", L), ("product_id", L), ("quantity", L), ("price", L)],
            fks=[ForeignKey("cart_id", "cart"), ForeignKey("product_id", "product")]),
    ]
}

# Tables the ingest writes, parents before children.
INGEST_TABLES = ["country", "city", "address", "customer", "supplier", "category", "product", "orders", "orderdetail"]


def _dwh(name, cols, key, unique=(), fks=()):
    return TableSpec(name, _schema(*cols), tuple(key), tuple(unique), tuple(fks))


# --- star schema ---------------------------------------------------------------------------
WAREHOUSE = {
    t.name: t for t in [
        _dwh("dim_customer", [("customerid", L), ("firstname", S), ("lastname", S), ("email", S), ("address", S),
                              ("startdate", D), ("enddate", D), ("iscurrent", B)], ["customerid"]),
        _dwh("dim_product", [("productid", L), ("name", S), ("category", S), ("price", MONEY_DWH)], ["productid"]),
        _dwh("dim_time", [("date", D), ("month", I), ("quarter", I), ("year", I)], ["date"]),
        _dwh("dim_order", [("orderid", L), ("customerid", L), ("orderdate", D), ("totalamount", MONEY_DWH)],
             ["orderid"]),
        _dwh("fact_sales", [("salesid", L), ("orderid", L), ("productid", L), ("customerid", L), ("date", D),
                            ("quantity_sold", I), ("total_sales", MONEY_DWH)], ["salesid"],
             unique=[("orderid", "productid")],
             fks=[ForeignKey("productid", "dim_product", "productid"),
                  ForeignKey("customerid", "dim_customer", "customerid"),
                  ForeignKey("date", "dim_time", "date"),
                  ForeignKey("orderid", "dim_order", "orderid")]),
        _dwh("fact_payment", [("paymentid", L), ("orderid", L), ("customerid", L), ("date", D),
                              ("amount", MONEY_DWH)], ["paymentid"],
             fks=[ForeignKey("orderid", "dim_order", "orderid"),
                  ForeignKey("customerid", "dim_customer", "customerid"),
                  ForeignKey("date", "dim_time", "date")]),
    ]
}

# Dimensions before facts.
WAREHOUSE_TABLES = ["dim_customer", "dim_product", "dim_time", "dim_order", "fact_sales", "fact_payment"]

# Write order in waves: tables of one wave do not refer to each other.
INGEST_WAVES = [["country", "supplier", "category"], ["city"], ["address"], ["customer", "product"], ["orders"],
                ["orderdetail"]]
WAREHOUSE_WAVES = [["dim_customer", "dim_product", "dim_time", "dim_order"], ["fact_sales", "fact_payment"]]
