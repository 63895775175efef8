"""Normalise the three shop feeds into the nine operational tables.

Every function takes feed rows in their delivered form (``batch_no`` and
``line_no`` give the order) and returns a table in the operational schema.
The same functions build the tables from all feed rows and, in the ingest,
from the rows that passed screening.

Natural keys compare exactly (case, blanks and Unicode matter); generated ids
follow the first appearance of each key, without gaps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import iso_date, round_whole
from emporium.operators.ids import expand_copies, number_rows
from emporium.operators.ordering import collapse_copies, first_per_key

ORDER = ["batch_no", "line_no"]


def _numbered_firsts(rows: DataFrame, keys: list[str], payload: list[str] = ()) -> DataFrame:
    """One row per non-null key, numbered 1, 2, ... by the key's first row."""
    present = rows
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    firsts = first_per_key(present, keys, ORDER, payload)
    return number_rows(firsts, ORDER)


def country_table(customers: DataFrame) -> DataFrame:
    """One row per country name, ids in order of first appearance."""
    return _numbered_firsts(customers, ["country"]).select("id", "country")


def city_table(customers: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per city name; the country of the city's first row wins."""
    cities = _numbered_firsts(customers, ["city"], ["country"])
    ids = countries.select(F.col("id").alias("country_id"), F.col("country"))
    return cities.join(ids, "country", "left").select("id", "city", "country_id")


def _address_rows(customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Addresses keyed by street text and city name, with their ids and city ids."""
    addresses = _numbered_firsts(customers, ["address", "city"], ["postal"])
    ids = cities.select(F.col("id").alias("city_id"), "city")
    return addresses.join(ids, "city", "left").select("id", "address", "city", "city_id",
                                                      F.col("postal").alias("postal_code"))


def address_table(customers: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per (street text, city); the first postal code seen wins."""
    return _address_rows(customers, cities).select("id", "address", "city_id", "postal_code")


def customer_table(customers: DataFrame, addresses_by_name: DataFrame) -> DataFrame:
    """One row per feed row, with the address id resolved by street text and city name."""
    ids = addresses_by_name.select(F.col("id").alias("address_id"), "address", "city")
    joined = customers.join(ids, ["address", "city"], "left")
    return joined.select(
        "id",
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        iso_date("birthdate").alias("birthdate"),
        "email",
        "phone",
        "address_id",
        iso_date("createdate").alias("create_date"),
    )


def supplier_table(products: DataFrame) -> DataFrame:
    """One row per supplier name, ids in order of first appearance."""
    return _numbered_firsts(products, ["supplier"]).select("id", F.col("supplier").alias("name"))


def category_table(products: DataFrame) -> DataFrame:
    """One row per category id; the name and description of its first row win."""
    present = products.where(F.col("category").isNotNull())
    firsts = first_per_key(present, ["category"], ORDER, ["category_name", "category_description"])
    return firsts.select(F.col("category").alias("id"), F.col("category_name").alias("name"),
                         F.col("category_description").alias("description"))


def product_table(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One row per feed row; prices rounded to whole units, supplier ids resolved."""
    ids = suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier"))
    joined = products.join(ids, "supplier", "left")
    return joined.select("id", "name", "description", round_whole("price").alias("price"), "quantity",
                         F.col("category").alias("category_id"), "supplier_id")


def orders_table(lines: DataFrame) -> DataFrame:
    """Distinct order headers; amounts compared unrounded, then rounded."""
    headers = lines.select("order_id", "customer_id", "order_date", "total_amount").distinct()
    return headers.select(F.col("order_id").alias("id"), "customer_id", iso_date("order_date").alias("date"),
                          round_whole("total_amount").alias("amount"))


def orderdetail_table(lines: DataFrame) -> DataFrame:
    """One line per feed row, numbered in feed order; the order total is the unit price."""
    distinct_lines = collapse_copies(
        lines.select("batch_no", "line_no", "order_id", "product_id", "quantity", "total_amount"), "_copies")
    numbered = number_rows(distinct_lines, ORDER, copies_col="_copies", counted=lines)
    expanded = expand_copies(numbered, "_copies", "id")
    return expanded.select("id", "order_id", "product_id", "quantity",
                           round_whole("total_amount").alias("unit_price"))


@dataclass
class Operational:
    """The nine operational tables (and the address lookup by city name)."""

    country: DataFrame
    city: DataFrame
    address: DataFrame
    customer: DataFrame
    supplier: DataFrame
    category: DataFrame
    product: DataFrame
    orders: DataFrame
    orderdetail: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in
                ["country", "city", "address", "customer", "supplier", "category", "product", "orders",
                 "orderdetail"]}


@dataclass
class CustomerTables:
    country: DataFrame
    city: DataFrame
    address: DataFrame
    customer: DataFrame


def normalize_customers(customers: DataFrame) -> CustomerTables:
    """Country, city, address and customer tables from customer feed rows."""
    countries = country_table(customers)
    cities = city_table(customers, countries)
    addresses_named = _address_rows(customers, cities)
    return CustomerTables(countries, cities, addresses_named.select("id", "address", "city_id", "postal_code"),
                          customer_table(customers, addresses_named))


def normalize(customers: DataFrame, products: DataFrame, lines: DataFrame) -> Operational:
    """Build all nine tables from the given feed rows."""
    places = normalize_customers(customers)
    suppliers = supplier_table(products)
    return Operational(
        country=places.country,
        city=places.city,
        address=places.address,
        customer=places.customer,
        supplier=suppliers,
        category=category_table(products),
        product=product_table(products, suppliers),
        orders=orders_table(lines),
        orderdetail=orderdetail_table(lines),
    )
