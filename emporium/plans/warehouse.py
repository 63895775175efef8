"""Build the star schema from the operational model.

Four dimensions (customer, product, date, order) and two facts (sales, payment).
Sales facts keep the first order line per (order, product) and drop later ones;
the order total serves as unit price, so sales of an order exceed its payment
whenever a quantity is above one.  Money is cast to ``decimal(10,2)`` and the
quantity to ``int`` under ANSI rules, so a value that does not fit fails the
load instead of wrapping.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.ids import number_rows
from emporium.operators.ordering import first_per_key
from emporium.plans.normalize import Operational

MONEY = "decimal(10,2)"


def sales_extract(model: Operational) -> DataFrame:
    """One row per order line that finds its order, customer and product, with its line total.

    Customers join their orders before the lines do, so the lines, by far the
    most rows, are not dealt out by customer as well.
    """
    orders = model.orders.select(F.col("id").alias("order_id"), "customer_id",
                                 F.col("date").alias("order_date"), "amount")
    customers = model.customer.select(F.col("id").alias("customer_id"), "first_name", "last_name", "birthdate",
                                      "email", "phone")
    products = model.product.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                                    "category_id", "supplier_id")
    lines = model.orderdetail.select(F.col("id").alias("detail_id"), "order_id", "product_id", "quantity",
                                     "unit_price")
    joined = lines.join(products, "product_id").join(orders.join(customers, "customer_id"), "order_id")
    return joined.select(
        "detail_id", "order_id", "customer_id", "order_date", "amount", "product_id", "quantity", "unit_price",
        "first_name", "last_name", "birthdate", "email", "phone", "product_name", "category_id", "supplier_id",
        (F.col("quantity") * F.col("unit_price")).alias("total_sales"))


def dim_customer(model: Operational) -> DataFrame:
    addresses = model.address.select(F.col("id").alias("address_id"), "address")
    return model.customer.join(addresses, "address_id").select(
        F.col("id").alias("customerid"), F.col("first_name").alias("firstname"),
        F.col("last_name").alias("lastname"), "email", "address",
        F.to_date(F.lit("1900-01-01")).alias("startdate"), F.lit(None).cast("date").alias("enddate"),
        F.lit(True).alias("iscurrent"))


def dim_product(model: Operational) -> DataFrame:
    return model.product.select(F.col("id").alias("productid"), "name",
                                F.col("category_id").cast("string").alias("category"),
                                F.col("price").cast(MONEY).alias("price"))


def dim_time(model: Operational) -> DataFrame:
    dates = model.orders.select("date").where(F.col("date").isNotNull()).distinct()
    return dates.select("date", F.month("date").alias("month"), F.quarter("date").alias("quarter"),
                        F.year("date").alias("year"))


def dim_order(model: Operational) -> DataFrame:
    return model.orders.select(F.col("id").alias("orderid"), F.col("customer_id").alias("customerid"),
                               F.col("date").alias("orderdate"), F.col("amount").cast(MONEY).alias("totalamount"))


def first_sales_lines(extract: DataFrame) -> DataFrame:
    """The first line (smallest detail id) of every (order, product) pair."""
    return first_per_key(extract, ["order_id", "product_id"], ["detail_id"],
                         ["customer_id", "order_date", "quantity", "unit_price"])


def fact_sales(extract: DataFrame, start: int = 0) -> DataFrame:
    """One fact per (order, product), numbered by the kept line's detail id."""
    return fact_sales_from_first_lines(first_sales_lines(extract), start)


def fact_sales_from_first_lines(firsts: DataFrame, start: int = 0) -> DataFrame:
    """Number kept lines ``start + 1, ...`` by detail id and shape them as sales facts."""
    firsts = number_rows(firsts, ["detail_id"], id_col="salesid", start=start)
    return firsts.select(
        "salesid", F.col("order_id").alias("orderid"), F.col("product_id").alias("productid"),
        F.col("customer_id").alias("customerid"), F.col("order_date").alias("date"),
        F.col("quantity").cast("int").alias("quantity_sold"),
        (F.col("quantity") * F.col("unit_price")).cast(MONEY).alias("total_sales"))


def discarded_sales_lines(extract: DataFrame) -> DataFrame:
    """Extract lines dropped by the sales fact because an earlier line has the same pair."""
    kept = first_sales_lines(extract).select(
        "order_id", "product_id", F.col("detail_id").alias("kept_detail_id"),
        F.col("quantity").alias("kept_quantity"))
    return (extract.select("detail_id", "order_id", "product_id", "quantity")
            .join(kept, ["order_id", "product_id"])
            .where(F.col("detail_id") > F.col("kept_detail_id"))
            .select("detail_id", "order_id", "product_id", "quantity", "kept_detail_id", "kept_quantity"))


def fact_payment(model: Operational) -> DataFrame:
    return model.orders.select(F.col("id").alias("paymentid"), F.col("id").alias("orderid"),
                               F.col("customer_id").alias("customerid"), "date",
                               F.col("amount").cast(MONEY).alias("amount"))


@dataclass
class Warehouse:
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_time: DataFrame
    dim_order: DataFrame
    fact_sales: DataFrame
    fact_payment: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in
                ["dim_customer", "dim_product", "dim_time", "dim_order", "fact_sales", "fact_payment"]}


def build_warehouse(model: Operational, sales_start: int = 0) -> Warehouse:
    return Warehouse(
        dim_customer=dim_customer(model),
        dim_product=dim_product(model),
        dim_time=dim_time(model),
        dim_order=dim_order(model),
        fact_sales=fact_sales(sales_extract(model), sales_start),
        fact_payment=fact_payment(model),
    )
