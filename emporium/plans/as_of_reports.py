"""Reports that look back: sales by what held on the order day, and stock at the end of each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.as_of import as_of
from emporium.operators.upsert import history_from_rows
from emporium.plans.built import built_warehouse
from emporium.plans.customers import CUSTOMER_HISTORY_SCD2_SQL, ORDER, TRACKED
from emporium.plans.loaded_model_sql import LOADED_MODEL
from emporium.sources.feeds import Feeds


def list_prices(product_feed: DataFrame, day: str) -> DataFrame:
    """Every stated price with the day it was received."""
    return product_feed.where("price is not null").select(
        F.col("id").alias("product_id"), F.to_date("received_at").alias(day), *ORDER, F.col("price").alias("list_price"))


def sales_as_of_order_day(fact_sales: DataFrame, customer_feed: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Each sale with the customer's version and place, and the catalogue price, that held on its day.

    Sales before a customer's first version or a product's first price take
    that first one.  Later moves and price changes never alter earlier sales.
    """
    sales = fact_sales.select("orderid", F.col("productid").alias("product_id"), F.col("customerid").alias("id"), "date",
                              "quantity_sold")
    rows = customer_feed.select("id", *TRACKED, *ORDER, F.to_date("received_at").alias("_day")).distinct()
    versions = history_from_rows(rows, "id", ORDER, TRACKED, "_day").withColumnRenamed("startdate", "date")
    places = as_of(sales, versions, ["id"], "date", ["version"], ["version", "city", "country"])
    prices = as_of(sales, list_prices(product_feed, "date"), ["product_id"], "date", ORDER, ["list_price"])
    return sales.join(places, ["id", "date"], "left").join(prices, ["product_id", "date"], "left").select(
        "orderid", F.col("product_id").alias("productid"), F.col("id").alias("customerid"), "date", "quantity_sold",
        "version", "city", "country", "list_price",
        (F.col("quantity_sold") * F.col("list_price")).cast("decimal(23,2)").alias("list_value"))


def month_end_stock_value(inventory_feed: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Stock and its value per product for each month end from its first count to the last count of all.

    A month without a count carries the last one on.  A count belongs to the
    day it was made, however late it was received.
    """
    counts = inventory_feed.where("quantity is not null").select(
        "product_id", F.to_date("counted_at").alias("month_end"), "counted_at", "count_id", "quantity")
    last = counts.agg(F.trunc(F.max("month_end"), "month")).first()[0]
    months = F.sequence(F.trunc(F.min("month_end"), "month"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    ends = counts.groupBy("product_id").agg(months.alias("months")).select(
        "product_id", F.explode("months").alias("month")).select("product_id", F.last_day("month").alias("month_end"))
    stock = as_of(ends, counts, ["product_id"], "month_end", ["counted_at", "count_id"], ["quantity"])
    prices = as_of(ends, list_prices(product_feed, "month_end"), ["product_id"], "month_end", ORDER, ["list_price"])
    return stock.join(prices, ["product_id", "month_end"]).select(
        "product_id", "month_end", "quantity", F.col("list_price").alias("price"),
        (F.col("quantity") * F.col("list_price")).cast("decimal(33,2)").alias("value"))


def sales_as_of_order_day_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    feeds = Feeds(spark, feed_dir)
    return sales_as_of_order_day(built_warehouse(spark, feed_dir)[1].fact_sales, feeds.customers, feeds.products)


def month_end_stock_value_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    feeds = Feeds(spark, feed_dir)
    return month_end_stock_value(feeds.inventory, feeds.products)


SALES_AS_OF_ORDER_DAY_SQL = f"""{LOADED_MODEL},
h AS ({CUSTOMER_HISTORY_SCD2_SQL}),
place AS (SELECT orderid, productid,
            coalesce(arg_max({{'v': version, 'city': city, 'country': country}}, version) FILTER (startdate <= f.date),
                     arg_min({{'v': version, 'city': city, 'country': country}}, version)) AS p
          FROM fact_sales f JOIN h USING (customerid) GROUP BY 1, 2),
price AS (SELECT orderid, productid,
            coalesce(arg_max(price, (batch_no, line_no)) FILTER (CAST(received_at AS DATE) <= f.date),
                     arg_min(price, (batch_no, line_no))) AS list_price
          FROM fact_sales f JOIN product_feed p ON p.id = f.productid AND price IS NOT NULL GROUP BY 1, 2)
SELECT orderid, productid, customerid, date, quantity_sold, p.v AS version, p.city AS city, p.country AS country,
       list_price, quantity_sold * list_price AS list_value
FROM fact_sales LEFT JOIN place USING (orderid, productid) LEFT JOIN price USING (orderid, productid)
"""

MONTH_END_STOCK_VALUE_SQL = """
WITH c AS (SELECT * FROM inventory_feed WHERE quantity IS NOT NULL),
m AS (SELECT product_id, unnest(generate_series(date_trunc('month', min(counted_at)),
        (SELECT date_trunc('month', max(counted_at)) FROM c), INTERVAL 1 MONTH)) AS month FROM c GROUP BY 1),
e AS (SELECT product_id, last_day(CAST(month AS DATE)) AS month_end FROM m),
q AS (SELECT e.*, arg_max(quantity, (counted_at, count_id)) AS quantity
      FROM e JOIN c ON c.product_id = e.product_id AND CAST(counted_at AS DATE) <= month_end GROUP BY ALL),
p AS (SELECT q.product_id, month_end,
        coalesce(arg_max(price, (batch_no, line_no)) FILTER (CAST(received_at AS DATE) <= month_end),
                 arg_min(price, (batch_no, line_no))) AS price
      FROM q JOIN product_feed f ON f.id = q.product_id AND price IS NOT NULL GROUP BY 1, 2)
SELECT product_id, month_end, quantity, price, quantity * price AS value FROM q LEFT JOIN p USING (product_id, month_end)
"""
