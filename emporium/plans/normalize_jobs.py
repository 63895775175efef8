"""The normalisation of each operational table over all feed rows, as standalone jobs.

These show what the plain normalisation makes of the raw feeds, repeats and
later versions included, before any screening.  Ids follow first appearance
in ``(batch_no, line_no)`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.plans import normalize as N
from emporium.sources.feeds import Feeds

# DuckDB reference SQL over the raw feeds, registered as views under their names.
# Ids are gap-free ranks of each key's first (batch_no, line_no).
NORM_COUNTRY_SQL = """
WITH f AS (SELECT country, min((batch_no, line_no)) AS o FROM customer_feed WHERE country IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY o) AS BIGINT) AS id, country FROM f
"""

NORM_CITY_SQL = """
WITH c AS (SELECT country, min((batch_no, line_no)) AS o FROM customer_feed WHERE country IS NOT NULL GROUP BY 1),
country AS (SELECT row_number() OVER (ORDER BY o) AS id, country FROM c),
f AS (SELECT city, arg_min({'v': country}, (batch_no, line_no)).v AS country, min((batch_no, line_no)) AS o
      FROM customer_feed WHERE city IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY f.o) AS BIGINT) AS id, f.city, CAST(country.id AS BIGINT) AS country_id
FROM f LEFT JOIN country ON f.country = country.country
"""

NORM_ADDRESS_SQL = """
WITH c AS (SELECT city, min((batch_no, line_no)) AS o FROM customer_feed WHERE city IS NOT NULL GROUP BY 1),
city AS (SELECT row_number() OVER (ORDER BY o) AS id, city FROM c),
f AS (SELECT address, city, arg_min({'v': postal}, (batch_no, line_no)).v AS postal, min((batch_no, line_no)) AS o
      FROM customer_feed WHERE address IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY f.o) AS BIGINT) AS id, f.address, CAST(city.id AS BIGINT) AS city_id,
       f.postal AS postal_code
FROM f LEFT JOIN city ON f.city = city.city
"""

NORM_SUPPLIER_SQL = """
WITH f AS (SELECT supplier, min((batch_no, line_no)) AS o FROM product_feed WHERE supplier IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY o) AS BIGINT) AS id, supplier AS name FROM f
"""

NORM_CATEGORY_SQL = """
SELECT category AS id, arg_min({'v': category_name}, (batch_no, line_no)).v AS name,
       arg_min({'v': category_description}, (batch_no, line_no)).v AS description
FROM product_feed WHERE category IS NOT NULL GROUP BY 1
"""

NORM_ORDERS_SQL = """
SELECT order_id AS id, customer_id,
       CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS date,
       CAST(round(total_amount) AS BIGINT) AS amount
FROM (SELECT DISTINCT order_id, customer_id, order_date, total_amount FROM order_feed)
"""

NORM_ORDERDETAIL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY batch_no, line_no) AS BIGINT) AS id, order_id, product_id, quantity,
       CAST(round(total_amount) AS BIGINT) AS unit_price
FROM order_feed
"""


def _feeds(spark: SparkSession, feed_dir: str) -> Feeds:
    return Feeds(spark, feed_dir)


def norm_country_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return N.country_table(_feeds(spark, feed_dir).customers)


def norm_city_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    customers = _feeds(spark, feed_dir).customers
    return N.city_table(customers, N.country_table(customers))


def norm_address_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    customers = _feeds(spark, feed_dir).customers
    return N.address_table(customers, N.city_table(customers, N.country_table(customers)))


def norm_customer_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return N.normalize_customers(_feeds(spark, feed_dir).customers).customer


def norm_supplier_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return N.supplier_table(_feeds(spark, feed_dir).products)


def norm_category_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return N.category_table(_feeds(spark, feed_dir).products)


def norm_product_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    products = _feeds(spark, feed_dir).products
    return N.product_table(products, N.supplier_table(products))


def norm_orders_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return N.orders_table(_feeds(spark, feed_dir).orders)


def norm_orderdetail_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return N.orderdetail_table(_feeds(spark, feed_dir).orders)
