"""Product masters and review summaries over the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import iso_date
from emporium.operators.ordering import first_per_key, last_per_key
from emporium.operators.upsert import merge_history, upsert_latest
from emporium.session import work_dir
from emporium.sources.feeds import Feeds, backlog_and_newest
from emporium.sources.keyed import KeyedTable

ORDER = ["batch_no", "line_no"]
PRODUCT_FIELDS = ["id", "name", "description", "price", "quantity", "category", "category_name",
                  "category_description", "supplier"]


class ProductMaster:
    """The stored product master and the history of its prices."""

    def __init__(self, spark: SparkSession, folder: str):
        self.master = KeyedTable(spark, f"{folder}/master", ["id"])
        self.prices = KeyedTable(spark, f"{folder}/prices", ["id"])

    def merge(self, delivery: DataFrame, version: int) -> None:
        """Merge one catalogue delivery: the last row per id overwrites the stored product whole."""
        self.master.merge(delivery.select(*PRODUCT_FIELDS, *ORDER), version,
                          lambda stored, rows: upsert_latest(stored, rows, ["id"], ORDER))
        self.prices.merge(delivery.select("id", "price", *ORDER, "received_at"), version,
                          lambda stored, rows: merge_history(stored, rows, "id", ORDER, ["price"], "received_at"))

    def read(self) -> DataFrame:
        """The latest record of each product, its first price and how often the price changed."""
        prices = self.prices.read().groupBy("id").agg(
            F.max(F.when(F.col("version") == 1, F.col("price"))).alias("first_price"),
            (F.count(F.lit(1)) - 1).alias("price_changes"))
        return self.master.read().join(prices, "id").select(
            *PRODUCT_FIELDS, F.col("batch_no").alias("last_batch_no"), "first_price", "price_changes")


def product_latest_upsert_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store the product master from all earlier deliveries, then merge the newest."""
    products = ProductMaster(spark, work_dir(spark, "products"))
    for version, delivery in enumerate(backlog_and_newest(Feeds(spark, feed_dir).products), start=1):
        products.merge(delivery, version)
    return products.read()


def rating_summary(review_feed: DataFrame) -> DataFrame:
    """Per product: valid reviews (ratings 1 to 5, once per review id), average and spread."""
    reviews = review_feed.distinct().where(F.col("rating").between(1, 5))
    return reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").cast("double").alias("avg_rating"),
        F.count_if(F.col("rating") == 1).alias("one_star"), F.count_if(F.col("rating") == 5).alias("five_star"),
        F.max(iso_date("review_date")).alias("last_review_date"))


def product_rating_summary_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return rating_summary(Feeds(spark, feed_dir).reviews)


def supplier_price_drift(product_feed: DataFrame) -> DataFrame:
    """Per supplier (as named on each product's latest row): how far prices moved from the first price.

    Per product id, drift = last price - first price over its rows in feed order
    (rows with a null price skipped).  Per supplier: products, products whose price
    changed, the mean and the largest absolute drift.
    """
    priced = product_feed.where(F.col("price").isNotNull())
    first = first_per_key(priced, ["id"], ORDER, ["price"]).select("id", F.col("price").alias("_first"))
    last = last_per_key(priced, ["id"], ORDER, ["price", "supplier"]).select(
        "id", "supplier", F.col("price").alias("_last"))
    drift = first.join(last, "id").withColumn("_drift", F.col("_last") - F.col("_first"))
    return (drift.where(F.col("supplier").isNotNull()).groupBy("supplier").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("_drift") != 0).alias("changed_products"),
        F.avg(F.abs("_drift")).cast("double").alias("mean_abs_drift"),
        F.max(F.abs("_drift")).alias("max_abs_drift")))


def review_response_time(review_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Per product: days from a customer's first order of it to their review of it.

    Reviews count once per review id and need a valid review date; orders count
    from their first valid order date per (customer, product), computed before the
    join, so the join sees one order row per pair.  Reviews before any order are
    not matched.
    """
    reviews = (review_feed.select("review_id", "product_id", "customer_id", iso_date("review_date").alias("day"))
               .distinct().where(F.col("day").isNotNull() & F.col("customer_id").isNotNull()))
    first_order = (order_feed.select("customer_id", "product_id", iso_date("order_date").alias("order_day"))
                   .where(F.col("order_day").isNotNull()).groupBy("customer_id", "product_id")
                   .agg(F.min("order_day").alias("first_order_day")))
    matched = (reviews.join(first_order, ["customer_id", "product_id"])
               .withColumn("days", F.datediff("day", "first_order_day"))
               .where(F.col("days") >= 0))
    return matched.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("days").cast("double").alias("avg_days"),
        F.min("days").alias("min_days"), F.max("days").alias("max_days"))


def supplier_price_drift_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return supplier_price_drift(Feeds(spark, feed_dir).products)


def review_response_time_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    feeds = Feeds(spark, feed_dir)
    return review_response_time(feeds.reviews, feeds.orders)


# DuckDB reference SQL over the raw feeds.
PRODUCT_LATEST_UPSERT_SQL = """
WITH r AS (SELECT DISTINCT * FROM product_feed),
l AS (SELECT *, row_number() OVER w AS rn, lag(price) OVER w AS prev FROM r
      WINDOW w AS (PARTITION BY id ORDER BY batch_no, line_no)),
m AS (SELECT id,
        arg_max({'name': name, 'description': description, 'price': price, 'quantity': quantity,
                 'category': category, 'category_name': category_name,
                 'category_description': category_description, 'supplier': supplier, 'batch_no': batch_no},
                (batch_no, line_no)) AS z,
        arg_min({'p': price}, (batch_no, line_no)).p AS first_price,
        count(*) FILTER (WHERE rn > 1 AND price IS DISTINCT FROM prev) AS price_changes
      FROM l GROUP BY id)
SELECT id, z.name, z.description, z.price, z.quantity, z.category, z.category_name, z.category_description,
       z.supplier, z.batch_no AS last_batch_no, first_price, CAST(price_changes AS BIGINT) AS price_changes
FROM m
"""

PRODUCT_RATING_SUMMARY_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS reviews, avg(rating) AS avg_rating,
       CAST(count(*) FILTER (WHERE rating = 1) AS BIGINT) AS one_star,
       CAST(count(*) FILTER (WHERE rating = 5) AS BIGINT) AS five_star,
       max(CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(review_date, '%Y-%m-%d') AS DATE) END) AS last_review_date
FROM (SELECT DISTINCT * FROM review_feed) WHERE rating BETWEEN 1 AND 5 GROUP BY product_id
"""

SUPPLIER_PRICE_DRIFT_SQL = """
WITH p AS (SELECT * FROM product_feed WHERE price IS NOT NULL),
d AS (SELECT id, arg_max({'s': supplier}, (batch_no, line_no)).s AS supplier,
             arg_max(price, (batch_no, line_no)) - arg_min(price, (batch_no, line_no)) AS drift
      FROM p GROUP BY id)
SELECT supplier, count(*) AS products, count(*) FILTER (WHERE drift <> 0) AS changed_products,
       avg(abs(drift)) AS mean_abs_drift, max(abs(drift)) AS max_abs_drift
FROM d WHERE supplier IS NOT NULL GROUP BY supplier
"""

REVIEW_RESPONSE_TIME_SQL = """
WITH r AS (SELECT DISTINCT review_id, product_id, customer_id,
             CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(review_date, '%Y-%m-%d') AS DATE) END AS day FROM review_feed),
o AS (SELECT customer_id, product_id, min(d) AS first_day FROM (
        SELECT customer_id, product_id,
               CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d FROM order_feed)
      WHERE d IS NOT NULL GROUP BY 1, 2),
m AS (SELECT r.product_id, CAST(r.day - o.first_day AS INT) AS days FROM r JOIN o USING (customer_id, product_id)
      WHERE r.day IS NOT NULL AND r.customer_id IS NOT NULL AND r.day >= o.first_day)
SELECT product_id, count(*) AS reviews, avg(days) AS avg_days, min(days) AS min_days, max(days) AS max_days
FROM m GROUP BY product_id
"""
