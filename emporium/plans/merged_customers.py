"""Merge customer ids that are probably one person, and move what refers to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import is_missing
from emporium.plans.customers import ORDER, identity_clusters
from emporium.session import work_dir
from emporium.sources.feeds import Feeds
from emporium.sources.store import TableStore

FIELDS = ["firstname", "lastname", "birthdate", "email", "phone"]
PLACE = ["address", "city", "country", "postal"]


def merge_customers(customers: DataFrame, orders: DataFrame, carts: DataFrame, reviews: DataFrame,
                    store: TableStore) -> DataFrame:
    """One record per group of customer ids that share an e-mail or phone over any chain.

    A record takes the group's smallest id.  Each field keeps its last value in
    feed order that is not blank; the four parts of an address stay together.
    ``store`` receives the map from old to merged ids (``customer_ids``) and the
    order lines, carts and reviews with merged ids, their rows otherwise unchanged.
    """
    ids = identity_clusters(customers).select(F.col("customer_id").alias("old_id"), F.col("cluster_id").alias("customer_id"))
    store.replace({"customer_ids": ids}, [["customer_ids"]])
    ids = store.read("customer_ids")

    def moved(feed: DataFrame) -> DataFrame:
        merged = ids.withColumnRenamed("customer_id", "_merged")
        return feed.join(merged, F.col("customer_id") == F.col("old_id"), "left").withColumn(
            "customer_id", F.coalesce("_merged", "customer_id")).select(*feed.columns)

    store.replace({"order_lines": moved(orders), "carts": moved(carts), "reviews": moved(reviews)},
                  [["order_lines", "carts", "reviews"]])

    def last(known: str, *columns: str) -> F.Column:
        return F.max(F.when(~is_missing(known), F.struct(*ORDER, *columns)))

    rows = customers.join(ids, F.col("id") == F.col("old_id"))
    records = rows.groupBy("customer_id").agg(*[last(c, c).alias(f"_{c}") for c in FIELDS], last("address", *PLACE).alias("_place"))
    result = records.join(ids.groupBy("customer_id").agg(F.count(F.lit(1)).alias("merged_ids")), "customer_id").select(
        "customer_id", "merged_ids", *[F.col(f"_{c}.{c}").alias(c) for c in FIELDS], *[F.col(f"_place.{c}").alias(c) for c in PLACE])
    for name, table, key in (("orders", "order_lines", "order_id"), ("carts", "carts", "cart_id"),
                             ("reviews", "reviews", "review_id")):
        owned = store.read(table).select("customer_id", key).distinct().groupBy("customer_id").agg(F.count(key).alias(name))
        result = result.join(owned, "customer_id", "left").withColumn(name, F.coalesce(name, F.lit(0).cast("bigint")))
    return result


def merge_duplicate_customers_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    feeds = Feeds(spark, feed_dir)
    store = TableStore(spark, work_dir(spark, "merged-customers"))
    return merge_customers(feeds.customers, feeds.orders, feeds.carts, feeds.reviews, store)


MERGE_DUPLICATE_CUSTOMERS_SQL = """
WITH RECURSIVE
link AS (SELECT DISTINCT id, 'e' || lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS v FROM customer_feed
         WHERE regexp_replace(email, '\\s+', '', 'g') <> ''
         UNION SELECT DISTINCT id, 'p' || phone FROM customer_feed WHERE phone <> ''),
pair AS (SELECT DISTINCT a.id AS a, b.id AS b FROM link a JOIN link b USING (v)),
reach AS (SELECT DISTINCT id AS a, id AS b FROM customer_feed UNION SELECT reach.a, pair.b FROM reach JOIN pair ON reach.b = pair.a),
ids AS (SELECT a AS old_id, min(b) AS customer_id FROM reach GROUP BY 1),
r AS (SELECT ids.customer_id, c.* FROM customer_feed c JOIN ids ON c.id = ids.old_id),
m AS (SELECT customer_id, count(DISTINCT id) AS merged_ids,
        arg_max(firstname, (batch_no, line_no)) FILTER (NOT regexp_full_match(firstname, '\\s*')) AS firstname,
        arg_max(lastname, (batch_no, line_no)) FILTER (NOT regexp_full_match(lastname, '\\s*')) AS lastname,
        arg_max(birthdate, (batch_no, line_no)) FILTER (NOT regexp_full_match(birthdate, '\\s*')) AS birthdate,
        arg_max(email, (batch_no, line_no)) FILTER (NOT regexp_full_match(email, '\\s*')) AS email,
        arg_max(phone, (batch_no, line_no)) FILTER (NOT regexp_full_match(phone, '\\s*')) AS phone,
        arg_max({'address': address, 'city': city, 'country': country, 'postal': postal}, (batch_no, line_no))
          FILTER (NOT regexp_full_match(address, '\\s*')) AS place
      FROM r GROUP BY 1),
o AS (SELECT ids.customer_id, count(DISTINCT order_id) AS n FROM order_feed f JOIN ids ON f.customer_id = old_id GROUP BY 1),
c AS (SELECT ids.customer_id, count(DISTINCT cart_id) AS n FROM cart_feed f JOIN ids ON f.customer_id = old_id GROUP BY 1),
v AS (SELECT ids.customer_id, count(DISTINCT review_id) AS n FROM review_feed f JOIN ids ON f.customer_id = old_id GROUP BY 1)
SELECT m.customer_id, merged_ids, firstname, lastname, birthdate, email, phone, place.address AS address, place.city AS city,
       place.country AS country, place.postal AS postal, coalesce(o.n, 0) AS orders, coalesce(c.n, 0) AS carts,
       coalesce(v.n, 0) AS reviews
FROM m LEFT JOIN o USING (customer_id) LEFT JOIN c USING (customer_id) LEFT JOIN v USING (customer_id)
"""
