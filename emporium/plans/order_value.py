"""What orders bring in and what they wait for: payments split over products, price changes, and the backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.operators.ordering import last_per_key
from emporium.operators.sequence import neighbour_values, running_sum
from emporium.plans.as_of_reports import SALES_AS_OF_ORDER_DAY_SQL, sales_as_of_order_day
from emporium.plans.built import built_warehouse
from emporium.plans.loaded_model_sql import FACT_PAYMENT_SQL
from emporium.sources.feeds import Feeds
from emporium.streaming.orders import typed_lines

ORDER = ["batch_no", "line_no"]
PRICE_CHANGE_DAYS = 28


def order_lines(order_feed: DataFrame) -> DataFrame:
    """Typed order lines, one per line number."""
    return typed_lines(order_feed).dropDuplicates(["line_no"])


def allocate_order_revenue(valued_sales: DataFrame, fact_payment: DataFrame) -> DataFrame:
    """Split each order's payment over its products by list value, to the cent and without remainder.

    ``valued_sales`` has one row per order and product with its ``list_value``.
    Negative or missing values weigh nothing; if nothing in an order weighs,
    all its products weigh the same.  Shares are rounded down, and the cents left
    over go to the largest cut-off fractions, ties to the smaller product id.
    All sums are of whole numbers, so fractions compare exactly.  An order's
    window holds each product of the catalogue at most once.
    """
    payments = fact_payment.select("orderid", F.col("amount").alias("payment"),
                                   (F.col("amount") * 100).cast("decimal(10,0)").alias("_cents"))
    order = Window.partitionBy("orderid")
    value = F.greatest(F.col("list_value"), F.lit(0).cast("decimal(23,2)"))
    lines = (valued_sales.join(payments, "orderid")
             .withColumn("_value", (value * 100).cast("decimal(23,0)"))
             .withColumn("_weight", F.when(F.max("_value").over(order) == 0, 1).otherwise(F.col("_value")).cast("decimal(23,0)"))
             .withColumn("_all", F.sum("_weight").over(order))
             .withColumn("_part", F.col("_cents") * F.col("_weight"))
             .withColumn("_cut", F.pmod("_part", "_all"))
             .withColumn("_whole", F.expr("(_part - _cut) div _all")))
    missing = F.col("_cents") - F.sum("_whole").over(order)
    place = F.row_number().over(order.orderBy(F.desc("_cut"), "productid"))
    cents = F.col("_whole") + F.when(place <= missing, 1).otherwise(0)
    return lines.withColumn("revenue", (cents.cast("decimal(12,0)") / 100).cast("decimal(10,2)")).select(
        "orderid", "productid", "customerid", "date", "payment", "revenue")


def price_change_effect(product_feed: DataFrame, order_feed: DataFrame, days: int = PRICE_CHANGE_DAYS) -> DataFrame:
    """Units sold in the ``days`` days before each price change and in those from its day on.

    Rows without a price are passed over.  ``complete`` tells whether the order
    lines span both periods.  Sales are summed per product and day first, so a
    product's window is as long as the calendar, however well it sells.
    """
    priced = product_feed.where("price is not null").select(
        F.col("id").alias("product_id"), *ORDER, "price", F.to_date("received_at").alias("change_date")).distinct()
    changes = neighbour_values(priced, "product_id", ORDER, ["price"], "_old_").where("_old_exists and price != _old_price")
    daily = order_lines(order_feed).groupBy("product_id", F.col("order_date").alias("change_date")).agg(
        F.sum("quantity").alias("units"))
    first, last = daily.agg(F.min("change_date"), F.max("change_date")).first()
    asked = changes.select("product_id", "change_date").distinct().withColumn("_asked", F.lit(True))
    by_day = daily.unionByName(asked, allowMissingColumns=True).groupBy("product_id", "change_date").agg(
        F.sum("units").alias("units"), F.max("_asked").alias("_asked"))
    around = Window.partitionBy("product_id").orderBy(F.unix_date("change_date"))
    units = by_day.select("product_id", "change_date", "_asked",
                          F.sum("units").over(around.rangeBetween(-days, -1)).alias("units_before"),
                          F.sum("units").over(around.rangeBetween(0, days - 1)).alias("units_after")).where("_asked")
    spanned = ((F.date_sub("change_date", days) >= F.lit(first).cast("date"))
               & (F.date_add("change_date", days - 1) <= F.lit(last).cast("date")))
    return changes.join(units, ["product_id", "change_date"]).select(
        "line_no", "product_id", "change_date", F.col("_old_price").alias("old_price"), F.col("price").alias("new_price"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("units_before", "units_after")],
        F.coalesce(spanned, F.lit(False)).alias("complete"))


def order_backlog(order_feed: DataFrame, inventory_feed: DataFrame) -> DataFrame:
    """Counted stock shared out to the order lines received since the count, first come first served.

    A line may be served in part.  An order is ready once none of its lines
    waits.  The running demand is summed by the hour first, so a product that
    everybody orders is spread over tasks.
    """
    counts = last_per_key(inventory_feed.where("quantity is not null"), ["product_id"], ["counted_at", "count_id"], ["quantity"])
    stock = counts.select("product_id", "counted_at", F.greatest("quantity", F.lit(0)).alias("_stock"))
    since = (order_lines(order_feed).where("quantity > 0").join(stock, "product_id").where("received_at > counted_at")
             .withColumn("_hour", F.unix_date(F.to_date("received_at")).cast("bigint") * 24 + F.hour("received_at")))
    asked = running_sum(since, "product_id", ["_hour"], "quantity", "_asked", bucket_width=1, ties=["received_at", "line_no"])
    left = F.greatest(F.col("_stock") - F.col("_asked") + F.col("quantity"), F.lit(0))
    lines = asked.withColumn("served", F.least("quantity", left)).withColumn("waiting", F.col("quantity") - F.col("served"))
    ready = lines.groupBy("order_id").agg((F.max("waiting") == 0).alias("order_ready"))
    return lines.join(ready, "order_id").select(
        "line_no", "order_id", "product_id", "quantity", "served", "waiting", "order_ready")


def allocate_order_revenue_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    feeds, warehouse = Feeds(spark, feed_dir), built_warehouse(spark, feed_dir)[1]
    valued = sales_as_of_order_day(warehouse.fact_sales, feeds.customers, feeds.products)
    return allocate_order_revenue(valued, warehouse.fact_payment)


def price_change_effect_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    feeds = Feeds(spark, feed_dir)
    return price_change_effect(feeds.products, feeds.orders)


def order_backlog_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    feeds = Feeds(spark, feed_dir)
    return order_backlog(feeds.orders, feeds.inventory)


# DuckDB reference SQL over the raw feeds.
ALLOCATE_ORDER_REVENUE_SQL = f"""
WITH v AS (SELECT * FROM ({SALES_AS_OF_ORDER_DAY_SQL})),
pay AS (SELECT orderid, CAST(100 * amount AS HUGEINT) AS cents FROM ({FACT_PAYMENT_SQL})),
w AS (SELECT v.*, cents, CAST(100 * greatest(list_value, 0) AS HUGEINT) AS value FROM v JOIN pay USING (orderid)),
x AS (SELECT *, CASE WHEN max(value) OVER (PARTITION BY orderid) = 0 THEN 1 ELSE value END AS weight FROM w),
y AS (SELECT *, CAST(sum(weight) OVER (PARTITION BY orderid) AS HUGEINT) AS total, cents * weight AS part FROM x),
z AS (SELECT *, ((part % total) + total) % total AS cut FROM y),
s AS (SELECT *, (part - cut) // total AS whole FROM z)
SELECT orderid, productid, customerid, date, cents / 100 AS payment,
       (whole + CASE WHEN row_number() OVER (PARTITION BY orderid ORDER BY cut DESC, productid)
                          <= cents - sum(whole) OVER (PARTITION BY orderid) THEN 1 ELSE 0 END) / 100 AS revenue
FROM s
"""

_LINES = """l AS (SELECT DISTINCT line_no, order_id, product_id, quantity, received_at, CAST(order_date AS DATE) AS day FROM order_feed
      WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
        AND total_amount IS NOT NULL AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL)"""

PRICE_CHANGE_EFFECT_SQL = f"""
WITH {_LINES},
p AS (SELECT DISTINCT id, batch_no, line_no, price, CAST(received_at AS DATE) AS day FROM product_feed WHERE price IS NOT NULL),
c AS (SELECT *, lag(price) OVER (PARTITION BY id ORDER BY batch_no, line_no) AS old FROM p)
SELECT c.line_no, id AS product_id, c.day AS change_date, old AS old_price, price AS new_price,
       coalesce(sum(quantity) FILTER (l.day < c.day), 0) AS units_before,
       coalesce(sum(quantity) FILTER (l.day >= c.day), 0) AS units_after,
       c.day - 28 >= (SELECT min(day) FROM l) AND c.day + 27 <= (SELECT max(day) FROM l) AS complete
FROM c LEFT JOIN l ON l.product_id = c.id AND l.day BETWEEN c.day - 28 AND c.day + 27
WHERE price <> old GROUP BY ALL
"""

ORDER_BACKLOG_SQL = f"""
WITH {_LINES},
i AS (SELECT product_id, max(counted_at) AS counted_at, greatest(arg_max(quantity, (counted_at, count_id)), 0) AS stock
      FROM inventory_feed WHERE quantity IS NOT NULL GROUP BY 1),
r AS (SELECT l.*, stock, sum(quantity) OVER (PARTITION BY product_id ORDER BY received_at, line_no) - quantity AS earlier
      FROM l JOIN i USING (product_id) WHERE quantity > 0 AND received_at > counted_at),
s AS (SELECT *, least(quantity, greatest(stock - earlier, 0)) AS served FROM r)
SELECT line_no, order_id, product_id, quantity, served, quantity - served AS waiting,
       max(quantity - served) OVER (PARTITION BY order_id) = 0 AS order_ready
FROM s
"""
