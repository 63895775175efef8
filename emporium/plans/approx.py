"""Approximate aggregates and reproducible samples for dashboards and audits.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) merge on the map side, so their cost per group is a fixed-size
summary whatever the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import iso_date
from emporium.operators.ordering import first_per_key
from emporium.sources.feeds import Feeds

ORDER = ["batch_no", "line_no"]

# Relative standard deviation of the distinct-count sketch: 1% keeps every
# month well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def _dated(order_feed: DataFrame) -> DataFrame:
    return order_feed.withColumn("_day", iso_date("order_date")).where(F.col("_day").isNotNull())


def approx_customers_by_month(order_feed: DataFrame) -> DataFrame:
    # Copies of a line are identical, so one row per (month, line) keeps each line once; the
    # exact line count and the customer sketch then share one plain aggregate.  (An exact
    # distinct next to a sketch would make Spark keep a sketch buffer per month and line.)
    lines = (_dated(order_feed).where(F.col("customer_id").isNotNull())
             .select(F.year("_day").alias("year"), F.month("_day").alias("month"), "line_no", "customer_id")
             .distinct())
    return lines.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("approx_customers"))


def approx_order_amount_quantiles(order_feed: DataFrame) -> DataFrame:
    """Median and 90th percentile of order totals per month (each order once per month)."""
    lines = _dated(order_feed).where(F.col("total_amount").isNotNull()).withColumns(
        {"year": F.year("_day"), "month": F.month("_day")})
    orders = first_per_key(lines, ["year", "month", "order_id"], ORDER, ["total_amount"])
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    return orders.groupBy("year", "month").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "year", "month", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def heavy_products(order_feed: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Products on more than ``threshold`` of all order lines, with their share.

    Counting per product is a partial aggregate whose output is one row per
    product per task, so the exact share costs no more than a sketch here.
    """
    per_product = order_feed.groupBy("product_id").agg(F.count(F.lit(1)).alias("_rows"))
    total = per_product.agg(F.sum("_rows")).first()[0] or 0
    return (per_product.where(F.col("product_id").isNotNull())
            .select("product_id", (F.col("_rows") / F.lit(max(total, 1))).cast("double").alias("approx_share"))
            .where(F.col("approx_share") > threshold))


def sample_orders_by_month(order_feed: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each order independently with probability ``fraction``, reproducibly.

    The decision hashes the order id with the seed, so it does not depend on
    partitioning, task retries or the order rows arrive in.
    """
    firsts = first_per_key(_dated(order_feed), ["order_id"], ORDER, ["_day"])
    u = (F.pmod(F.xxhash64(F.col("order_id"), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53)))
    return firsts.where(u < fraction).select("order_id", F.year("_day").alias("year"),
                                              F.month("_day").alias("month"))


def approx_customers_by_month_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approx_customers_by_month(Feeds(spark, feed_dir).orders)


def approx_order_amount_quantiles_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approx_order_amount_quantiles(Feeds(spark, feed_dir).orders)


def approx_heavy_products_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return heavy_products(Feeds(spark, feed_dir).orders)


def sample_orders_by_month_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return sample_orders_by_month(Feeds(spark, feed_dir).orders)
