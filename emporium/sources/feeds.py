"""Raw feed tables stored as Parquet, one dataset per feed below a folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.schemas import FEEDS


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Scan one feed; columns are selected by name in the declared order.

    The scan is lazy, so later projections and filters prune columns and push
    predicates into the Parquet reader.
    """
    df = spark.read.parquet(f"{feed_dir.rstrip('/')}/{name}.parquet")
    schema = FEEDS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def backlog_and_newest(feed: DataFrame) -> list[DataFrame]:
    """All deliveries but the newest, as a first load takes them, and the newest, as every later load does."""
    newest = feed.agg(F.max("batch_no")).first()[0]
    is_newest = F.col("batch_no").eqNullSafe(F.lit(newest).cast("int"))
    return [feed.where(~is_newest), feed.where(is_newest)]


class Feeds:
    """The shop's raw feeds found in one folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, feed_dir: str):
        self.spark = spark
        self.feed_dir = feed_dir

    def table(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.feed_dir, name)

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customer_feed")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("product_feed")

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("order_feed")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("review_feed")

    @cached_property
    def carts(self) -> DataFrame:
        return self.table("cart_feed")

    @cached_property
    def cart_lines(self) -> DataFrame:
        return self.table("cart_line_feed")

    @cached_property
    def inventory(self) -> DataFrame:
        return self.table("inventory_feed")
