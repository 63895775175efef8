"""Stock still available per product, kept current from two streams: stock counts and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.sources.keyed import KeyedTable
from emporium.streaming.orders import landing_month, typed_lines, unseen_lines
from emporium.streaming.sinks import batch_folder_writer, state_per_core

LINES = "line_no bigint, product_id bigint, quantity bigint, received_at timestamp_ntz, landing_month date"
COUNT = ["counted_at", "count_id", "quantity"]


def start_available_stock(counts: DataFrame, lines: DataFrame, folder: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep one row per product: its latest count and the units ordered since, below ``folder``.

    One query reads both streams, so one checkpoint holds the progress of both
    and either may run ahead.  A micro-batch adds its new lines to the products
    it names.  Only where a newer count has come are stored lines read again, from
    the month of that count on.  A replayed micro-batch writes the same again.
    """
    made = counts.where("quantity is not null").select("product_id", *COUNT, F.lit(True).alias("_count"))
    ordered = typed_lines(lines).select("line_no", "product_id", "quantity", "received_at", F.lit(False).alias("_count"))
    both = made.unionByName(ordered, allowMissingColumns=True)
    lines_path = f"{folder}/lines"
    store = batch_folder_writer(lines_path, "landing_month")

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        arrived = batch.where("not _count").withColumn("landing_month", landing_month())
        arrived = unseen_lines(arrived, batch_id, [lines_path], "landing_month")
        store(arrived.select("line_no", "product_id", "quantity", "received_at", "landing_month"), batch_id)
        stored_lines = spark.read.schema(f"{LINES}, batch_id bigint").parquet(lines_path).where(F.col("batch_id") <= batch_id)
        is_new = F.col("batch_id") == batch_id
        latest = batch.where("_count").groupBy("product_id").agg(F.max(F.struct(*COUNT)).alias("count"))

        def combine(stored: DataFrame | None, touched: DataFrame) -> DataFrame:
            if stored is None:
                stored = spark.createDataFrame([], touched.schema).withColumn("sold_since", F.lit(0).cast("bigint"))
            rows = stored.withColumn("_before", F.col("count")).unionByName(touched, allowMissingColumns=True)
            rows = rows.groupBy("product_id").agg(
                F.max("count").alias("count"), F.max("_before").alias("_before"), F.max("sold_since").alias("sold_since")).persist()
            recounted = ~F.col("count").eqNullSafe(F.col("_before"))
            since = rows.where(recounted).agg(F.trunc(F.min("count.counted_at"), "month")).first()[0]
            read = stored_lines.where(is_new if since is None else is_new | (F.col("landing_month") >= F.lit(since)))
            counted = rows.select("product_id", F.col("count.counted_at").alias("_made"), recounted.alias("_recounted"))
            sold = read.join(counted, "product_id").where((F.col("received_at") > F.col("_made")) & (is_new | F.col("_recounted"))).groupBy(
                "product_id").agg(F.sum("quantity").alias("units"))
            kept = F.when(recounted, F.lit(0)).otherwise(F.coalesce("sold_since", F.lit(0)))
            return rows.join(sold, "product_id", "left").select(
                "product_id", "count", (kept + F.coalesce("units", F.lit(0))).cast("bigint").alias("sold_since"))

        named = stored_lines.where(is_new).select("product_id").distinct().unionByName(latest, allowMissingColumns=True)
        KeyedTable(spark, f"{folder}/stock", ["product_id"]).merge(named, batch_id + 1, combine)
        batch.unpersist()

    with state_per_core(both.sparkSession):
        return (both.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())


def read_available_stock(spark: SparkSession, folder: str) -> DataFrame:
    """One row per counted product; products only on order lines so far wait for their first count."""
    rows = KeyedTable(spark, f"{folder}/stock", ["product_id"]).read().where("count is not null")
    return rows.select("product_id", F.col("count.quantity").alias("counted"), "count.counted_at", "sold_since",
                       (F.col("count.quantity") - F.col("sold_since")).alias("available"))
