"""Streaming upserts into keyed masters: current stock and the customer master.

Each micro-batch is merged into a stored table with a last-row-wins rule on an
ordering that does not depend on arrival: a count (or record) that arrives late
but is older never overwrites a newer one.  Only the buckets of the table that
a micro-batch touches are rewritten, and replaying it rewrites the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.operators.upsert import upsert_latest
from emporium.sources.keyed import KeyedTable
from emporium.streaming.sinks import state_per_core

CUSTOMER_COLUMNS = ["id", "firstname", "lastname", "birthdate", "email", "phone", "createdate", "address", "city",
                    "country", "postal", "batch_no", "line_no"]


def _start_upsert(stream: DataFrame, rows, keys, order, table_dir: str, checkpoint: str,
                  trigger: dict | None) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        KeyedTable(batch.sparkSession, table_dir, keys).merge(
            rows(batch), batch_id + 1, lambda stored, new: upsert_latest(stored, new, keys, order))

    with state_per_core(stream.sparkSession):
        return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())


def start_inventory_upsert(stream: DataFrame, table_dir: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Current stock per product: the count with the latest ``counted_at`` (ties to the larger count id)."""
    def rows(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("quantity").isNotNull()).select(
            "product_id", "quantity", "counted_at", "count_id").distinct()

    return _start_upsert(stream, rows, ["product_id"], ["counted_at", "count_id"], table_dir, checkpoint, trigger)


def start_customer_merge(stream: DataFrame, table_dir: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Customer master: per id the record with the larger ``(batch_no, line_no)`` wins whole."""
    def rows(batch: DataFrame) -> DataFrame:
        return batch.select(*CUSTOMER_COLUMNS).distinct()

    return _start_upsert(stream, rows, ["id"], ["batch_no", "line_no"], table_dir, checkpoint, trigger)


def read_master(table_dir: str, spark) -> DataFrame:
    return KeyedTable(spark, table_dir, []).read()
