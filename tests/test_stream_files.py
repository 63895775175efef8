"""However many partitions batch jobs use, a micro-batch is dealt out per core."""

import datetime as dt
from decimal import Decimal

import pytest

from emporium.schemas import CUSTOMER_FEED, INVENTORY_FEED
from emporium.session import work_dir
from emporium.streaming import masters

NOON = dt.datetime(2022, 1, 5, 12)
# Made-up rows: 300 lines, 300 counts and 300 customers.
LINES = [dict(order_id=i, customer_id=i, product_id=5, order_date=f"2022-01-{i % 28 + 1:02d}", quantity=1, total_amount=Decimal("9.00"),
              batch_no=0, line_no=i, received_at=NOON) for i in range(300)]
COUNTS = [dict(count_id=i, product_id=i, quantity=1, counted_at=NOON, received_at=NOON) for i in range(300)]
CUSTOMERS = [dict(id=i, firstname="A", batch_no=0, line_no=i, received_at=NOON) for i in range(300)]


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    yield spark
    spark.conf.set("spark.sql.shuffle.partitions", before)


def files_written(spark, rows, schema, start, table) -> int:
    """The number of files in which a stream of one micro-batch stores all rows."""
    folder = work_dir(spark, "files")
    spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema).write.parquet(f"{folder}/in")
    start(spark.readStream.schema(schema).parquet(f"{folder}/in"), folder).awaitTermination()
    stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{folder}/{table}")
    return len(stored.inputFiles())


def test_stock_is_kept_in_few_buckets(many_partitions):
    def start(stream, folder):
        return masters.start_inventory_upsert(stream, f"{folder}/out", f"{folder}/checkpoint")
    cores = many_partitions.sparkContext.defaultParallelism
    assert files_written(many_partitions, COUNTS, INVENTORY_FEED, start, "out/rows") <= cores


def test_customers_are_kept_in_few_buckets(many_partitions):
    def start(stream, folder):
        return masters.start_customer_merge(stream, f"{folder}/out", f"{folder}/checkpoint")
    cores = many_partitions.sparkContext.defaultParallelism
    assert files_written(many_partitions, CUSTOMERS, CUSTOMER_FEED, start, "out/rows") <= cores
