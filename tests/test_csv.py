import os
import random
import tempfile
from decimal import Decimal

import pytest

from emporium.schemas import PRODUCT_FEED
from emporium.session import work_dir
from emporium.sources import csv as delimited
from emporium.sources.csv import MissingColumns, read_order_csv, read_product_csv

from tests import feeds as made_up

PRODUCT_HEADER = "id,name,description,price,quantity,category,category_name,category_description,supplier," \
                 "batch_no,line_no,received_at"


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)


def test_products_by_header_name_with_both_spellings(spark):
    # Made-up catalogue rows for the test.
    folder = tempfile.mkdtemp(prefix="emporium-csv-")
    write(folder, "a.csv", PRODUCT_HEADER + "\r\n"
          '1,Cable,"Long, ""braided""\ncable",12.50,3,6,Power,"Chargers, cables",Supplier A ,0,1,'
          "2022-01-03T06:00:00.000001\r\n")
    reordered = "supplier,product,productId,price,quantity,category,category_name,category_description," \
                "description,batch_no,line_no,received_at"
    write(folder, "b.csv", reordered + "\r\n"
          "Supplier B,Hub,2,0.05,,7,Networking,Network gear,,1,2,2022-01-10T06:00:00.000000\r\n")
    rows = {r.id: r for r in read_product_csv(spark, folder).collect()}
    assert rows[1].description == 'Long, "braided"\ncable'
    assert rows[1].price == Decimal("12.50") and rows[1].supplier == "Supplier A "
    assert rows[2].name == "Hub" and rows[2].quantity is None and rows[2].description is None
    assert rows[2].price == Decimal("0.05")
    assert rows[1].received_at.microsecond == 1


def test_text_is_kept_exactly(spark):
    folder = tempfile.mkdtemp(prefix="emporium-csv-")
    write(folder, "o.csv", "order_id,customer_id,product_id,order_date,quantity,total_amount,batch_no,line_no,"
          "received_at\r\n7,007,9, 2023-01-05,1,2.495,0,1,2022-01-03T06:00:00.000000\r\n")
    row = read_order_csv(spark, folder).first()
    # Exact decimal rounding: through a binary float 2.495 would become 2.49.
    assert row.total_amount == Decimal("2.50")
    write(folder, "o.csv", "order_id,customer_id,product_id,order_date,quantity,total_amount,batch_no,line_no,"
          "received_at\r\n7,007,9, 2023-01-05,1,2.50,0,1,2022-01-03T06:00:00.000000\r\n")
    row = read_order_csv(spark, folder).first()
    assert row.order_date == " 2023-01-05" and row.customer_id == 7 and row.total_amount == Decimal("2.50")


def test_missing_column_is_rejected(spark):
    folder = tempfile.mkdtemp(prefix="emporium-csv-")
    write(folder, "o.csv", "order_id,customer_id\r\n1,2\r\n")
    with pytest.raises(MissingColumns):
        read_order_csv(spark, folder)


def test_a_large_file_is_read_by_several_tasks(spark):
    rng = random.Random(8)
    pieces = ["word", ", ", '"', '""', "\r\n", "\r", "\n", "é", " ", "\r\n\r\n", ";"]
    rows = [made_up.product(i, i, name=f" {i} ", description="".join(rng.choices(pieces, k=rng.choice([1, 2, 12, 200]))))
            for i in range(1500)]
    feed = spark.createDataFrame(rows, PRODUCT_FEED).coalesce(1)
    folder = work_dir(spark, "large-csv")
    delimited.write_delimited(feed, folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        blocks = spark.read.text(folder).rdd.getNumPartitions()
        got = read_product_csv(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert blocks > 5
    assert sorted(got) == sorted(read_product_csv(spark, folder).collect()) == sorted(feed.collect())
