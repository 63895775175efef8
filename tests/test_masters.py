from pyspark.sql import functions as F

from emporium.operators.integrity import check_new_rows, check_tables
from emporium.operators.upsert import upsert_latest
from emporium.plans.customers import CustomerMaster, customer_history, merge_customer_history
from emporium.plans.products import ProductMaster
from emporium.schemas import OPERATIONAL
from emporium.session import work_dir
from emporium.sources.feeds import Feeds
from emporium.sources.keyed import KeyedTable


def rows(df):
    return sorted(map(repr, df.collect()))


def test_delivery_by_delivery_merges_equal_one_merge(spark, sf0001):
    feeds = Feeds(spark, sf0001)

    def deliver(feed, merge, groups):
        batches = sorted(r[0] for r in feed.select("batch_no").distinct().collect())
        size = -(-len(batches) // groups)
        parts = [batches[i:i + size] for i in range(0, len(batches), size)]
        for version, part in enumerate(parts + parts[-1:] if groups > 1 else parts, start=1):  # the last comes twice
            merge(feed.where(F.col("batch_no").isin(part)), version)

    found = {}
    for groups in (1, 3):
        customers = CustomerMaster(spark, work_dir(spark, "test-customers"))
        products = ProductMaster(spark, work_dir(spark, "test-products"))
        history = KeyedTable(spark, work_dir(spark, "test-history"), ["id"], buckets=5)
        deliver(feeds.customers, customers.merge, groups)
        deliver(feeds.products, products.merge, groups)
        deliver(feeds.customers, lambda delivery, n: merge_customer_history(history, delivery, n), groups)
        found[groups] = [rows(df) for df in (customers.read(), products.read(), customer_history(history))]
    assert found[1] == found[3] and all(found[1])


def test_a_merge_rewrites_only_touched_buckets_and_can_be_repeated(spark):
    path = work_dir(spark, "test-keyed")
    table = KeyedTable(spark, path, ["id"], buckets=8)

    def merge(values, version):
        table.merge(spark.createDataFrame(values, "id long, at int, value string"), version,
                    lambda stored, new: upsert_latest(stored, new, ["id"], ["at"]))

    merge([], 1)
    assert table.read().collect() == []
    merge([(i, 1, "first") for i in range(100)] + [(None, 1, "no id")], 2)
    for _ in range(2):
        merge([(7, 2, "second"), (7, 0, "late")], 3)
        merge([], 4)
        got = {r.id: r.value for r in table.read().collect()}
        assert got == {i: "first" for i in range(100)} | {None: "no id", 7: "second"}
    rewritten = spark.read.parquet(f"{path}/rows/version=3")
    assert rewritten.select("bucket").distinct().count() == 1


def test_injected_faults_are_found(spark):
    # Made-up rows with one fault of each kind.
    country = spark.createDataFrame([(1, "A"), (2, "A"), (2, None)], "id long, country string")
    city = spark.createDataFrame([(1, "X", 1), (2, "Y", 9)], "id long, city string, country_id long")
    got = {(r.table_name, r.constraint_name): r.offending_rows
           for r in check_tables({"country": country, "city": city}, OPERATIONAL).collect()}
    assert got == {("country", "not_null:country"): 1, ("country", "primary_key"): 2,
                   ("country", "unique:country"): 2, ("city", "foreign_key:country_id"): 1}


def test_new_rows_are_checked_against_stored_keys(spark):
    # Made-up rows: stored countries 1, 2; new rows repeat id 2, repeat a stored name, and a new
    # city points at a country that exists nowhere.
    stored = {"country": spark.createDataFrame([(1, "A"), (2, "B")], "id long, country string"),
              "city": spark.createDataFrame([(1, "X", 1)], "id long, city string, country_id long")}
    new = {"country": spark.createDataFrame([(2, "C"), (3, "A"), (4, "D")], "id long, country string"),
           "city": spark.createDataFrame([(2, "Y", 4), (3, "Z", 9), (1, "W", 1)],
                                         "id long, city string, country_id long")}
    got = {(r.table_name, r.constraint_name): r.offending_rows
           for r in check_new_rows(new, stored, OPERATIONAL).collect()}
    assert got == {("country", "primary_key"): 1, ("country", "unique:country"): 1,
                   ("city", "foreign_key:country_id"): 1, ("city", "primary_key"): 1}
