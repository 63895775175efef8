"""Customer masters: latest record, type-2 history, and identity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.graph import connected_components
from emporium.operators.upsert import merge_history, upsert_latest
from emporium.session import work_dir
from emporium.sources.feeds import Feeds, backlog_and_newest
from emporium.sources.keyed import KeyedTable

ORDER = ["batch_no", "line_no"]
CUSTOMER_FIELDS = ["id", "firstname", "lastname", "birthdate", "email", "phone", "createdate", "address", "city",
                   "country", "postal"]
TRACKED = ["firstname", "lastname", "email", "phone", "address", "city", "country", "postal"]


# --- latest record per id ------------------------------------------------------------------

class CustomerMaster:
    """The stored customer master and the log of lines that it was built from."""

    def __init__(self, spark: SparkSession, folder: str):
        self.master = KeyedTable(spark, f"{folder}/master", ["id"])
        self.seen = KeyedTable(spark, f"{folder}/seen", ["id"])

    def merge(self, delivery: DataFrame, version: int) -> None:
        """Merge one delivery: the last row per id wins whole; a delivery merged again changes nothing."""
        self.master.merge(delivery.select(*CUSTOMER_FIELDS, *ORDER), version,
                          lambda stored, rows: upsert_latest(stored, rows, ["id"], ORDER))
        self.seen.merge(delivery.select("id", "line_no").distinct(), version,
                        lambda stored, lines: lines if stored is None else stored.unionByName(lines).distinct())

    def read(self) -> DataFrame:
        """The latest record of each customer, its delivery, and on how many lines the customer was delivered."""
        deliveries = self.seen.read().groupBy("id").agg(F.count(F.lit(1)).alias("deliveries"))
        return self.master.read().join(deliveries, "id").select(
            *CUSTOMER_FIELDS, F.col("batch_no").alias("last_batch_no"), "deliveries")


def customer_latest_upsert_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store the customer master from all earlier deliveries, then merge the newest."""
    customers = CustomerMaster(spark, work_dir(spark, "customers"))
    for version, delivery in enumerate(backlog_and_newest(Feeds(spark, feed_dir).customers), start=1):
        customers.merge(delivery, version)
    return customers.read()


# --- type-2 history ------------------------------------------------------------------------

def merge_customer_history(history: KeyedTable, delivery: DataFrame, version: int) -> None:
    """Merge one delivery into the stored history; a version opens when a tracked field changes."""
    rows = delivery.select("id", *TRACKED, *ORDER, F.to_date("received_at").alias("_day"))
    history.merge(rows, version, lambda stored, new: merge_history(stored, new, "id", ORDER, TRACKED, "_day"))


def customer_history(history: KeyedTable) -> DataFrame:
    """One row per customer version."""
    return history.read().select(F.col("id").alias("customerid"), "version", *TRACKED, "startdate", "enddate",
                                 "iscurrent")


def customer_history_scd2_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store the history of all earlier deliveries, then merge the newest."""
    history = KeyedTable(spark, work_dir(spark, "customer-history"), ["id"])
    for version, delivery in enumerate(backlog_and_newest(Feeds(spark, feed_dir).customers), start=1):
        merge_customer_history(history, delivery, version)
    return customer_history(history)


# --- identity clusters ---------------------------------------------------------------------

def identity_links(customer_feed: DataFrame) -> DataFrame:
    """``(customer_id, link)`` pairs: each id's normalised emails and exact phones."""
    email = F.lower(F.regexp_replace(F.col("email"), r"^\s+|\s+$", ""))
    emails = customer_feed.select(F.col("id").alias("customer_id"), F.concat(F.lit("e:"), email).alias("link")) \
        .where(email.isNotNull() & (email != ""))
    phones = customer_feed.select(F.col("id").alias("customer_id"), F.concat(F.lit("p:"), F.col("phone")).alias("link")) \
        .where(F.col("phone").isNotNull() & (F.col("phone") != ""))
    return emails.unionByName(phones).distinct()


def identity_clusters(customer_feed: DataFrame) -> DataFrame:
    ids = customer_feed.select(F.col("id").alias("customer_id")).distinct()
    labels = connected_components(ids, identity_links(customer_feed), "customer_id", "link")
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")


def customer_identity_clusters_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return identity_clusters(Feeds(spark, feed_dir).customers)


# DuckDB reference SQL over the raw feeds.
CUSTOMER_LATEST_UPSERT_SQL = """
WITH m AS (
  SELECT id, arg_max({'firstname': firstname, 'lastname': lastname, 'birthdate': birthdate, 'email': email,
                      'phone': phone, 'createdate': createdate, 'address': address, 'city': city,
                      'country': country, 'postal': postal, 'batch_no': batch_no}, (batch_no, line_no)) AS r,
         count(DISTINCT line_no) AS deliveries
  FROM customer_feed GROUP BY id)
SELECT id, r.firstname, r.lastname, r.birthdate, r.email, r.phone, r.createdate, r.address, r.city, r.country,
       r.postal, r.batch_no AS last_batch_no, CAST(deliveries AS BIGINT) AS deliveries
FROM m
"""

CUSTOMER_HISTORY_SCD2_SQL = """
WITH r AS (SELECT DISTINCT id, firstname, lastname, email, phone, address, city, country, postal, batch_no, line_no,
                  CAST(received_at AS DATE) AS day FROM customer_feed),
l AS (SELECT *, lag((firstname, lastname, email, phone, address, city, country, postal))
                OVER (PARTITION BY id ORDER BY batch_no, line_no) AS prev,
             row_number() OVER (PARTITION BY id ORDER BY batch_no, line_no) AS rn FROM r),
v AS (SELECT id, firstname, lastname, email, phone, address, city, country, postal, day AS startdate,
             CAST(row_number() OVER (PARTITION BY id ORDER BY batch_no, line_no) AS INT) AS version
      FROM l WHERE rn = 1 OR prev IS DISTINCT FROM (firstname, lastname, email, phone, address, city, country, postal))
SELECT id AS customerid, version, firstname, lastname, email, phone, address, city, country, postal, startdate,
       lead(startdate) OVER (PARTITION BY id ORDER BY version) AS enddate,
       lead(version) OVER (PARTITION BY id ORDER BY version) IS NULL AS iscurrent
FROM v
"""
