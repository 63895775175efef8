"""Erase the personal data of customers who have long been inactive, and keep every sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.ids import keep_ids, max_id
from emporium.operators.integrity import ConstraintViolation, check_tables
from emporium.plans.withdrawal import load_shop
from emporium.schemas import OPERATIONAL, WAREHOUSE
from emporium.session import work_dir
from emporium.sources.feeds import Feeds
from emporium.sources.store import TableStore
from emporium.sources.tables import materialize, materialize_many

ERASED = "erased"


def inactive_customers(customer: DataFrame, fact_payment: DataFrame, days: int) -> DataFrame:
    """Customers whose last payment, or else registration, lies over ``days`` days before the last payment of all."""
    today = fact_payment.agg(F.max("date")).first()[0]
    paid = fact_payment.groupBy(F.col("customerid").alias("id")).agg(F.max("date").alias("paid"), F.count(F.lit(1)).alias("n"))
    return customer.join(paid, "id", "left").select(
        F.col("id").alias("customer_id"), F.coalesce("paid", "create_date").alias("last_active"),
        F.coalesce("n", F.lit(0)).alias("orders")).where(F.datediff(F.lit(today).cast("date"), "last_active") > days)


def erase_inactive(store: TableStore, days: int = 730) -> tuple[DataFrame, list[str]]:
    """Replace name, birth date, e-mail, phone and street of inactive customers by placeholders.

    Erased customers of a city share one placeholder address there, so sales by
    place stay as they are; addresses nobody else uses go.  The quarantine holds
    line numbers and reasons, and so nothing personal.  Running again changes nothing.

    Returns the erased customers, and the paths of replaced files that an earlier
    run wrote: the store removes only those of this run, the others are the caller's to remove.
    """
    customer, address, dim = (store.read(name) for name in ("customer", "address", "dim_customer"))
    work = work_dir(store.spark, "erasure")
    erased = materialize(inactive_customers(customer, store.read("fact_payment"), days), "erased", work)
    ids = erased.select(F.col("customer_id").alias("id"))
    homes = customer.join(ids, "id", "left_semi").select("id", F.col("address_id").alias("_home")).join(
        address.select(F.col("id").alias("_home"), "city_id"), "_home")

    shared = homes.select(F.col("city_id").alias("id"), F.lit(ERASED).alias("address"), "city_id",
                          F.lit(ERASED).alias("postal_code")).distinct()
    shared = materialize(keep_ids(shared, address, ["address", "city_id"], max_id(address)), "shared", work)
    masked = customer.join(homes.select("id", "city_id"), "id", "left").join(
        shared.select("city_id", F.col("id").alias("_shared")), "city_id", "left")
    gone = F.col("_shared").isNotNull()
    unique = F.concat(F.lit(f"{ERASED}-"), F.col("id").cast("string"))
    values = {"first_name": F.lit(ERASED), "last_name": F.lit(ERASED), "birthdate": F.lit("1900-01-01").cast("date"),
              "email": unique, "phone": unique, "address_id": F.col("_shared")}
    masked = materialize(masked.withColumns({c: F.when(gone, v).otherwise(F.col(c)) for c, v in values.items()}).select(
        *customer.columns), "customer", work)

    unused = homes.select(F.col("_home").alias("id")).distinct().join(
        masked.select(F.col("address_id").alias("id")), "id", "left_anti")
    unused = unused.unionByName(shared.select("id"))
    addresses = address.join(unused, "id", "left_anti").unionByName(shared.select(*address.columns))
    known = dim.join(ids.select(F.col("id").alias("customerid"), F.lit(True).alias("_gone")), "customerid", "left")
    values = {"firstname": F.lit(ERASED), "lastname": F.lit(ERASED), "address": F.lit(ERASED),
              "email": F.concat(F.lit(f"{ERASED}-"), F.col("customerid").cast("string"))}
    known = known.withColumns({c: F.when(F.col("_gone"), v).otherwise(F.col(c)) for c, v in values.items()})

    frames = materialize_many({"address": addresses, "dim_customer": known.select(*dim.columns)}, work) | {"customer": masked}
    found = check_tables({name: frames[name] for name in ("address", "customer")}, OPERATIONAL, {"city": store.read("city")})
    found = found.unionByName(check_tables({"dim_customer": frames["dim_customer"]}, WAREHOUSE)).collect()
    if found:
        raise ConstraintViolation(found)
    store.replace(frames, [["address"], ["customer"], ["dim_customer"]])
    return erased, store.remove_replaced()


def erase_inactive_customers_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store the loaded tables, then erase customers inactive for two years."""
    store = TableStore(spark, work_dir(spark, "shop"))
    load_shop(Feeds(spark, feed_dir), store)
    return erase_inactive(store)[0]
