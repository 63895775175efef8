"""Screen the raw feeds and build the loaded operational model.

Screening follows feed order, ascending ``(batch_no, line_no)``, and gives each
rejected feed row one reason, the first that applies:

* customers and products: the first row per id is the candidate and every
  later row (exact copies included) is a ``repeat``; a candidate is
  ``missing`` when any feed column is null or blank, ``bad_date`` when a
  customer's birth or creation date is not a real ``yyyy-MM-dd`` day, and
  ``duplicate`` when an earlier accepted candidate already holds its email or
  phone (customers) or its name (products), or when its category id is
  refused: it first appears after another category id whose first name is the
  same, or its first acceptable candidate has another stored category's name;
* order lines are ``missing`` when a column is null, ``bad_date`` for an
  invalid order date, ``unknown_ref`` when their customer or product was not
  accepted, and ``conflict`` when customer, date or amount differ from the
  first line of the order that passed.  Exact repeated lines are kept.

The accepted rows are normalised into the nine operational tables; every
written table then satisfies all operational constraints.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import is_missing, iso_date
from emporium.operators.first_wins import accept_first_unique
from emporium.operators.integrity import ConstraintViolation, check_tables
from emporium.operators.ordering import collapse_copies, first_per_key
from emporium.plans.normalize import (ORDER, Operational, address_table, category_table, city_table, country_table,
                                      customer_table, orderdetail_table, orders_table, product_table, supplier_table)
from emporium.schemas import CUSTOMER_FEED, OPERATIONAL, ORDER_FEED, PRODUCT_FEED
from emporium.sources.feeds import Feeds
from emporium.sources.tables import materialize, materialize_many
from emporium.session import work_dir

QUARANTINE_COLUMNS = ["feed", "line_no", "reason"]


def _text_columns(schema) -> set[str]:
    return {f.name for f in schema.fields if f.dataType.typeName() == "string"}


def _any_missing(schema) -> F.Column:
    text = _text_columns(schema)
    cond = F.lit(False)
    for f in schema.fields:
        cond = cond | is_missing(f.name, f.name in text)
    return cond


def _reason(*rules: tuple[F.Column, str]) -> F.Column:
    """The first rule that applies, else null."""
    expr = None
    for cond, name in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _rejections(rows: DataFrame, feed: str, count_col: str) -> DataFrame:
    """One quarantine row per rejected feed row, expanding counted copies."""
    return (rows.where(F.col(count_col) > 0)
            .select(F.lit(feed).alias("feed"), "line_no", "reason",
                    F.explode(F.sequence(F.lit(1), F.col(count_col))).alias("_k"))
            .drop("_k"))


def _split_candidates(feed_rows: DataFrame, feed: str):
    """Distinct rows with copy counts, the candidate flag, and the repeat rejections."""
    rows = collapse_copies(feed_rows, "_copies")
    firsts = first_per_key(rows, ["id"], ORDER).select(
        "id", F.struct(*ORDER).alias("_first"))
    marked = materialize(rows.join(firsts, "id").withColumn(
        "_candidate", F.struct(*ORDER) == F.col("_first")).drop("_first"), f"{feed}_marked")
    # Every copy of a later row repeats the id; of the candidate row all but one do.
    repeats = marked.select("line_no", F.lit("repeat").alias("reason"),
                            F.when(F.col("_candidate"), F.col("_copies") - 1)
                            .otherwise(F.col("_copies")).alias("_n"))
    candidates = marked.where("_candidate").drop("_candidate", "_copies")
    return candidates, _rejections(repeats, feed, "_n")


@dataclass
class Screened:
    """Accepted feed rows per feed and the quarantine of rejected rows."""

    customers: DataFrame
    products: DataFrame
    lines: DataFrame
    quarantine: DataFrame


def screen_customers(customer_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    candidates, repeats = _split_candidates(customer_feed, "customer_feed")
    reason = _reason((_any_missing(CUSTOMER_FEED), "missing"),
                     (iso_date("birthdate").isNull() | iso_date("createdate").isNull(), "bad_date"))
    checked = candidates.withColumn("reason", reason)
    valid = checked.where(F.col("reason").isNull()).withColumn("_order", F.struct(*ORDER))
    decisions = accept_first_unique(valid, "line_no", "_order", ["email", "phone"])
    decided = checked.join(decisions, "line_no", "left").withColumn(
        "reason", F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(~F.col("accepted"), F.lit("duplicate")))
    accepted = decided.where(F.col("reason").isNull()).select(*CUSTOMER_FEED.fieldNames())
    rejected = decided.where(F.col("reason").isNotNull()).select(
        F.lit("customer_feed").alias("feed"), "line_no", "reason")
    return accepted, repeats.unionByName(rejected)


def duplicate_categories(product_feed: DataFrame) -> DataFrame:
    """Category ids whose first name was already the first name of an earlier category id."""
    firsts = first_per_key(product_feed.where(F.col("category").isNotNull()), ["category"], ORDER,
                           ["category_name"]).withColumn("_first", F.struct(*ORDER))
    earliest = firsts.where(F.col("category_name").isNotNull()).groupBy("category_name").agg(
        F.min("_first").alias("_earliest"))
    return (firsts.join(earliest, "category_name")
            .where(F.col("_first") > F.col("_earliest"))
            .select("category", F.lit(True).alias("_dup_category")))


def decide_products(checked: DataFrame, stored: DataFrame | None = None,
                    refused: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Give candidates without a ``reason`` one where their name or their category's name is taken.

    The first candidate in feed order holds a product name.  A category is
    named by its first accepted product and refused if an earlier one, or one of
    the ``stored`` categories (``id, name``), has that name.  Refusing it frees
    its product names for later candidates, so each round refuses only those
    categories that come before any freed name and decides anew.  Returns the
    candidates and the refused categories (column ``category``), which include
    those of ``refused``.
    """
    spark = checked.sparkSession
    place = F.struct(*ORDER)
    folder, rounds = work_dir(spark, "categories"), 0
    refused = spark.createDataFrame([], "category bigint") if refused is None else refused.select("category")
    while True:
        candidates = checked.where(F.col("reason").isNull()).join(refused, "category", "left_anti")
        holders = first_per_key(candidates, ["name"], ORDER, ["category", "category_name"])
        claims = first_per_key(holders, ["category"], ORDER, ["category_name"]).select(
            "category", "category_name", place.alias("_at"))
        if stored is not None:
            taken = stored.select(F.col("name").alias("category_name"), F.lit(True).alias("_taken"))
            claims = claims.join(stored.select(F.col("id").alias("category")), "category", "left_anti").join(
                taken, "category_name", "left")
        else:
            claims = claims.withColumn("_taken", F.lit(None).cast("boolean"))
        earliest = claims.groupBy("category_name").agg(F.min("_at").alias("_earliest"))
        losers = claims.join(earliest, "category_name").where(F.col("_taken") | (F.col("_at") > F.col("_earliest")))
        losers = materialize(losers.select("category", "_at"), f"losers{rounds}", folder)
        if losers.isEmpty():
            break
        held = holders.join(losers.select("category"), "category", "left_semi").select("name", place.alias("_held"))
        freed = candidates.join(held, "name").where(place > F.col("_held")).agg(F.min(place)).first()[0]
        certain = losers
        if freed is not None:
            certain = losers.where(F.col("_at") < F.struct(F.lit(freed[0]).cast("int"), F.lit(freed[1]).cast("bigint")))
        refused = materialize(refused.unionByName(certain.select("category")), f"refused{rounds}", folder)
        rounds += 1
    first_by_name = holders.select("name", place.alias("_first"))
    known = refused.distinct().withColumn("_refused", F.lit(True))
    decided = (checked.join(known, "category", "left").join(first_by_name, "name", "left")
               .withColumn("reason", F.when(F.col("reason").isNotNull(), F.col("reason"))
                           .when(F.col("_refused") | (place != F.col("_first")), F.lit("duplicate")))
               .drop("_first", "_refused"))
    return decided, refused


def screen_products(product_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    candidates, repeats = _split_candidates(product_feed, "product_feed")
    dup_categories = duplicate_categories(product_feed)
    checked = (candidates.join(dup_categories, "category", "left")
               .withColumn("reason", _reason(
                   (_any_missing(PRODUCT_FEED), "missing"),
                   (F.coalesce(F.col("_dup_category"), F.lit(False)), "duplicate")))
               .drop("_dup_category"))
    decided, _ = decide_products(materialize(checked, "product_checked"))
    accepted = decided.where(F.col("reason").isNull()).select(*PRODUCT_FEED.fieldNames())
    rejected = decided.where(F.col("reason").isNotNull()).select(
        F.lit("product_feed").alias("feed"), "line_no", "reason")
    return accepted, repeats.unionByName(rejected)


def screen_lines(order_feed: DataFrame, customers: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted order lines and the quarantine rows of the others.

    Lines are stored once their references are resolved, and again once they are
    judged: the headers, the accepted and the rejected lines would each join the
    whole feed anew.
    """
    folder = work_dir(order_feed.sparkSession, "order-lines")
    known_customers = customers.select(F.col("id").alias("customer_id"), F.lit(True).alias("_known_customer"))
    known_products = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known_product"))
    lines = (order_feed
             .join(known_customers, "customer_id", "left")
             .join(known_products, "product_id", "left"))
    any_null = F.lit(False)
    for c in ORDER_FEED.fieldNames():
        any_null = any_null | F.col(c).isNull()
    first_reason = _reason(
        (any_null, "missing"),
        (iso_date("order_date").isNull(), "bad_date"),
        (F.col("_known_customer").isNull() | F.col("_known_product").isNull(), "unknown_ref"))
    lines = materialize(lines.withColumn("reason", first_reason).drop("_known_customer", "_known_product"), "resolved", folder)

    passed = lines.where(F.col("reason").isNull())
    headers = first_per_key(passed, ["order_id"], ORDER, ["customer_id", "order_date", "total_amount"]).select(
        "order_id", F.struct("customer_id", "order_date", "total_amount").alias("_header"))
    checked = (lines.join(headers, "order_id", "left")
               .withColumn("reason", F.when(F.col("reason").isNotNull(), F.col("reason"))
                           .when(F.struct("customer_id", "order_date", "total_amount") != F.col("_header"),
                                 F.lit("conflict")))
               .drop("_header"))
    checked = materialize(checked, "judged", folder)
    accepted = checked.where(F.col("reason").isNull()).select(*ORDER_FEED.fieldNames())
    rejected = checked.where(F.col("reason").isNotNull()).select(
        F.lit("order_feed").alias("feed"), "line_no", "reason")
    return accepted, rejected


def screen(customer_feed: DataFrame, product_feed: DataFrame, order_feed: DataFrame) -> Screened:
    customers, rejected_customers = screen_customers(customer_feed)
    products, rejected_products = screen_products(product_feed)
    lines, rejected_lines = screen_lines(order_feed, customers, products)
    quarantine = rejected_customers.unionByName(rejected_products).unionByName(rejected_lines)
    return Screened(customers, products, lines, quarantine)


@dataclass
class LoadedModel:
    """The operational tables built from screened feeds, with their quarantine."""

    tables: Operational
    quarantine: DataFrame
    screened: Screened


def write_tables(customers: DataFrame, products: DataFrame, lines: DataFrame, folder: str) -> Operational:
    """Write the nine tables of accepted rows, parents first; children take their ids from the written parents.

    Raises :class:`ConstraintViolation` if the written tables break a constraint.
    """
    t = materialize_many({"country": country_table(customers), "supplier": supplier_table(products),
                          "category": category_table(products)}, folder)
    t["city"] = materialize(city_table(customers, t["country"]), "city", folder)
    t["address"] = materialize(address_table(customers, t["city"]), "address", folder)
    addresses = t["address"].join(t["city"].select(F.col("id").alias("city_id"), "city"), "city_id")
    t |= materialize_many({"customer": customer_table(customers, addresses),
                           "product": product_table(products, t["supplier"])}, folder)
    t["orders"] = materialize(orders_table(lines), "orders", folder)
    t["orderdetail"] = materialize(orderdetail_table(lines), "orderdetail", folder)
    found = check_tables(t, OPERATIONAL).collect()
    if found:
        raise ConstraintViolation(found)
    return Operational(**t)


def loaded_model(customer_feed: DataFrame, product_feed: DataFrame, order_feed: DataFrame,
                 folder: str | None = None) -> LoadedModel:
    """Screen the feeds and store the nine tables and the quarantine below ``folder``.

    The screened rows feed several tables each, and the tables feed the
    warehouse, so every stage is written once to the shared folder and read
    back: later plans stay short and scan Parquet with pruning.  Screened rows
    hold personal data and stand apart from the tables.
    """
    spark = customer_feed.sparkSession
    folder, scratch = folder or work_dir(spark, "model"), work_dir(spark, "screened")
    # Customer and product screening are independent; the customer side runs its own
    # rounds of jobs, so both are driven side by side.
    def screened(screen, feed, name):
        accepted, rejected = screen(feed)
        return materialize(accepted, name, scratch), rejected

    with ThreadPoolExecutor(max_workers=2) as pool:
        c_future = pool.submit(screened, screen_customers, customer_feed, "screened_customers")
        p_future = pool.submit(screened, screen_products, product_feed, "screened_products")
        customers, rejected_customers = c_future.result()
        products, rejected_products = p_future.result()
    lines, rejected_lines = screen_lines(order_feed, customers, products)
    quarantine = rejected_customers.unionByName(rejected_products).unionByName(rejected_lines)
    screened = Screened(customers, products, lines, materialize(quarantine, "quarantine", folder))
    stored = write_tables(screened.customers, screened.products, screened.lines, folder)
    return LoadedModel(stored, screened.quarantine, screened)


def loaded_model_from_feeds(feeds: Feeds, folder: str | None = None) -> LoadedModel:
    return loaded_model(feeds.customers, feeds.products, feeds.orders, folder)


def ingest_with_quarantine_job(spark, feed_dir: str) -> DataFrame:
    """The quarantine of a full screening run: one row per rejected feed row."""
    return loaded_model_from_feeds(Feeds(spark, feed_dir)).quarantine
