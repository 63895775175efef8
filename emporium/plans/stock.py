"""The operational tables the ingest leaves empty: inventory, reviews, carts and cart items.

Each is loaded from its own feed against the loaded customer and product
tables, keeping only rows that satisfy the table's not-null and foreign-key
constraints.  Stock cover and abandoned carts build on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import iso_date, round_whole
from emporium.operators.integrity import ConstraintViolation, check_new_rows
from emporium.operators.ordering import last_per_key
from emporium.plans.built import built_model, built_warehouse
from emporium.schemas import OPERATIONAL
from emporium.session import work_dir
from emporium.sources.feeds import Feeds
from emporium.sources.store import TableStore
from emporium.sources.tables import materialize


def _ids(table: DataFrame, name: str) -> DataFrame:
    return table.select(F.col("id").alias(name)).distinct()


def load_inventory(inventory_feed: DataFrame, product: DataFrame) -> DataFrame:
    """Current stock per loaded product: its latest count (ties to the larger count id)."""
    counts = (inventory_feed.where(F.col("quantity").isNotNull()).distinct()
              .join(_ids(product, "product_id"), "product_id", "left_semi"))
    latest = last_per_key(counts, ["product_id"], ["counted_at", "count_id"], ["quantity"])
    return latest.select(F.col("count_id").alias("id"), "product_id", "quantity")


def load_reviews(review_feed: DataFrame, customer: DataFrame, product: DataFrame) -> DataFrame:
    reviews = (review_feed.distinct()
               .where(F.col("rating").isNotNull() & F.col("comment").isNotNull() & iso_date("review_date").isNotNull())
               .join(_ids(product, "product_id"), "product_id", "left_semi")
               .join(_ids(customer, "customer_id"), "customer_id", "left_semi"))
    return reviews.select(F.col("review_id").alias("id"), "product_id", "customer_id", "rating", "comment",
                          iso_date("review_date").alias("date"))


def load_carts(cart_feed: DataFrame, customer: DataFrame) -> DataFrame:
    """Carts of loaded customers with a valid day."""
    return (cart_feed.distinct().where(iso_date("creation_date").isNotNull())
             .join(_ids(customer, "customer_id"), "customer_id", "left_semi")
             .select(F.col("cart_id").alias("id"), "customer_id", iso_date("creation_date").alias("creation_date")))


def load_cart_items(cart_line_feed: DataFrame, carts: DataFrame, product: DataFrame) -> DataFrame:
    """Priced lines of stored carts and loaded products."""
    return (cart_line_feed.distinct().where(F.col("price").isNotNull())
             .join(carts.select(F.col("id").alias("cart_id")), "cart_id", "left_semi")
             .join(_ids(product, "product_id"), "product_id", "left_semi")
             .select(F.col("cart_line_id").alias("id"), "cart_id", "product_id", "quantity",
                     round_whole("price").alias("price")))


def store_new(store: TableStore, name: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Append the rows whose id table ``name`` does not hold yet, and return the stored table.

    Nothing is written if the new rows break a constraint of the table; the
    tables it refers to are given as ``parents``.
    """
    stored = {name: store.read(name)} if store.exists(name) else {}
    if stored:
        rows = rows.join(stored[name].select("id"), "id", "left_anti")
    rows = materialize(rows.select(*OPERATIONAL[name].columns), f"new-{name}")
    found = check_new_rows({name: rows}, parents | stored, OPERATIONAL).collect()
    if found:
        raise ConstraintViolation(found)
    load_no = store.next_load()
    store.append(name, rows, load_no)
    store.mark_complete(load_no)
    return store.read(name)


def stock_cover(inventory: DataFrame, fact_sales: DataFrame, days: int = 28) -> DataFrame:
    """Days of stock cover: counted stock against the last ``days`` days of unit sales."""
    last_day = fact_sales.agg(F.max("date")).first()[0]
    recent = fact_sales.where(F.col("date").between(F.date_sub(F.lit(last_day), days - 1), F.lit(last_day)))
    units = recent.groupBy(F.col("productid").alias("product_id")).agg(
        F.sum("quantity_sold").cast("bigint").alias("units"))
    joined = inventory.join(units, "product_id", "left")
    u = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    return joined.select("product_id", F.col("quantity").alias("stock"), u.alias("units_28d"),
                         F.when(u > 0, F.col("quantity").cast("double") / (u.cast("double") / F.lit(float(days))))
                         .alias("days_of_cover"))


def _carts(feeds: Feeds) -> DataFrame:
    """Carts with a customer and a valid day, once each."""
    carts = feeds.carts.select("cart_id", "customer_id", iso_date("creation_date").alias("creation_date")).distinct()
    return carts.where(F.col("customer_id").isNotNull() & F.col("creation_date").isNotNull())


def _ordered_carts(feeds: Feeds, carts: DataFrame, days: int) -> DataFrame:
    """Ids of carts of which the customer ordered a product within ``days`` days of creating the cart."""
    products = feeds.cart_lines.select("cart_id", "product_id").distinct().join(carts, "cart_id")
    ordered = (feeds.orders.select("customer_id", "product_id", iso_date("order_date").alias("order_day"))
               .where(F.col("order_day").isNotNull() & F.col("customer_id").isNotNull()
                      & F.col("product_id").isNotNull())
               .distinct())
    # The window is a fixed number of days, so the range condition becomes an equi-join on
    # (customer, product, day) over the window's days: linear in the rows, never a per-key
    # product of carts and orders.
    window_days = products.select(
        "cart_id", "customer_id", "product_id",
        F.explode(F.sequence(F.col("creation_date"), F.date_add("creation_date", days))).alias("order_day"))
    return (window_days.join(ordered, ["customer_id", "product_id", "order_day"], "left_semi")
            .select("cart_id").distinct())


def abandoned_carts(feeds: Feeds, days: int = 7) -> DataFrame:
    """Carts whose products their customer did not order within ``days`` days of creating the cart."""
    carts = _carts(feeds)
    summary = feeds.cart_lines.distinct().join(carts.select("cart_id"), "cart_id", "left_semi").groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("quantity") * F.col("price"))).alias("_value"))
    return (carts.join(summary, "cart_id").join(_ordered_carts(feeds, carts, days), "cart_id", "left_anti")
            .select("cart_id", "customer_id", "creation_date", "lines", "units",
                    F.coalesce(F.col("_value"), F.lit(0)).cast("decimal(25,2)").alias("cart_value")))


def cart_conversion_by_month(feeds: Feeds, days: int = 7) -> DataFrame:
    """Per month of creation: carts with lines, and the share of which a product was ordered within ``days`` days."""
    carts = _carts(feeds)
    filled = carts.join(feeds.cart_lines.select("cart_id"), "cart_id", "left_semi")
    converted = _ordered_carts(feeds, carts, days).withColumn("_converted", F.lit(1))
    counted = filled.join(converted, "cart_id", "left").groupBy(
        F.year("creation_date").alias("year"), F.month("creation_date").alias("month")).agg(
        F.count(F.lit(1)).alias("carts"), F.count("_converted").alias("converted"))
    return counted.withColumn("share", F.col("converted") / F.col("carts"))


def _model_and_store(spark: SparkSession, feed_dir: str) -> tuple[dict[str, DataFrame], TableStore]:
    return built_model(spark, feed_dir).tables.tables(), TableStore(spark, work_dir(spark, "operational"))


def load_inventory_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store the current stock of each loaded product."""
    model, store = _model_and_store(spark, feed_dir)
    return store_new(store, "inventory", load_inventory(Feeds(spark, feed_dir).inventory, model["product"]), model)


def load_reviews_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Append valid reviews of loaded products by loaded customers to the review table."""
    model, store = _model_and_store(spark, feed_dir)
    reviews = load_reviews(Feeds(spark, feed_dir).reviews, model["customer"], model["product"])
    return store_new(store, "review", reviews, model)


def load_carts_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store carts, then the items of stored carts; returns the items."""
    model, store = _model_and_store(spark, feed_dir)
    feeds = Feeds(spark, feed_dir)
    carts = store_new(store, "cart", load_carts(feeds.carts, model["customer"]), model)
    items = load_cart_items(feeds.cart_lines, carts, model["product"])
    return store_new(store, "cartitem", items, model | {"cart": carts})


def stock_cover_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    model, wh = built_warehouse(spark, feed_dir)
    inventory = load_inventory(Feeds(spark, feed_dir).inventory, model.tables.product)
    return stock_cover(inventory, wh.fact_sales)


def abandoned_carts_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return abandoned_carts(Feeds(spark, feed_dir))


def cart_conversion_by_month_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return cart_conversion_by_month(Feeds(spark, feed_dir))


ABANDONED_CARTS_SQL = """
WITH c AS (SELECT DISTINCT cart_id, customer_id,
             CASE WHEN regexp_full_match(creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(creation_date, '%Y-%m-%d') AS DATE) END AS creation_date
           FROM cart_feed),
c2 AS (SELECT * FROM c WHERE customer_id IS NOT NULL AND creation_date IS NOT NULL),
l AS (SELECT DISTINCT * FROM cart_line_feed WHERE cart_id IN (SELECT cart_id FROM c2)),
o AS (SELECT DISTINCT customer_id, product_id,
             CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d FROM order_feed)
SELECT c2.cart_id, c2.customer_id, c2.creation_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(coalesce(sum(l.quantity * l.price), 0) AS DECIMAL(25,2)) AS cart_value
FROM c2 JOIN l USING (cart_id)
WHERE NOT EXISTS (SELECT 1 FROM l l2 JOIN o ON o.product_id = l2.product_id
                  WHERE l2.cart_id = c2.cart_id AND o.customer_id = c2.customer_id
                    AND o.d BETWEEN c2.creation_date AND c2.creation_date + 7)
GROUP BY 1, 2, 3
"""

CART_CONVERSION_BY_MONTH_SQL = """
WITH c AS (SELECT DISTINCT cart_id, customer_id,
             CASE WHEN regexp_full_match(creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(creation_date, '%Y-%m-%d') AS DATE) END AS day
           FROM cart_feed),
o AS (SELECT DISTINCT customer_id, product_id,
             CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d FROM order_feed),
x AS (SELECT c.cart_id, c.day, bool_or(o.d IS NOT NULL) AS bought
      FROM c JOIN cart_line_feed l USING (cart_id)
      LEFT JOIN o ON o.customer_id = c.customer_id AND o.product_id = l.product_id AND o.d BETWEEN c.day AND c.day + 7
      WHERE c.customer_id IS NOT NULL AND c.day IS NOT NULL GROUP BY 1, 2)
SELECT CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month, count(*) AS carts,
       count(*) FILTER (WHERE bought) AS converted, count(*) FILTER (WHERE bought) / count(*) AS share
FROM x GROUP BY 1, 2
"""
