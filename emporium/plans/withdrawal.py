"""Take a faulty delivery back out of the stored tables, as if it had never arrived.

Only decisions that may rest on withdrawn rows are made anew:

* customers whose first row is withdrawn, and all customers linked to them by
  a chain of e-mails or phones, since these decide who is a duplicate;
* products, all together: the rule for category names ties the catalogue into one;
* orders that have a withdrawn line, or a line whose customer or product is
  accepted now and was not before, or the other way round.

Order lines are by far the largest table, and of them only those of such orders
are screened and replaced.  What stays keeps its generated id, and what comes in
gets one never used before.  All tables take their new rows together; a run that
stops before leaves the old ones, and running it again repairs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import round_whole
from emporium.operators.graph import connected_components
from emporium.operators.ids import expand_copies, keep_ids, max_id, number_rows
from emporium.operators.integrity import ConstraintViolation, check_tables
from emporium.operators.ordering import collapse_copies, first_per_key
from emporium.plans import warehouse as wh
from emporium.plans.ingest import LoadedModel, loaded_model_from_feeds, screen_customers, screen_lines, screen_products
from emporium.plans.normalize import (ORDER, Operational, address_table, category_table, city_table, country_table,
                                      customer_table, orders_table, orderdetail_table, product_table, supplier_table)
from emporium.schemas import (CUSTOMER_FEED, INGEST_TABLES, INGEST_WAVES, OPERATIONAL, WAREHOUSE, WAREHOUSE_TABLES,
                              WAREHOUSE_WAVES)
from emporium.session import work_dir
from emporium.sources.feeds import Feeds
from emporium.sources.store import TableStore
from emporium.sources.tables import materialize, materialize_many

NUMBERED = {"country": "id", "city": "id", "address": "id", "supplier": "id", "orderdetail": "id", "fact_sales": "salesid"}


def store_shop(model: LoadedModel, warehouse: wh.Warehouse, store: TableStore) -> None:
    """Put a loaded model, its quarantine and its star schema into one store."""
    store.replace(model.tables.tables() | {"quarantine": model.quarantine} | warehouse.tables(),
                  [*INGEST_WAVES, ["quarantine"], *WAREHOUSE_WAVES])


def load_shop(feeds: Feeds, store: TableStore) -> None:
    """Load the feeds into one store: the tables, the quarantine and the star schema are written right where it keeps them."""
    load_no = store.next_load()
    model = loaded_model_from_feeds(feeds, store.folder(load_no))
    store.adopt([*INGEST_TABLES, "quarantine"], load_no)
    store.append_in_waves(wh.build_warehouse(model.tables).tables(), WAREHOUSE_WAVES, load_no)
    store.mark_complete(load_no, replace=True)


def _linked_customers(customers: DataFrame, out: F.Column) -> DataFrame:
    """Ids whose first row is withdrawn, and those that share an e-mail or phone with them over any chain."""
    firsts = first_per_key(customers, ["id"], ORDER, ["email", "phone"])
    lost = materialize(firsts.where(out), "lost_customers")
    firsts = lost.unionByName(first_per_key(customers.where(~out), ["id"], ORDER, ["email", "phone"]))
    links = firsts.select("id", F.explode(F.array(F.concat(F.lit("e:"), "email"), F.concat(F.lit("p:"), "phone"))).alias("link"))
    groups = connected_components(firsts, links.where("link is not null"), "id", "link")
    groups = materialize(groups, "customer_groups")
    touched = groups.join(lost, "id", "left_semi").select("cluster_id").distinct()
    return groups.join(touched, "cluster_id", "left_semi").select("id")


def _changed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids in only one of two tables."""
    a, b = before.select("id"), after.select("id")
    return a.join(b, "id", "left_anti").unionByName(b.join(a, "id", "left_anti"))


def _line_ids(store: TableStore, lines: DataFrame) -> DataFrame:
    """The first generated id and the copies of each stored order line.

    Kept by earlier withdrawals; a store without any numbers its accepted lines in feed order.
    """
    if store.exists("line_ids"):
        return store.read("line_ids")
    rejected = store.read("quarantine").where("feed = 'order_feed'").select("line_no")
    accepted = collapse_copies(lines.select(*ORDER).join(rejected, "line_no", "left_anti"), "copies")
    return number_rows(accepted, ORDER, copies_col="copies").select("line_no", "id", "copies")


def withdraw(customers: DataFrame, products: DataFrame, lines: DataFrame, store: TableStore, batch_no: int) -> None:
    """Withdraw delivery ``batch_no`` from the nine operational tables, the quarantine and the warehouse.

    The feeds are given with all deliveries.  Deliveries withdrawn before stay
    out, and withdrawing one again changes nothing.
    """
    spark = store.spark
    gone = [r[0] for r in store.read("withdrawn").collect()] if store.exists("withdrawn") else []
    if batch_no in gone:
        return
    customers, products, lines = (feed.where(~F.col("batch_no").isin(gone)) for feed in (customers, products, lines))
    out = F.col("batch_no") == batch_no
    stored = {name: store.read(name) for name in [*INGEST_TABLES, *WAREHOUSE_TABLES, "quarantine"]}
    last = {name: max_id(stored[name], column) for name, column in NUMBERED.items()}
    if store.exists("last_ids"):
        last = {r["table_name"]: max(r["last_id"], last[r["table_name"]]) for r in store.read("last_ids").collect()}
    load_no = store.next_load()
    folder, work = store.folder(load_no), work_dir(spark, "withdrawal")
    written: dict[str, DataFrame] = {}

    def write(**tables: DataFrame) -> None:
        written.update(materialize_many(tables, folder))

    # Customers and products: who is accepted without the delivery.
    again = materialize(_linked_customers(customers, out), "customers_again", work)
    fresh, rejected_customers = screen_customers(customers.where(~out).join(again, "id", "left_semi"))
    settled = customers.where(~out).join(stored["customer"], "id", "left_semi").join(again, "id", "left_anti")
    settled = first_per_key(settled, ["id"], ORDER, CUSTOMER_FEED.fieldNames()[1:]).select(*fresh.columns)
    people = materialize(fresh.unionByName(settled), "customers", work)
    catalogue, rejected_products = screen_products(products.where(~out))
    catalogue = materialize(catalogue, "products", work)
    write(country=keep_ids(country_table(people), stored["country"], ["country"], last["country"]),
          supplier=keep_ids(supplier_table(catalogue), stored["supplier"], ["name"], last["supplier"]),
          category=category_table(catalogue))
    write(city=keep_ids(city_table(people, written["country"]), stored["city"], ["city"], last["city"]))
    write(address=keep_ids(address_table(people, written["city"]), stored["address"], ["address", "city_id"],
                           last["address"]))
    cities = written["city"].select(F.col("id").alias("city_id"), "city")
    write(customer=customer_table(people, written["address"].join(cities, "city_id")),
          product=product_table(catalogue, written["supplier"]))

    # Orders: screen those again that the delivery had a part in.
    new_people, new_products = (_changed(stored[name], written[name]) for name in ("customer", "product"))
    touched = (lines.where(out).select("order_id")
               .unionByName(lines.join(new_people, F.col("customer_id") == F.col("id"), "left_semi").select("order_id"))
               .unionByName(lines.join(new_products, F.col("product_id") == F.col("id"), "left_semi").select("order_id")))
    touched = materialize(touched.distinct(), "orders_again", work)
    examined = materialize(lines.join(touched, "order_id", "left_semi"), "examined_lines", work)
    accepted, rejected_lines = screen_lines(examined.where(~out), people, catalogue)
    accepted = materialize(accepted, "lines", work)

    line_ids = _line_ids(store, lines)
    rows = collapse_copies(accepted.select(*ORDER, "order_id", "product_id", "quantity", "total_amount"), "copies")
    rows = rows.join(line_ids.select("line_no", "id"), "line_no", "left")
    incoming = number_rows(rows.where("id is null").drop("id"), ORDER, copies_col="copies", start=last["orderdetail"])
    rows = materialize(rows.where("id is not null").unionByName(incoming), "numbered_lines", work)
    details = expand_copies(rows, "copies", "id").withColumn("unit_price", round_whole("total_amount"))

    def replaced(name: str, order_col: str, new: DataFrame) -> DataFrame:
        """The table with new rows for the orders screened again."""
        others = stored[name].join(touched.select(F.col("order_id").alias(order_col)), order_col, "left_anti")
        columns = (OPERATIONAL | WAREHOUSE)[name].columns
        return others.select(*columns).unionByName(new.select(*columns))

    orders = materialize(orders_table(accepted), "orders", work)
    examined_lines = examined.select("line_no").distinct()
    judged = [("customer_feed", customers.where(out).select("line_no").unionByName(
                  customers.join(again, "id", "left_semi").select("line_no"))),
              ("order_feed", lines.where(out).select("line_no").unionByName(examined_lines))]
    quarantine = stored["quarantine"].where("feed <> 'product_feed'")
    for feed, numbers in judged:
        numbers = numbers.distinct().select(F.lit(feed).alias("feed"), "line_no")
        quarantine = quarantine.join(numbers, ["feed", "line_no"], "left_anti")
    for rejected in (rejected_customers, rejected_products, rejected_lines):
        quarantine = quarantine.unionByName(rejected)
    write(orders=replaced("orders", "id", orders), orderdetail=replaced("orderdetail", "order_id", details),
          quarantine=quarantine, line_ids=line_ids.join(examined_lines, "line_no", "left_anti").unionByName(
              rows.select("line_no", "id", "copies")))

    # Sales take the first line of a product in feed order, which ids no longer follow once lines have come in.
    model = Operational(**{name: written[name] for name in INGEST_TABLES})
    part = Operational(**{**model.tables(), "orders": orders, "orderdetail": orderdetail_table(accepted)})
    sales = keep_ids(wh.fact_sales(wh.sales_extract(part)), stored["fact_sales"], ["orderid", "productid"],
                     last["fact_sales"], "salesid")
    write(dim_customer=wh.dim_customer(model), dim_product=wh.dim_product(model), dim_time=wh.dim_time(model),
          dim_order=replaced("dim_order", "orderid", wh.dim_order(part)))
    write(fact_sales=replaced("fact_sales", "orderid", sales),
          fact_payment=replaced("fact_payment", "orderid", wh.fact_payment(part)),
          withdrawn=spark.createDataFrame([(b,) for b in [*gone, batch_no]], "batch_no int"),
          last_ids=spark.createDataFrame(list(last.items()), "table_name string, last_id bigint"))
    found = check_tables(model.tables(), OPERATIONAL).unionByName(
        check_tables({name: written[name] for name in WAREHOUSE_TABLES}, WAREHOUSE)).collect()
    if found:
        raise ConstraintViolation(found)
    store.adopt(written, load_no)
    store.mark_complete(load_no, replace=True)


def withdraw_delivery_job(spark: SparkSession, feed_dir: str, batch_no: int = 100) -> DataFrame:
    """Store the loaded tables, withdraw one delivery, and count the rows of each table."""
    store, feeds = TableStore(spark, work_dir(spark, "shop")), Feeds(spark, feed_dir)
    load_shop(feeds, store)
    withdraw(feeds.customers, feeds.products, feeds.orders, store, batch_no)
    counts = store.counts([*INGEST_TABLES, *WAREHOUSE_TABLES])
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")
