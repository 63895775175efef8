"""Empty a filled store and load all its tables again from the seven feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.operators.integrity import ConstraintViolation, check_tables
from emporium.plans.ingest import loaded_model_from_feeds
from emporium.plans.stock import load_cart_items, load_carts, load_inventory, load_reviews
from emporium.plans.warehouse import build_warehouse
from emporium.schemas import INGEST_TABLES, OPERATIONAL, WAREHOUSE, WAREHOUSE_WAVES
from emporium.session import work_dir
from emporium.sources.feeds import Feeds
from emporium.sources.store import TableStore

FURTHER_WAVES = [["inventory", "review", "cart"], ["cartitem"]]


def rebuild(feeds: Feeds, store: TableStore) -> None:
    """Replace all operational and warehouse tables by what the feeds give, ids counting from 1 again.

    The new tables are written beside the old ones, parents first, and take
    their place together once every constraint holds.  Until then readers see
    the old tables, and a run that stops is repaired by running again.
    """
    load_no = store.next_load()

    def written(frames: dict[str, DataFrame], waves: list[list[str]]) -> dict[str, DataFrame]:
        store.append_in_waves(frames, waves, load_no)
        return {name: feeds.spark.read.parquet(f"{store.folder(load_no)}/{name}") for name in frames}

    # The ingest writes its nine tables and the quarantine right where the store keeps them.
    model = loaded_model_from_feeds(feeds, store.folder(load_no))
    store.adopt([*INGEST_TABLES, "quarantine"], load_no)
    tables = model.tables.tables()
    further = written({"inventory": load_inventory(feeds.inventory, tables["product"]),
                       "review": load_reviews(feeds.reviews, tables["customer"], tables["product"]),
                       "cart": load_carts(feeds.carts, tables["customer"])}, FURTHER_WAVES[:1])
    further |= written({"cartitem": load_cart_items(feeds.cart_lines, further["cart"], tables["product"])},
                       FURTHER_WAVES[1:])
    warehouse = written(build_warehouse(model.tables).tables(), WAREHOUSE_WAVES)
    found = check_tables(further, OPERATIONAL, tables).unionByName(check_tables(warehouse, WAREHOUSE)).collect()
    if found:
        raise ConstraintViolation(found)
    store.mark_complete(load_no, replace=True)


def full_rebuild_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rebuild a store whose tables exist already; row counts per table, empty ones included."""
    store = TableStore(spark, work_dir(spark, "shop"))
    store.create_empty(OPERATIONAL | WAREHOUSE)
    rebuild(Feeds(spark, feed_dir), store)
    counts = store.counts([*OPERATIONAL, *WAREHOUSE])
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")
