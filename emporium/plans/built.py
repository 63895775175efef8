"""Stored builds of the loaded model and the star schema, shared by the reports.

Reports read the operational model and the warehouse as stored tables, the way
a data team runs them after the nightly load.  Within one session a build is
reused while the feed files it was made from are unchanged: the key is the
feed folder plus each feed file's size and modification time, read from the
file system.  Any change to a feed file triggers a fresh build.
"""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession

from emporium.plans.ingest import LoadedModel, loaded_model_from_feeds
from emporium.plans.warehouse import Warehouse, build_warehouse
from emporium.session import work_dir
from emporium.sources.feeds import Feeds
from emporium.sources.tables import materialize_many

MODEL_FEEDS = ("customer_feed", "product_feed", "order_feed")

_lock = threading.Lock()
_models: dict[tuple, LoadedModel] = {}
_warehouses: dict[tuple, Warehouse] = {}


def _fingerprint(spark: SparkSession, feed_dir: str, names=MODEL_FEEDS) -> tuple:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{feed_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        summary = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        parts.append((name, summary.getLength(), summary.getFileCount(), status.getModificationTime()))
    return (spark.sparkContext.applicationId, feed_dir.rstrip("/"), tuple(parts))


def built_model(spark: SparkSession, feed_dir: str) -> LoadedModel:
    """The loaded model of the feeds in ``feed_dir``, built once and stored."""
    key = _fingerprint(spark, feed_dir)
    with _lock:
        model = _models.get(key)
        if model is None:
            model = loaded_model_from_feeds(Feeds(spark, feed_dir), work_dir(spark, "model"))
            _models[key] = model
        return model


def built_warehouse(spark: SparkSession, feed_dir: str) -> tuple[LoadedModel, Warehouse]:
    """The loaded model and the star schema loaded from it, both stored."""
    model = built_model(spark, feed_dir)
    key = _fingerprint(spark, feed_dir)
    with _lock:
        wh = _warehouses.get(key)
        if wh is None:
            folder = work_dir(spark, "warehouse")
            fresh = build_warehouse(model.tables)
            wh = Warehouse(**materialize_many(fresh.tables(), folder))
            _warehouses[key] = wh
        return model, wh
