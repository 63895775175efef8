"""Data-quality reports over the raw feeds, before any load.

Each report is one or two grouped aggregations per feed; counts are taken in a
single pass with conditional counts, so a feed is scanned once per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import is_missing, iso_date
from emporium.operators.ordering import first_per_key
from emporium.schemas import CUSTOMER_FEED, ORDER_FEED, PRODUCT_FEED
from emporium.sources.feeds import Feeds

ORDER = ["batch_no", "line_no"]
DATE_COLUMNS = {"customer_feed": ["birthdate", "createdate"], "order_feed": ["order_date"], "product_feed": []}


def _stack(counts: DataFrame, feed: str, names: list[str]) -> DataFrame:
    """Turn one row of named counts into ``(feed, rule, offending_rows)`` rows, dropping zeros."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    rows = counts.selectExpr(f"stack({len(names)}, {pairs}) as (rule, offending_rows)")
    return rows.where("offending_rows > 0").select(F.lit(feed).alias("feed"), "rule",
                                                   F.col("offending_rows").cast("bigint").alias("offending_rows"))


def _header_conflicts(lines: DataFrame) -> DataFrame:
    header = ["customer_id", "order_date", "total_amount"]
    firsts = first_per_key(lines, ["order_id"], ORDER, header).select(
        "order_id", F.struct(*header).alias("_first"))
    return (lines.join(firsts, "order_id")
            .where(~F.struct(*header).eqNullSafe(F.col("_first")))
            .agg(F.count(F.lit(1)).alias("header_conflict")))


def feed_quality(df: DataFrame, feed: str, schema) -> DataFrame:
    text = {f.name for f in schema.fields if f.dataType.typeName() == "string"}
    rules = {}
    for f in schema.fields:
        rules[f"null:{f.name}"] = F.count_if(is_missing(f.name, f.name in text))
    for c in DATE_COLUMNS[feed]:
        rules[f"bad_date:{c}"] = F.count_if(F.col(c).isNotNull() & iso_date(c).isNull())
    if feed == "order_feed":
        rules["nonpositive_quantity"] = F.count_if(F.col("quantity") <= 0)
    if feed == "product_feed":
        rules["negative_quantity"] = F.count_if(F.col("quantity") < 0)
    counts = df.agg(*[expr.alias(name) for name, expr in rules.items()])
    out = _stack(counts, feed, list(rules))
    repeated = df.groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("n")).agg(
        F.sum("n").alias("repeated_row"))
    out = out.unionByName(_stack(repeated, feed, ["repeated_row"]))
    if feed == "order_feed":
        out = out.unionByName(_stack(_header_conflicts(df), feed, ["header_conflict"]))
    return out


def feed_quality_report(feeds: Feeds) -> DataFrame:
    return (feed_quality(feeds.customers, "customer_feed", CUSTOMER_FEED)
            .unionByName(feed_quality(feeds.products, "product_feed", PRODUCT_FEED))
            .unionByName(feed_quality(feeds.orders, "order_feed", ORDER_FEED)))


def feed_quality_report_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return feed_quality_report(Feeds(spark, feed_dir))


# --- references that no parent feed carries ------------------------------------------------

REFERENCES = [
    ("order_feed", "customer_id", "customer_feed", "id"),
    ("order_feed", "product_id", "product_feed", "id"),
    ("review_feed", "customer_id", "customer_feed", "id"),
    ("review_feed", "product_id", "product_feed", "id"),
    ("cart_feed", "customer_id", "customer_feed", "id"),
    ("cart_line_feed", "cart_id", "cart_feed", "cart_id"),
    ("cart_line_feed", "product_id", "product_feed", "id"),
    ("inventory_feed", "product_id", "product_feed", "id"),
]


def orphan_references(feeds: Feeds) -> DataFrame:
    """Per reference column: rows and distinct values that no parent feed row carries.

    Orphan rows are counted per distinct value first (a partial aggregate on
    the child), so the anti-join sees one row per referenced value.
    """
    parts = []
    for child, column, parent, parent_column in REFERENCES:
        values = (feeds.table(child).where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_rows")))
        parents = feeds.table(parent).select(F.col(parent_column).alias("_value")).distinct()
        missing = values.join(parents, "_value", "left_anti")
        parts.append(missing.agg(F.sum("_rows").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_ids"))
                     .where("orphan_ids > 0")
                     .select(F.lit(child).alias("feed"), F.lit(column).alias("column"),
                             F.col("orphan_rows").cast("bigint").alias("orphan_rows"), "orphan_ids"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_references_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return orphan_references(Feeds(spark, feed_dir))


# --- values that first-wins loading keeps --------------------------------------------------

def first_wins_conflicts(feeds: Feeds) -> DataFrame:
    """Natural keys whose feed rows disagree on a value that first-wins loading keeps.

    Rows are first counted per (kind, key, value) with each value's first
    appearance, so the second aggregate works on distinct values only.
    """
    c, p = feeds.customers, feeds.products
    kinds = [
        c.select(F.lit("city_country").alias("kind"), F.col("city").alias("natural_key"),
                 F.col("country").alias("value"), *ORDER),
        c.select(F.lit("address_postal").alias("kind"),
                 F.concat(F.col("address"), F.lit(" | "), F.col("city")).alias("natural_key"),
                 F.col("postal").alias("value"), *ORDER),
        p.select(F.lit("category_name").alias("kind"), F.col("category").cast("string").alias("natural_key"),
                 F.col("category_name").alias("value"), *ORDER),
        p.select(F.lit("category_description").alias("kind"), F.col("category").cast("string").alias("natural_key"),
                 F.col("category_description").alias("value"), *ORDER),
    ]
    rows = kinds[0]
    for k in kinds[1:]:
        rows = rows.unionByName(k)
    per_value = (rows.where(F.col("natural_key").isNotNull())
                 .groupBy("kind", "natural_key", "value")
                 .agg(F.count(F.lit(1)).alias("_rows"), F.min(F.struct(*ORDER)).alias("_first")))
    per_key = per_value.groupBy("kind", "natural_key").agg(
        F.min(F.struct("_first", "value", "_rows")).alias("_kept"),
        F.count(F.lit(1)).alias("variants"), F.sum("_rows").alias("_total"))
    return per_key.where("variants > 1").select(
        "kind", "natural_key", F.col("_kept.value").alias("kept_value"), "variants",
        (F.col("_total") - F.col("_kept._rows")).cast("bigint").alias("rows_overridden"))


def first_wins_conflicts_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return first_wins_conflicts(Feeds(spark, feed_dir))


def order_header_conflicts(order_feed: DataFrame) -> DataFrame:
    """Orders whose lines disagree on customer, date or amount (compared unrounded)."""
    header = ["customer_id", "order_date", "total_amount"]
    per_tuple = order_feed.groupBy("order_id", *header).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(F.struct(*ORDER)).alias("_first"))
    per_order = per_tuple.groupBy("order_id").agg(
        F.sum("_rows").alias("lines"), F.count(F.lit(1)).alias("variants"),
        F.min(F.struct("_first", *header)).alias("_h"))
    return per_order.where("variants > 1").select(
        "order_id", F.col("lines").cast("bigint").alias("lines"), "variants",
        F.col("_h.customer_id").alias("first_customer_id"), F.col("_h.order_date").alias("first_order_date"),
        F.col("_h.total_amount").alias("first_total_amount"))


def order_header_conflicts_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return order_header_conflicts(Feeds(spark, feed_dir).orders)


def lateness_by_batch(order_feed: DataFrame) -> DataFrame:
    """Per delivery: lines, lines with a valid date, lines landing over seven days late."""
    lines = order_feed.select("line_no", "batch_no", "order_date", "received_at").distinct()
    day = iso_date("order_date")
    micros = F.expr("timestampdiff(MICROSECOND, CAST(iso_day AS TIMESTAMP_NTZ), received_at)")
    dated = lines.withColumn("iso_day", day).withColumn("_late_us", F.when(F.col("iso_day").isNotNull(), micros))
    day_us = 86_400_000_000
    return dated.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("iso_day").alias("dated_lines"),
        F.count_if(F.col("_late_us") > 7 * day_us).alias("late_lines"),
        F.floor(F.max("_late_us") / F.lit(day_us)).cast("bigint").alias("max_late_days"),
        F.min("iso_day").alias("oldest_order_date"))


def lateness_by_batch_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return lateness_by_batch(Feeds(spark, feed_dir).orders)


# --- what screening rejected ----------------------------------------------------------------

def quarantine_summary(quarantine: DataFrame, feeds: Feeds) -> DataFrame:
    """Rejected rows per feed and reason, with their share of the feed's rows."""
    sizes = (feeds.customers.select(F.lit("customer_feed").alias("feed"))
             .unionByName(feeds.products.select(F.lit("product_feed").alias("feed")))
             .unionByName(feeds.orders.select(F.lit("order_feed").alias("feed")))
             .groupBy("feed").agg(F.count(F.lit(1)).alias("_feed_rows")))
    counts = quarantine.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
    return counts.join(sizes, "feed").select(
        "feed", "reason", "rejected_rows", (F.col("rejected_rows") / F.col("_feed_rows")).alias("share_of_feed"))


def quarantine_summary_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    from emporium.plans.built import built_model
    return quarantine_summary(built_model(spark, feed_dir).quarantine, Feeds(spark, feed_dir))


# DuckDB reference SQL over the raw feeds.
VALID_DATE_SQL = "(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') " \
                 "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"


def _quality_sql(feed: str, schema) -> str:
    text = {f.name for f in schema.fields if f.dataType.typeName() == "string"}
    rules = []
    for f in schema.fields:
        cond = f"({f.name} IS NULL OR regexp_full_match({f.name}, '\\s*'))" if f.name in text else f"{f.name} IS NULL"
        rules.append((f"null:{f.name}", f"count(*) FILTER (WHERE {cond})"))
    for c in DATE_COLUMNS[feed]:
        rules.append((f"bad_date:{c}", f"count(*) FILTER (WHERE {c} IS NOT NULL AND {VALID_DATE_SQL.format(c=c)} IS NULL)"))
    if feed == "order_feed":
        rules.append(("nonpositive_quantity", "count(*) FILTER (WHERE quantity <= 0)"))
    if feed == "product_feed":
        rules.append(("negative_quantity", "count(*) FILTER (WHERE quantity < 0)"))
    selects = [f"SELECT '{feed}' AS feed, '{name}' AS rule, {expr} AS offending_rows FROM {feed}" for name, expr in rules]
    selects.append(f"SELECT '{feed}', 'repeated_row', (SELECT count(*) FROM {feed}) - "
                   f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {feed}))")
    if feed == "order_feed":
        selects.append("""SELECT 'order_feed', 'header_conflict', count(*) FROM order_feed o JOIN
            (SELECT order_id, arg_min({'v': (customer_id, order_date, total_amount)}, (batch_no, line_no)).v AS h
             FROM order_feed GROUP BY 1) f USING (order_id)
            WHERE (o.customer_id, o.order_date, o.total_amount) IS DISTINCT FROM f.h""")
    return "\nUNION ALL\n".join(selects)


FEED_QUALITY_REPORT_SQL = ("SELECT feed, rule, CAST(offending_rows AS BIGINT) AS offending_rows FROM (\n"
                           + _quality_sql("customer_feed", CUSTOMER_FEED) + "\nUNION ALL\n"
                           + _quality_sql("product_feed", PRODUCT_FEED) + "\nUNION ALL\n"
                           + _quality_sql("order_feed", ORDER_FEED) + "\n) WHERE offending_rows > 0")

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT '{child}' AS feed, '{col}' AS "column", CAST(count(*) AS BIGINT) AS orphan_rows,
        CAST(count(DISTINCT c.{col}) AS BIGINT) AS orphan_ids
        FROM {child} c WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL))
        WHERE orphan_rows > 0"""
    for child, col, parent, pcol in REFERENCES)

FIRST_WINS_CONFLICTS_SQL = """
WITH r AS (
  SELECT 'city_country' AS kind, city AS natural_key, country AS value, batch_no, line_no FROM customer_feed
  UNION ALL SELECT 'address_postal', address || ' | ' || city, postal, batch_no, line_no FROM customer_feed
  UNION ALL SELECT 'category_name', CAST(category AS VARCHAR), category_name, batch_no, line_no FROM product_feed
  UNION ALL SELECT 'category_description', CAST(category AS VARCHAR), category_description, batch_no, line_no
            FROM product_feed),
k AS (SELECT kind, natural_key, arg_min({'v': value}, (batch_no, line_no)).v AS kept_value,
             count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS variants
      FROM r WHERE natural_key IS NOT NULL GROUP BY 1, 2)
SELECT k.kind, k.natural_key, k.kept_value, CAST(k.variants AS BIGINT) AS variants,
       CAST(count(*) FILTER (WHERE r.value IS DISTINCT FROM k.kept_value) AS BIGINT) AS rows_overridden
FROM k JOIN r USING (kind, natural_key) WHERE k.variants > 1 GROUP BY 1, 2, 3, 4
"""

ORDER_HEADER_CONFLICTS_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT (customer_id, order_date, total_amount)) AS BIGINT) AS variants,
       arg_min({'v': customer_id}, (batch_no, line_no)).v AS first_customer_id,
       arg_min({'v': order_date}, (batch_no, line_no)).v AS first_order_date,
       arg_min({'v': total_amount}, (batch_no, line_no)).v AS first_total_amount
FROM order_feed GROUP BY order_id HAVING count(DISTINCT (customer_id, order_date, total_amount)) > 1
"""

LATENESS_BY_BATCH_SQL = f"""
WITH l AS (SELECT DISTINCT line_no, batch_no, order_date, received_at FROM order_feed),
d AS (SELECT *, {VALID_DATE_SQL.format(c='order_date')} AS day FROM l),
e AS (SELECT *, CASE WHEN day IS NOT NULL THEN epoch_us(received_at) - epoch_us(CAST(day AS TIMESTAMP)) END AS late_us
      FROM d)
SELECT batch_no, CAST(count(*) AS BIGINT) AS lines, CAST(count(day) AS BIGINT) AS dated_lines,
       CAST(count(*) FILTER (WHERE late_us > 7 * 86400000000) AS BIGINT) AS late_lines,
       CAST(floor(max(late_us) / 86400000000) AS BIGINT) AS max_late_days, min(day) AS oldest_order_date
FROM e GROUP BY batch_no
"""
