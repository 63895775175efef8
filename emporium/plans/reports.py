"""Reports over the star schema.

The four classic reports (sales by product, by month, by category and the ten
best-selling products) use inner joins, so unsold products and empty months do
not appear.  Totals sort descending with a null total first; ties break on the
group key so the order is stable.  The other reports read the payment fact,
the operational model or the date dimension's quarter, which the classic four
leave unused.

Each report is a partial aggregate before the shuffle, a final aggregate after
it, and (where the order matters) a range-partitioned sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.plans.built import built_warehouse
from emporium.plans.normalize import Operational
from emporium.plans.warehouse import Warehouse


def _warehouse(spark: SparkSession, feed_dir: str) -> tuple[Operational, Warehouse]:
    model, wh = built_warehouse(spark, feed_dir)
    return model.tables, wh


# --- the classic four ----------------------------------------------------------------------

def sales_by_product(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue per product name (names, not ids, are the group)."""
    joined = fact_sales.select("productid", "total_sales").join(dim_product.select("productid", "name"), "productid")
    return (joined.groupBy(F.col("name").alias("product_name"))
            .agg(F.sum("total_sales").alias("total_sales"))
            .orderBy(F.desc_nulls_first("total_sales"), F.asc("product_name")))


def sales_by_month(fact_sales: DataFrame, dim_time: DataFrame) -> DataFrame:
    joined = fact_sales.select("date", "total_sales").join(dim_time.select("date", "month", "year"), "date")
    return (joined.groupBy("month", "year").agg(F.sum("total_sales").alias("total_sales"))
            .orderBy("year", "month"))


def top_products(fact_sales: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names with most units sold (a top-k report, so the limit is the feature)."""
    joined = fact_sales.select("productid", "quantity_sold").join(dim_product.select("productid", "name"),
                                                                  "productid")
    return (joined.groupBy(F.col("name").alias("product_name"))
            .agg(F.sum("quantity_sold").alias("total_quantity_sold"))
            .orderBy(F.desc_nulls_first("total_quantity_sold"), F.asc("product_name"))
            .limit(k))


def sales_by_category(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue per category label; labels are category ids written as text."""
    joined = fact_sales.select("productid", "total_sales").join(dim_product.select("productid", "category"),
                                                                "productid")
    return (joined.groupBy("category").agg(F.sum("total_sales").alias("total_sales"))
            .orderBy(F.desc_nulls_first("total_sales"), F.asc("category")))


# --- further reports -----------------------------------------------------------------------

def sales_by_quarter(fact_sales: DataFrame, dim_time: DataFrame) -> DataFrame:
    joined = fact_sales.select("date", "total_sales", "quantity_sold", "orderid").join(
        dim_time.select("date", "quarter", "year"), "date")
    return (joined.groupBy("year", "quarter")
            .agg(F.sum("total_sales").alias("total_sales"),
                 F.sum("quantity_sold").cast("bigint").alias("units"),
                 F.countDistinct("orderid").alias("orders"))
            .orderBy("year", "quarter"))


def payments_by_month(fact_payment: DataFrame, dim_time: DataFrame) -> DataFrame:
    joined = fact_payment.select("date", "amount", "customerid").join(dim_time.select("date", "month", "year"),
                                                                       "date")
    return (joined.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"),
                 F.countDistinct("customerid").alias("customers"))
            .orderBy("year", "month"))


def sales_payment_gap(fact_sales: DataFrame, fact_payment: DataFrame) -> DataFrame:
    """Per paid order: recorded sales against the payment, and the gap between them."""
    sales = fact_sales.groupBy("orderid").agg(F.sum("total_sales").alias("sales"))
    joined = fact_payment.select("orderid", F.col("amount").alias("payment")).join(sales, "orderid", "left")
    sales_col = F.coalesce(F.col("sales"), F.lit(0).cast("decimal(20,2)"))
    return joined.select("orderid", sales_col.alias("sales"), "payment",
                         (sales_col - F.col("payment")).cast("decimal(21,2)").alias("gap"))


def sales_by_country(fact_sales: DataFrame, model: Operational) -> DataFrame:
    """Sales and customers per country and city, through each customer's stored address."""
    place = (model.customer.select(F.col("id").alias("customerid"), "address_id")
             .join(model.address.select(F.col("id").alias("address_id"), "city_id"), "address_id")
             .join(model.city.select(F.col("id").alias("city_id"), "city", "country_id"), "city_id")
             .join(model.country.select(F.col("id").alias("country_id"), "country"), "country_id")
             .select("customerid", "country", "city"))
    joined = fact_sales.select("customerid", "total_sales").join(place, "customerid")
    return (joined.groupBy("country", "city")
            .agg(F.sum("total_sales").alias("total_sales"), F.countDistinct("customerid").alias("customers")))


def sales_by_supplier(fact_sales: DataFrame, model: Operational) -> DataFrame:
    supplier_of = (model.product.select(F.col("id").alias("productid"), "supplier_id")
                   .join(model.supplier.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier")),
                         "supplier_id").select("productid", "supplier"))
    joined = fact_sales.select("productid", "total_sales", "quantity_sold").join(supplier_of, "productid")
    return (joined.groupBy("supplier")
            .agg(F.sum("total_sales").alias("total_sales"), F.sum("quantity_sold").cast("bigint").alias("units"),
                 F.countDistinct("productid").alias("products"))
            .orderBy(F.desc_nulls_first("total_sales"), F.asc("supplier")))


def running_monthly_sales(monthly: DataFrame) -> DataFrame:
    """Year-to-date and all-time running totals and the previous month's sales.

    The input has one row per month, so the ordered windows run over a table
    whose size is the number of months, not the number of sales.
    """
    ordered = Window.orderBy("year", "month")
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "year", "month", "total_sales",
        F.sum("total_sales").over(ytd).cast("decimal(30,2)").alias("ytd_sales"),
        F.sum("total_sales").over(running).cast("decimal(30,2)").alias("cumulative_sales"),
        F.lag("total_sales").over(ordered).alias("prev_month_sales"))


def basket_size_by_month(fact_sales: DataFrame) -> DataFrame:
    per_order = fact_sales.groupBy("orderid").agg(
        F.count(F.lit(1)).alias("products"), F.sum("quantity_sold").alias("units"),
        F.sum("total_sales").alias("sales"), F.min("date").alias("date"))
    return (per_order.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.avg("products").cast("double").alias("avg_products"),
                 F.avg("units").cast("double").alias("avg_units"),
                 F.avg("sales").cast("double").alias("avg_sales"),
                 F.max("products").alias("max_products")))


# --- jobs over the shop's feeds ------------------------------------------------------------

def sales_by_product_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, wh = _warehouse(spark, feed_dir)
    return sales_by_product(wh.fact_sales, wh.dim_product)


def sales_by_month_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, wh = _warehouse(spark, feed_dir)
    return sales_by_month(wh.fact_sales, wh.dim_time)


def top_products_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, wh = _warehouse(spark, feed_dir)
    return top_products(wh.fact_sales, wh.dim_product)


def sales_by_category_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, wh = _warehouse(spark, feed_dir)
    return sales_by_category(wh.fact_sales, wh.dim_product)


def sales_by_quarter_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, wh = _warehouse(spark, feed_dir)
    return sales_by_quarter(wh.fact_sales, wh.dim_time)


def payments_by_month_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, wh = _warehouse(spark, feed_dir)
    return payments_by_month(wh.fact_payment, wh.dim_time)


def sales_payment_gap_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, wh = _warehouse(spark, feed_dir)
    return sales_payment_gap(wh.fact_sales, wh.fact_payment)


def sales_by_country_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    model, wh = _warehouse(spark, feed_dir)
    return sales_by_country(wh.fact_sales, model)


def sales_by_supplier_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    model, wh = _warehouse(spark, feed_dir)
    return sales_by_supplier(wh.fact_sales, model)


def running_monthly_sales_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, wh = _warehouse(spark, feed_dir)
    return running_monthly_sales(sales_by_month(wh.fact_sales, wh.dim_time))


def basket_size_by_month_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, wh = _warehouse(spark, feed_dir)
    return basket_size_by_month(wh.fact_sales)
