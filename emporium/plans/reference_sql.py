"""DuckDB reference SQL for the queries whose result SQL can state exactly.

Each statement runs over the feed tables registered as views under their own
names (``customer_feed``, ``product_feed``, ...).  The statements live beside
the code of their queries; this module only gathers them by query name.
"""

from __future__ import annotations

from emporium.plans import normalize_jobs as nj
from emporium.plans import as_of_reports as ar
from emporium.plans import customers as c
from emporium.plans import merged_customers as mc
from emporium.plans.loaded_model_sql import loaded_model_sql
from emporium.plans import order_value as ov
from emporium.plans import products as p
from emporium.plans import quality as q
from emporium.plans import stock as st


def reference_sql() -> dict[str, str]:
    return {**loaded_model_sql(),
        "norm_country": nj.NORM_COUNTRY_SQL,
        "norm_city": nj.NORM_CITY_SQL,
        "norm_address": nj.NORM_ADDRESS_SQL,
        "norm_supplier": nj.NORM_SUPPLIER_SQL,
        "norm_category": nj.NORM_CATEGORY_SQL,
        "norm_orders": nj.NORM_ORDERS_SQL,
        "norm_orderdetail": nj.NORM_ORDERDETAIL_SQL,
        "feed_quality_report": q.FEED_QUALITY_REPORT_SQL,
        "orphan_references": q.ORPHAN_REFERENCES_SQL,
        "first_wins_conflicts": q.FIRST_WINS_CONFLICTS_SQL,
        "order_header_conflicts": q.ORDER_HEADER_CONFLICTS_SQL,
        "lateness_by_batch": q.LATENESS_BY_BATCH_SQL,
        "customer_latest_upsert": c.CUSTOMER_LATEST_UPSERT_SQL,
        "customer_history_scd2": c.CUSTOMER_HISTORY_SCD2_SQL,
        "product_latest_upsert": p.PRODUCT_LATEST_UPSERT_SQL,
        "product_rating_summary": p.PRODUCT_RATING_SUMMARY_SQL,
        "supplier_price_drift": p.SUPPLIER_PRICE_DRIFT_SQL,
        "review_response_time": p.REVIEW_RESPONSE_TIME_SQL,
        "sales_as_of_order_day": ar.SALES_AS_OF_ORDER_DAY_SQL,
        "month_end_stock_value": ar.MONTH_END_STOCK_VALUE_SQL,
        "merge_duplicate_customers": mc.MERGE_DUPLICATE_CUSTOMERS_SQL,
        "allocate_order_revenue": ov.ALLOCATE_ORDER_REVENUE_SQL,
        "price_change_effect": ov.PRICE_CHANGE_EFFECT_SQL,
        "order_backlog": ov.ORDER_BACKLOG_SQL,
        "abandoned_carts": st.ABANDONED_CARTS_SQL,
        "cart_conversion_by_month": st.CART_CONVERSION_BY_MONTH_SQL,
    }
