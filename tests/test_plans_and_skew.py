"""Plan shape of the main jobs, and exact results when one key holds a large share of the rows."""

from collections import Counter

from emporium.operators.upsert import merge_history
from emporium.plans import quality, reports, warehouse
from emporium.plans.ingest import loaded_model
from emporium.sources.feeds import Feeds
from tests.feeds import customer, frames, line, product

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_cartesian_products_or_python_in_main_plans(spark, sf0001):
    feeds = Feeds(spark, sf0001)
    model = loaded_model(feeds.customers, feeds.products, feeds.orders)
    wh = warehouse.build_warehouse(model.tables)
    frames_to_check = [
        model.quarantine, wh.fact_sales, wh.dim_customer,
        reports.sales_by_product(wh.fact_sales, wh.dim_product),
        reports.sales_by_country(wh.fact_sales, model.tables),
        quality.feed_quality_report(feeds), quality.first_wins_conflicts(feeds),
        quality.orphan_references(feeds),
        merge_history(None, feeds.products, "id", ["batch_no", "line_no"], ["price"], "received_at"),
    ]
    for df in frames_to_check:
        text = plan_text(df)
        for word in FORBIDDEN:
            assert word not in text


def test_hot_keys_keep_results_exact(spark):
    # Made-up feeds: a third of customer rows repeat one id, a third of customers share one
    # e-mail, and one order holds a third of all lines.
    customers = [customer(1, i, batch_no=i // 50) for i in range(1, 61)]
    customers += [customer(100 + i, 100 + i, email="same@example.test") for i in range(30)]
    customers += [customer(200 + i, 200 + i) for i in range(30)]
    products = [product(10 + i, i + 1) for i in range(5)]
    lines = [line(500, 1, 10 + (i % 5), 1000 + i, quantity=1 + i % 3) for i in range(60)]
    lines += [line(600 + i, 200 + i, 10, 2000 + i) for i in range(30)]
    lines += [line(700 + i, 100 + i, 11, 3000 + i) for i in range(30)]
    model = loaded_model(*frames(spark, customers, products, lines))
    reasons = Counter((r.feed, r.reason) for r in model.quarantine.collect())
    assert reasons[("customer_feed", "repeat")] == 59
    assert reasons[("customer_feed", "duplicate")] == 29                 # all but the first holder
    assert reasons[("order_feed", "unknown_ref")] == 29
    details = model.tables.orderdetail
    assert sorted(r.id for r in details.collect()) == list(range(1, 92))
    wh = warehouse.build_warehouse(model.tables)
    hot = [r for r in wh.fact_sales.collect() if r.orderid == 500]
    assert sorted((r.productid, r.quantity_sold) for r in hot) == [(10 + k, 1 + k % 3) for k in range(5)]
