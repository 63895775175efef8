"""Large tables are dealt out and stored no more often than the job needs."""

from emporium.plans import ingest, normalize, warehouse
from emporium.plans.erasure import erase_inactive_customers_job
from tests import feeds


def plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_judged_lines_are_not_stored_again(spark, monkeypatch):
    stored, real = [], ingest.materialize
    monkeypatch.setattr(ingest, "materialize", lambda df, name, *folder: stored.append(name) or real(df, name, *folder))
    customers, products, lines = feeds.frames(  # Made-up orders: a known and an unknown second customer.
        spark, [feeds.customer(1, 1), feeds.customer(2, 2)], [feeds.product(5, 1)],
        [feeds.line(10, 9, 5, 1), feeds.line(10, 1, 5, 2), feeds.line(10, 2, 5, 3), feeds.line(10, 1, 5, 4, total_amount="11.00"),
         feeds.line(11, 9, 5, 5), feeds.line(12, 1, 6, 6), feeds.line(12, 2, 5, 7), feeds.line(12, None, 5, 8)])
    model = ingest.loaded_model(customers, products, lines)
    assert sorted(r.line_no for r in model.screened.lines.collect()) == [2, 7]
    assert {r.line_no: r.reason for r in model.quarantine.collect()} == {
        1: "unknown_ref", 3: "conflict", 4: "conflict", 5: "unknown_ref", 6: "unknown_ref", 8: "missing"}
    assert "judged" in stored and "screened_lines" not in stored


def test_numbering_gathers_the_copies_of_lines_once(spark):
    lines = feeds.frames(spark, [feeds.customer(1, 1)], [feeds.product(5, 1)], [feeds.line(10, 1, 5, 1)] * 3)[2]
    table = normalize.orderdetail_table(lines)
    assert sorted(r.id for r in table.collect()) == [1, 2, 3]
    numbered = normalize.number_rows(normalize.collapse_copies(lines, "_copies"), normalize.ORDER, copies_col="_copies",
                                     counted=lines)
    assert sum("Exchange hashpartitioning(" in line and "total_amount" in line for line in plan(numbered)) == 1


def test_sales_lines_are_not_dealt_out_by_customer(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = normalize.normalize(*feeds.frames(spark, [feeds.customer(1, 1)], [feeds.product(5, 1)], [feeds.line(10, 1, 5, 1)]))
    joins = [line for line in plan(warehouse.sales_extract(tables)) if "SortMergeJoin" in line]
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "order_id" in joins[0]
