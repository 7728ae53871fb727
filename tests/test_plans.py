"""Plan shape and key integrity of the star schema on the sf0.01 tables."""

from __future__ import annotations

import contextlib
import io

from starmart.plans import jobs
from starmart.plans.context import Mart


def _tree(df) -> list[str]:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue().split("\n\n")[0].splitlines()


def test_fact_aggregate_reuses_the_order_join_partitioning(spark, sf01):
    lines = _tree(Mart.from_folder(spark, sf01).fact_orders)
    first_agg = next(i for i, line in enumerate(lines) if "HashAggregate" in line)
    first_join = next(i for i, line in enumerate(lines) if "Join" in line)
    assert first_agg < first_join
    assert not any("Exchange" in line for line in lines[first_agg:first_join])


def test_orders_are_not_shuffled_on_their_few_statuses(spark, sf01):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = Mart.from_folder(spark, sf01).fact_orders._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin [order_status" in plan and "SortMergeJoin [order_status" not in plan


def test_no_python_or_cartesian_products_in_any_report(spark, sf01):
    for name in ("daily_order_summary", "top_products_by_day", "customer_cohorts", "fact_item_loss"):
        text = "\n".join(_tree(getattr(jobs, name)(spark, sf01)))
        assert "Python" not in text and "Cartesian" not in text, name


def test_every_fact_key_is_in_its_dimension(spark, sf01):
    m = Mart.from_folder(spark, sf01)
    fact = m.fact_orders
    assert fact.join(m.dim_status_order, "order_status_id", "left_anti").count() == 0
    assert fact.join(m.dim_date.withColumnRenamed("date_id", "purchase_date_id"), "purchase_date_id", "left_anti").count() == 0
    assert fact.join(m.dim_product_cat, "product_id", "left_anti").count() == 0
    assert fact.join(m.dim_customers, "customer_id", "left_anti").count() == 0


def test_kept_items_equal_fact_quantity_with_unique_keys(spark, sf01):
    """With one row per order, product and customer, each kept item line is one unit of quantity."""
    from starmart.plans.mart import build_fact_orders
    from starmart.plans.quality import fact_item_loss

    m = Mart.from_folder(spark, sf01)
    orders = m.orders.dropDuplicates(["order_id"])
    products = m.dim_product_cat.select("product_id").distinct()
    customers = m.customers.select("customer_id").distinct()
    fact = build_fact_orders(orders, m.order_items, m.dim_status_order, products, customers)
    total = fact.agg({"order_quantity": "sum"}).first()[0]
    loss = {r.reason: r.item_rows for r in fact_item_loss(m.order_items, orders, products, customers).collect()}
    assert total == loss["kept"]
    assert sum(loss.values()) == m.order_items.count()


def test_order_cube_shuffles_orders_before_spreading_them(spark, sf001):
    """Rows are not shuffled once per order and subtotal: that would grow with the number of subtotals."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        jobs.order_cube(spark, sf001).explain()
    spread = [line for line in out.getvalue().splitlines() if "hashpartitioning(" in line and "purchase_month" in line]
    assert spread and not any("order_id" in line for line in spread)
