"""Merging order batches into the fact equals rebuilding it from all data."""

from __future__ import annotations

import pytest

from compare import assert_same_bag, rows_of_spark
from starmart.plans.context import Mart
from starmart.plans.mart import build_fact_orders
from starmart.plans.upsert import FactMerger
from starmart.sources.raw import RawExports

ORDER_COLS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
ITEM_COLS = ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]


def _orders(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ORDER_COLS))


def _items(spark, rows):
    schema = (
        "order_id string, order_item_id bigint, product_id string, seller_id string, "
        "shipping_limit_date string, price double, freight_value double"
    )
    return spark.createDataFrame(rows, schema)


def _statics(spark):
    products = spark.createDataFrame(
        [("p1", "cat_a", 1, 1, 1, 1.0, 1.0, 1.0, 1.0), ("p2", "cat_b", 1, 1, 1, 1.0, 1.0, 1.0, 1.0)],
        "product_id string, product_category_name string, product_name_length bigint, "
        "product_description_length bigint, product_photos_qty bigint, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double",
    )
    names = spark.createDataFrame(
        [("cat_a", "alpha_things"), ("cat_b", "beta_things")],
        "product_category_name string, product_category_name_english string",
    )
    customers = spark.createDataFrame(
        [("c1", "u1", "01037", "town", "SP"), ("c2", "u2", "22041", "city", "RJ")],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string",
    )
    return products, names, customers


def _order(oid, cust, status, ts):
    return (oid, cust, status, ts, None, None, None, "2018-02-01 00:00:00")


def _item(oid, n, pid, price):
    return (oid, n, pid, "s1", "2018-01-20 00:00:00", price, 1.0)


def test_merges_equal_rebuild_with_reload_and_renumbering(spark, tmp_path):
    products, names, customers = _statics(spark)
    batches = [
        ([_order("o1", "c1", "shipped", "2018-01-05 10:00:00")], [_item("o1", 1, "p1", 0.7), _item("o1", 2, "p1", 0.1)]),
        # A new status that sorts first renumbers the keys of earlier rows.
        ([_order("o2", "c2", "approved", "2018-02-07 11:00:00")], [_item("o2", 1, "p2", 1.005)]),
        # o1 re-exported with a changed status and one more line.
        (
            [_order("o1", "c1", "delivered", "2018-01-05 10:00:00")],
            [_item("o1", 1, "p1", 0.7), _item("o1", 2, "p1", 0.1), _item("o1", 3, "p2", 0.005)],
        ),
        ([], [_item("o9", 1, "p1", 5.0)]),
    ]
    raw = RawExports(
        {
            "raw_products": products,
            "raw_category_translation": names,
            "raw_customers": customers,
        }
    )
    m = Mart(raw)
    merger = FactMerger(spark, str(tmp_path / "mart"), m.dim_product_cat, m.customers)
    for orders, items in batches:
        merger.merge(_orders(spark, orders), _items(spark, items))
        merger.merge(_orders(spark, orders), _items(spark, items))

    final_orders = _orders(spark, [batches[1][0][0], batches[2][0][0]])
    final_items = _items(spark, batches[1][1] + batches[2][1] + batches[3][1])
    full = Mart(RawExports({**raw, "raw_orders": final_orders, "raw_order_items": final_items}))
    expected = build_fact_orders(full.orders, full.order_items, full.dim_status_order, full.dim_product_cat, full.customers)
    assert_same_bag(rows_of_spark(merger.fact()), rows_of_spark(expected))
    statuses = {r.order_status: r.order_status_id for r in merger.dim_status_order().collect()}
    assert statuses == {"approved": 1, "delivered": 2}


def test_same_order_id_in_two_months_keeps_both_rows(spark, tmp_path):
    products, names, customers = _statics(spark)
    raw = RawExports({"raw_products": products, "raw_category_translation": names, "raw_customers": customers})
    m = Mart(raw)
    merger = FactMerger(spark, str(tmp_path / "mart"), m.dim_product_cat, m.customers)
    january = _order("o1", "c1", "delivered", "2018-01-05 10:00:00")
    march = _order("o1", "c2", "delivered", "2018-03-02 09:00:00")
    lines = [_item("o1", 1, "p1", 2.5), _item("o1", 2, "p2", 1.25)]
    merger.merge(_orders(spark, [january]), _items(spark, lines))
    merger.merge(_orders(spark, [march]), _items(spark, lines))

    full = Mart(
        RawExports({**raw, "raw_orders": _orders(spark, [january, march]), "raw_order_items": _items(spark, lines)})
    )
    expected = build_fact_orders(full.orders, full.order_items, full.dim_status_order, full.dim_product_cat, full.customers)
    assert_same_bag(rows_of_spark(merger.fact()), rows_of_spark(expected))
    assert merger.fact().count() == 4


@pytest.mark.parametrize("table", ["orders", "order_items", "statuses", "fact_orders"])
def test_a_merge_stopped_before_any_write_is_repaired_by_loading_it_again(spark, tmp_path, monkeypatch, table):
    products, names, customers = _statics(spark)
    raw = RawExports({"raw_products": products, "raw_category_translation": names, "raw_customers": customers})
    m = Mart(raw)
    merger = FactMerger(spark, str(tmp_path / "mart"), m.dim_product_cat, m.customers)
    shipped, undated = _order("o1", "c1", "shipped", "2018-01-05 10:00:00"), _order("o3", "c1", "created", None)
    approved = _order("o2", "c2", "approved", "2018-02-07 11:00:00")
    merger.merge(_orders(spark, [shipped, undated]), _items(spark, [_item("o1", 1, "p1", 0.7), _item("o3", 1, "p1", 9.0)]))

    swap_in = merger._swap_in

    def stop(aside, name):
        if name == table:
            raise RuntimeError("stopped")
        swap_in(aside, name)

    # The new status comes first in order, so the key of the untouched month changes.
    batch = _orders(spark, [approved]), _items(spark, [_item("o2", 1, "p2", 1.5)])
    monkeypatch.setattr(merger, "_swap_in", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        merger.merge(*batch)
    monkeypatch.setattr(merger, "_swap_in", swap_in)
    merger.merge(*batch)

    rows = {(r.order_id, r.order_status_id, r.price) for r in merger.fact().collect()}
    assert rows == {("o1", 3, 0.7), ("o2", 1, 1.5)}


def test_a_merge_builds_the_fact_from_what_it_has_written(spark, tmp_path, monkeypatch):
    """A loaded batch is matched with the stored rows once, not again for every table."""
    products, names, customers = _statics(spark)
    m = Mart(RawExports({"raw_products": products, "raw_category_translation": names, "raw_customers": customers}))
    merger, plans = FactMerger(spark, str(tmp_path / "mart"), m.dim_product_cat, m.customers), []

    def watched(orders, items, *args, **kwargs):
        plans.extend(rows._jdf.queryExecution().optimizedPlan().toString() for rows in (orders, items))
        return build_fact_orders(orders, items, *args, **kwargs)

    monkeypatch.setattr("starmart.plans.mart.build_fact_orders", watched)
    january = _orders(spark, [_order("o1", "c1", "shipped", "2018-01-05 10:00:00")]), _items(spark, [_item("o1", 1, "p1", 2.5)])
    february = _orders(spark, [_order("o2", "c2", "shipped", "2018-02-05 10:00:00")]), _items(spark, [_item("o2", 1, "p1", 1.5)])
    for batch in (january, february, january):
        merger.merge(*batch)
    assert len(plans) == 6 and not any("Join" in plan for plan in plans)
    assert {(r.order_id, r.order_quantity, r.price) for r in merger.fact().collect()} == {("o1", 1, 2.5), ("o2", 1, 1.5)}


def test_lines_that_come_without_their_order(spark, tmp_path):
    """They replace the lines of a stored order in each of its months; lines of no order or an unknown one are kept out of the fact."""
    products, names, customers = _statics(spark)
    m = Mart(RawExports({"raw_products": products, "raw_category_translation": names, "raw_customers": customers}))
    merger = FactMerger(spark, str(tmp_path / "mart"), m.dim_product_cat, m.customers)
    twice = [_order("o1", "c1", "shipped", "2018-01-05 10:00:00")] * 2
    orders = [*twice, _order("o1", "c1", None, "2018-03-05 10:00:00"), _order("o1", "c2", "shipped", "2018-04-05 10:00:00"), _order("o2", "c2", "shipped", "2018-01-06 10:00:00")]
    merger.merge(_orders(spark, orders), _items(spark, [_item("o1", 1, "p1", 2.5), _item("o2", 1, "p2", 1.25), _item(None, 1, "p1", 9.0)]))
    merger.merge(_orders(spark, []), _items(spark, [_item("o1", 1, "p2", 4.0), _item(None, 1, "p1", 9.0), _item("o9", 1, "p1", 9.0)]))
    rows = [("o1", 2, 8.0, 20180105, "p2"), ("o1", 1, 4.0, 20180405, "p2"), ("o2", 1, 1.25, 20180106, "p2")]
    assert sorted((r.order_id, r.order_quantity, r.price, r.purchase_date_id, r.product_id) for r in merger.fact().collect()) == sorted(rows)
    kept = merger.read("order_items").where("order_id is null or order_id = 'o9'")
    assert sorted((r.order_id or "", r.month) for r in kept.collect()) == [("", 0), ("", 0), ("o9", 0)]
