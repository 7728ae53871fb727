"""Reports stay whole when one product, seller and day carry a third of the lines.

All rows are made up for the test: 600 orders and 1,800 item lines, about a
third of the lines for one hot product sold by one hot seller, and a third
of the orders on one busy day.
"""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from starmart.plans import sales, summaries
from starmart.plans.context import Mart
from starmart.sources.raw import RawExports

ORDER_SCHEMA = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
    "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
    "order_estimated_delivery_date string"
)
ITEM_SCHEMA = (
    "order_id string, order_item_id bigint, product_id string, seller_id string, shipping_limit_date string, "
    "price double, freight_value double"
)


def _money(values) -> float | None:
    present = [Decimal(repr(v)) for v in values if v is not None]
    if not present:
        return None
    return float(sum(present).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    orders, items = [], []
    for o in range(600):
        busy = o < 200
        day = "2018-06-01" if busy else f"2018-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}"
        orders.append((f"o{o}", f"c{o % 150}", "delivered", f"{day} 10:00:00", None, None, None, f"{day} 00:00:00"))
        for line in range(1, 4):
            hot = busy and line == 1 or (not busy and rng.random() < 1 / 3)
            product = "hot" if hot else f"p{rng.randint(0, 80)}"
            seller = "big" if hot else f"s{rng.randint(0, 20)}"
            price = round(rng.uniform(1, 100), 3) if rng.random() > 0.05 else None
            items.append((f"o{o}", line, product, seller, f"{day} 12:00:00", price, 5.0))
    products = [(f"p{i}", "cat_a", 1, 1, 1, 1.0, 1.0, 1.0, 1.0) for i in range(81)] + [
        ("hot", "cat_b", 1, 1, 1, 1.0, 1.0, 1.0, 1.0)
    ]
    raw = RawExports(
        {
            "raw_orders": spark.createDataFrame(orders, ORDER_SCHEMA),
            "raw_order_items": spark.createDataFrame(items, ITEM_SCHEMA).repartition(8),
            "raw_customers": spark.createDataFrame(
                [(f"c{i}", f"u{i}", "01037", "town", "SP") for i in range(150)],
                "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
                "customer_city string, customer_state string",
            ),
            "raw_products": spark.createDataFrame(
                products,
                "product_id string, product_category_name string, product_name_length bigint, "
                "product_description_length bigint, product_photos_qty bigint, product_weight_g double, "
                "product_length_cm double, product_height_cm double, product_width_cm double",
            ),
            "raw_category_translation": spark.createDataFrame(
                [("cat_a", "alpha"), ("cat_b", "beta")],
                "product_category_name string, product_category_name_english string",
            ),
        }
    )
    return Mart(raw), orders, items


def test_hot_product_totals_are_exact(skewed):
    mart, orders, items = skewed
    got = {r.product_id: r for r in summaries.product_sales_totals(mart.fact_orders).collect()}
    lines = defaultdict(list)
    for it in items:
        lines[it[2]].append(it)
    assert got["hot"].order_quantity == len(lines["hot"])
    assert len(lines["hot"]) >= 0.3 * len(items)
    # Each fact row is rounded first, then the product total is summed.
    per_order = defaultdict(list)
    for it in lines["hot"]:
        per_order[it[0]].append(it[5])
    expected = _money([_money(v) for v in per_order.values()])
    assert got["hot"].price == pytest.approx(expected)
    assert sum(r.order_quantity for r in got.values()) == len(items)


def test_busy_day_is_complete_in_daily_and_top_products(skewed):
    mart, orders, items = skewed
    daily = {r.date_id: r for r in summaries.daily_order_summary(mart.fact_orders).collect()}
    busy_lines = [it for it in items if it[4].startswith("2018-06-01")]
    assert daily[20180601].order_quantity == len(busy_lines)
    top = [r for r in summaries.top_products_by_day(mart.fact_orders).collect() if r.date_id == 20180601]
    assert len(top) == min(10, len({it[2] for it in busy_lines}))
    assert top[0].product_id == "hot" and [r.rank_in_day for r in top] == list(range(1, len(top) + 1))


def test_hot_seller_totals_are_exact(skewed):
    mart, orders, items = skewed
    got = {r.seller_id: r for r in sales.seller_totals(mart.order_items).collect()}
    big = [it for it in items if it[3] == "big"]
    assert got["big"].item_rows == len(big)
    assert got["big"].n_orders == len({it[0] for it in big})
    assert got["big"].price_total == pytest.approx(_money([it[5] for it in big]))
