"""Reports on past moments against plain loops. All rows but the exports' are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from starmart.functions.missing import MISSING_TOKENS
from starmart.plans import history, jobs


def known(value: str | None) -> datetime | None:
    return None if value is None or value in MISSING_TOKENS else datetime.fromisoformat(value)


def test_seller_rating_equals_plain_loops(spark, sf001):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet").collect()
    lines, orders, reviews = read("raw_order_items"), read("raw_orders"), read("raw_order_reviews")
    sellers, bought, scores = defaultdict(set), defaultdict(set), defaultdict(set)
    for line in lines:
        sellers[line.order_id].add(line.seller_id)
    for order in orders:
        bought[order.order_id].add(known(order.order_purchase_timestamp))
    for r in reviews:
        for seller in sellers[r.order_id]:
            if known(r.review_answer_timestamp):
                scores[seller].add((r.order_id, r.review_id, r.review_score, known(r.review_answer_timestamp)))
    expected = {}
    for line in lines:
        for at in bought[line.order_id]:
            own = [score for *_, score, answered in scores[line.seller_id] if answered < at]
            expected[line.order_id, line.order_item_id, line.seller_id, at] = len(own), sum(own) / len(own) if own else None
    rows = jobs.seller_rating_at_purchase(spark, sf001).collect()
    assert len(rows) == len(expected)
    for r in rows:
        assert (r.n_reviews, r.avg_score) == pytest.approx(expected[tuple(r)[:4]])


def test_review_at_the_moment_of_purchase_does_not_count(spark):
    at = lambda hour: datetime(2020, 1, 2, hour)
    items = spark.createDataFrame([("a", 1, "s"), ("b", 1, "s"), ("b", 2, "s"), ("c", 1, None)], "order_id string, order_item_id long, seller_id string")
    orders = spark.createDataFrame([("a", at(1)), ("b", at(5)), ("c", None)], "order_id string, order_purchase_timestamp timestamp_ntz")
    answers = [("a", "r1", 4, "2020-01-02 04:59:59"), ("a", "r2", 1, "2020-01-02 05:00:00"), ("a", "r3", 1, None), ("b", "r4", None, "2020-01-01 00:00:00")]
    reviews = spark.createDataFrame(answers, "order_id string, review_id string, review_score long, review_answer_timestamp string")
    found = {(r.order_id, r.order_item_id): (r.n_reviews, r.avg_score) for r in history.seller_rating_at_purchase(items, orders, reviews).collect()}
    assert found == {("a", 1): (1, None), ("b", 1): (2, 4.0), ("b", 2): (2, 4.0), ("c", 1): (0, None)}


def plain_transit(rows) -> list[tuple]:
    """Every order on every day, one by one."""
    picked = [first for _, first, *_ in rows if first]
    found = []
    for i in range((max(picked) - min(picked)).days + 1):
        day = min(picked) + timedelta(i)
        under_way = [(order, due) for order, first, until, due in rows if first and first <= day and (until is None or day < until)]
        found.append((day, len({order for order, _ in under_way} - {None}), len({order for order, due in under_way if due and due < day} - {None})))
    return found


def test_orders_in_transit_equal_plain_loops(spark, sf001):
    chance = random.Random(4)
    start = date(2020, 2, 1)
    some = lambda: None if chance.random() < 0.15 else start + timedelta(chance.randint(0, 60))
    rows = [(chance.choice(["a", "b", "c", None, *map(str, range(60))]), some(), some(), some()) for _ in range(400)]
    names = "order_id string, order_delivered_carrier_date date, order_delivered_customer_date date, order_estimated_delivery_date date"
    assert [tuple(r) for r in history.orders_in_transit_daily(spark.createDataFrame(rows, names)).orderBy("day").collect()] == plain_transit(rows)

    as_day = lambda text: known(text) and known(text).date()
    orders = spark.read.parquet(f"{sf001}/raw_orders.parquet").select("order_id", *(part.split()[0] for part in names.split(", ")[1:])).collect()
    expected = plain_transit([(r[0], *map(as_day, r[1:])) for r in orders])
    assert [tuple(r) for r in jobs.orders_in_transit_daily(spark, sf001).orderBy("day").collect()] == expected
