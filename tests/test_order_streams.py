"""Streamed matches and overdue orders against plain loops over the whole exports, whatever the order of arrival."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

from starmart.functions.missing import MISSING_TOKENS
from starmart.streaming import order_reviews, overdue
from starmart.streaming.jobs import run_to_end
from starmart.streaming.sources import read_landing


def known(value: str | None) -> datetime | None:
    return None if value is None or value in MISSING_TOKENS else datetime.fromisoformat(value)


def land(rows, folder, seed: int, parts: int = 3) -> list:
    """The rows in random order, as functions that each land one more file."""
    chunks = rows.randomSplit([1.0] * parts, seed=seed)
    return [lambda chunk=chunk: chunk.coalesce(1).write.mode("append").parquet(folder) for chunk in chunks]


def plain_matches(orders, reviews) -> set[tuple]:
    bought = defaultdict(set)
    for order in orders:
        bought[order.order_id].add(known(order.order_purchase_timestamp))
    found = set()
    for r in reviews:
        written = known(r.review_creation_date)
        for at in bought[r.order_id] - {None}:
            if written and at <= written <= at + timedelta(days=30):
                found.add((r.order_id, r.review_id, r.review_score, at, written, (written - at).total_seconds() / 86400))
    return found


def test_matches_do_not_depend_on_arrival(spark, sf001, tmp_path):
    orders, reviews = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("raw_orders", "raw_order_reviews"))
    paths = str(tmp_path / "orders"), str(tmp_path / "reviews")
    first, second = land(orders.union(orders.limit(40)), paths[0], 1), land(reviews.union(reviews.limit(40)), paths[1], 2)
    first[0](), second[0](), second[1]()
    expected = plain_matches(orders.collect(), reviews.collect())
    assert expected
    for i in range(2):  # the second run goes on where the first one stopped
        job = order_reviews.OrderReviewStream(spark, str(tmp_path / "work"))
        streams = (read_landing(spark, path, rows.schema, max_files_per_trigger=1) for path, rows in zip(paths, (orders, reviews)))
        run_to_end(job.start(*streams, str(tmp_path / "checkpoint")))
        found = [tuple(r) for r in job.result().collect()]
        assert len(found) == len(set(found)) and set(found) <= expected
        if i == 0:
            job.merge()
            assert sorted(map(tuple, job.result().collect()), key=str) == sorted(found, key=str)
            first[1](), first[2](), second[2]()
    assert set(found) == expected


def test_a_batch_that_runs_again_adds_nothing(spark, tmp_path):
    """The rows are made up for the test; both ends of the 30 days count."""
    orders = spark.createDataFrame([("a", "2020-01-31 10:00:00"), ("b", "NA"), (None, "2020-01-01 00:00:00")], "order_id string, order_purchase_timestamp string")
    times = ["2020-01-31 10:00:00", "2020-03-01 10:00:00", "2020-03-01 10:00:01", "2020-01-31 09:59:59", None]
    rows = [("a", f"r{i}", None, time) for i, time in enumerate(times)] + [("b", "r", 1, times[0]), (None, "r", 1, times[0])]
    reviews = spark.createDataFrame(rows, "order_id string, review_id string, review_score long, review_creation_date string")
    job = order_reviews.OrderReviewStream(spark, str(tmp_path))
    both = order_reviews.orders_and_reviews(orders, reviews)
    for batch, batch_id in ((both.where("is_review"), 0), (both.where("not is_review"), 1), (both.where("not is_review"), 1), (both, 2)):
        job.process(batch, batch_id)
    assert sorted((r.review_id, r.days_to_review) for r in job.result().collect()) == [("r0", 0.0), ("r1", 30.0)]


def plain_overdue(orders) -> set[tuple]:
    clock = max(known(order.order_purchase_timestamp) for order in orders).date()
    by_order = defaultdict(list)
    for order in orders:
        by_order[order.order_id].append(order)
    day = lambda value: known(value) and known(value).date()
    found = set()
    for key, rows in by_order.items():
        due = max(filter(None, (day(r.order_estimated_delivery_date) for r in rows)), default=None)
        delivered = min(filter(None, (day(r.order_delivered_customer_date) for r in rows)), default=None)
        canceled = any((r.order_status or "").strip().lower() == "canceled" for r in rows)
        if due and due < clock and not canceled and (delivered is None or delivered > due):
            found.add((key, due, delivered))
    return found


def test_overdue_orders_do_not_depend_on_arrival(spark, sf001, tmp_path):
    orders = spark.read.parquet(f"{sf001}/raw_orders.parquet")
    landing, changes = str(tmp_path / "orders"), str(tmp_path / "changes")
    expected = plain_overdue(orders.collect())
    assert expected
    for part in land(orders.union(orders.limit(40)), landing, 3):
        part()
        stream = read_landing(spark, landing, orders.schema, max_files_per_trigger=1)
        run_to_end(overdue.start_overdue_orders(stream, changes, str(tmp_path / "checkpoint")))
    found = [tuple(r) for r in overdue.overdue_orders(spark, changes).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_timers_and_corrections(spark, tmp_path):
    """Made-up orders: one is reported without a further row of its own, late rows correct others."""
    names = "order_id string, order_status string, order_purchase_timestamp string, order_estimated_delivery_date string, order_delivered_customer_date string"
    batches = [
        ([("a", "shipped", "2020-01-01 08:00:00", "2020-01-05 00:00:00", None), ("b", None, "2020-01-02 08:00:00", "2020-01-05 00:00:00", "NA"), ("c", "shipped", "2020-01-02 08:00:00", "2020-01-05 00:00:00", "")], {}),
        ([("d", "shipped", "2020-01-05 23:59:59", None, None)], {}),
        ([("d", "shipped", "2020-01-06 00:00:00", None, None)], {"a": None, "b": None, "c": None}),
        ([("a", " Canceled ", "2020-01-01 08:00:00", "2020-01-05 00:00:00", None), ("b", "delivered", "2020-01-02 08:00:00", "2020-01-05 00:00:00", "2020-01-07 10:00:00"), ("c", "shipped", "2020-01-02 08:00:00", "2020-01-08 00:00:00", None)], {"b": date(2020, 1, 7)}),
        ([("e", "shipped", "2020-01-09 00:00:00", "2020-01-20 00:00:00", None)], {"b": date(2020, 1, 7), "c": None}),
        ([("b", "delivered", "2020-01-02 08:00:00", "2020-01-05 00:00:00", "2020-01-05 22:00:00")], {"c": None}),
    ]
    landing, changes = str(tmp_path / "orders"), str(tmp_path / "changes")
    for rows, expected in batches:
        frame = spark.createDataFrame(rows, names)
        frame.coalesce(1).write.mode("append").parquet(landing)
        run_to_end(overdue.start_overdue_orders(read_landing(spark, landing, frame.schema), changes, str(tmp_path / "checkpoint")))
        assert {r.order_id: r.delivered_date for r in overdue.overdue_orders(spark, changes).collect()} == expected
