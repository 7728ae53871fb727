"""Reports on persons, words and subtotals, against plain loops over small made-up rows."""

from __future__ import annotations

import random
import statistics
from datetime import datetime, timedelta

from starmart.operators.quantiles import exact_percentiles
from starmart.plans import customers, geo, reviews, summaries


def test_percentiles_equal_a_sorted_list(spark):
    rng = random.Random(5)
    rows = [(g, v) for g in ("a", "b", None) for v in [rng.choice([1.5, 2.25, -3.0, rng.uniform(-50, 50)]) for _ in range(rng.randint(1, 60))]]
    df = spark.createDataFrame([*rows, ("a", None), ("c", None)], "g string, v double")
    found = {r.g: (r.p50, r.p90) for r in exact_percentiles(df, "g", "v", {"p50": 0.5, "p90": 0.9}).collect()}
    assert set(found) == {"a", "b", None}
    for group, shares in found.items():
        values = sorted(v for g, v in rows if g == group)
        for share, result in zip((0.5, 0.9), shares):
            at = (len(values) - 1) * share
            low = int(at)
            high = min(low + 1, len(values) - 1)
            assert abs(result - (values[low] * (1 - at + low) + values[high] * (at - low))) < 1e-9


def _orders(spark, rows):
    return spark.createDataFrame(rows, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")


def test_days_between_orders(spark):
    day = datetime(2018, 1, 1)
    orders = [("o1", "c1", day), ("o1", "c1", day + timedelta(days=9)), ("o2", "c2", day + timedelta(days=2)), ("o3", "c1", day + timedelta(days=7)), ("o3", "c1", day + timedelta(days=7)), ("o4", "c3", day), ("o5", "c9", day)]
    buyers = spark.createDataFrame([("c1", "u1"), ("c1", "u1"), ("c2", "u1"), ("c3", "u2")], "customer_id string, customer_unique_id string")
    rows = customers.repeat_purchase_interval(_orders(spark, orders), buyers).collect()
    assert [tuple(r) for r in rows] == [("u1", 3, statistics.median([2.0, 5.0]))]


def test_addresses_follow_the_orders(spark):
    orders = [("o1", "c1", "2018-01-01 00:00:00"), ("o2", "c2", "2018-01-05 00:00:00"), ("o3", "c2", "2018-01-06 00:00:00"), ("o4", "c1", "2018-02-01 00:00:00"), ("o5", "c3", "2018-02-01 00:00:00"), ("o6", "c4", "2018-03-01 00:00:00"), ("o7", "c1", None)]
    buyers = [("c1", "u1", "01000"), ("c2", "u1", "02000"), ("c3", "u1", "09000"), ("c4", "u1", "NA"), ("c4", "u1", None)]
    rows = customers.buyer_address_history(
        spark.createDataFrame(orders * 2, "order_id string, customer_id string, order_purchase_timestamp string"),
        spark.createDataFrame(buyers, "customer_id string, customer_unique_id string, customer_zip_code_prefix string"),
    ).collect()
    first, second, third = datetime(2018, 1, 1), datetime(2018, 1, 5), datetime(2018, 2, 1)
    assert {tuple(r) for r in rows} == {("u1", "01000", first, second), ("u1", "02000", second, third), ("u1", "01000", third, None)}


def test_scores_follow_the_share_of_persons_below(spark):
    rng = random.Random(3)
    totals = [(f"u{i}", 20180101 + rng.randint(0, 27), rng.choice([1, 1, 1, 1, 2, 3]), rng.choice([None, -5.0, 10.0, rng.uniform(0, 500)])) for i in range(83)]
    rows = customers.buyer_rfm_scores(spark.createDataFrame(totals, "customer_unique_id string, last_date_id long, n_orders long, price double"))
    found = {r[0]: tuple(r[4:]) for r in rows.collect()}
    columns = [[t[1] for t in totals], [t[2] for t in totals], [t[3] or 0.0 for t in totals]]
    for i, total in enumerate(totals):
        assert found[total[0]] == tuple(1 + 5 * sum(v < values[i] for v in values) // len(values) for values in columns)


def test_cube_counts_a_row_once_in_each_subtotal(spark):
    fact = spark.createDataFrame(
        [("o1", 2, 1.5, 20180105, "p1", "c1"), ("o1", 1, None, 20180105, "p2", "c1"), ("o2", 4, 2.0, 20180207, "p1", "c2")],
        "order_id string, order_quantity long, price double, purchase_date_id long, product_id string, customer_id string",
    )
    cats = spark.createDataFrame([("p1", "A"), ("p1", "A"), ("p1", "B"), ("p2", "B")], "product_id string, product_cat_name string")
    states = spark.createDataFrame([("c1", "SP"), ("c1", "RJ"), ("c2", "SP")], "customer_id string, customer_state string")
    found = {(str(r[0])[:7] if r[0] else None, r[1], r[2]): tuple(r[3:]) for r in summaries.order_cube(fact, cats, states).collect()}
    month, cat, state = {"o1": "2018-01", "o2": "2018-02"}, {"p1": {"A", "B"}, "p2": {"B"}}, {"c1": {"SP", "RJ"}, "c2": {"SP"}}
    expected: dict = {}
    for order, quantity, price, _, product, customer in [tuple(r) for r in fact.collect()]:
        for m in (month[order], None):
            for c in (*cat[product], None):
                for s in (*state[customer], None):
                    expected.setdefault((m, c, s), []).append((order, quantity, price))
    assert found == {
        key: (sum(q for _, q, _ in rows), sum(p for *_, p in rows if p) if any(p for *_, p in rows) else None, len({o for o, *_ in rows}))
        for key, rows in expected.items()
    }


def test_words_of_reviews(spark):
    rows = [("r1", 1, "Não gostei", "não, NÃO! it's b4d"), ("r1", 1, "Não gostei", "não, NÃO! it's b4d"), ("r2", 5, None, "gostei\nmuito"), ("r3", 4, "NA", "")]
    df = spark.createDataFrame(rows, "review_id string, review_score long, review_comment_title string, review_comment_message string")
    found = {r.word: tuple(r)[1:] for r in reviews.review_word_scores(df).collect()}
    low, both = (1, 1.0, 1.0), (2, 3.0, 0.5)
    assert found == {"não": low, "gostei": both, "it": low, "s": low, "b": low, "d": low, "muito": (1, 5.0, 0.0)}


def test_regions_count_late_orders(spark):
    centroids = spark.createDataFrame([("1", 0.0, 0.0), ("2", 0.0, 2.0), ("3", 50.0, 50.0)], "zip_code_prefix string, lat double, lng double")
    lead_times = spark.createDataFrame([("o1", True), ("o1", False), ("o2", None), ("o3", False), ("o4", True), ("o5", True)], "order_id string, late boolean")
    orders = spark.createDataFrame([("o1", "c1"), ("o2", "c2"), ("o3", "c3"), ("o4", "c4"), ("o5", "c9")], "order_id string, customer_id string")
    buyers = spark.createDataFrame([("c1", "1"), ("c1", "2"), ("c2", "2"), ("c3", "3"), ("c3", "1"), ("c4", None)], "customer_id string, customer_zip_code_prefix string")
    rows = geo.delivery_region_lateness(lead_times, orders, buyers, centroids, k=2).collect()
    assert {tuple(r)[1:] for r in rows} == {(0.0, 1.0, 2, 3, 1, 1 / 3), (50.0, 50.0, 1, 1, 0, 0.0), (None, None, None, 2, 2, 1.0)}
    assert sum(r.region_id is None for r in rows) == 1


def test_forecasts_use_earlier_days_only(spark):
    rng = random.Random(11)
    days = [(datetime(2018, 1, 1) + timedelta(days=i), 10 + 5 * (i % 7) + rng.randint(-4, 4)) for i in range(120)]

    def forecast(rows):
        df = spark.createDataFrame([(day, n, n * 2.5) for day, n in rows], "date timestamp_ntz, order_quantity long, price double")
        return sorted(tuple(r) for r in summaries.daily_order_forecast(df).collect())

    found, changed = forecast(days), forecast(days[:-28] + [(day, 1000) for day, _ in days[-28:]])
    assert [r[0] for r in found] == [days[-28][0] + timedelta(days=i) for i in range(56)]
    assert [r[3:] for r in found[:28]] == [r[3:] for r in changed[:28]]
    assert all(r[1] is None and r[2] is None for r in found[28:])
    for at, row in enumerate(found):
        known = days[:-28] if at < 28 else days
        same = [n for day, n in known[-56:] if day.weekday() == row[0].weekday()]
        assert abs(row[3] - statistics.mean(same)) < 1e-9 and abs(row[4] - 2.5 * row[3]) < 1e-9
    error = lambda values: sum((r[1] - v) ** 2 for r, v in zip(found[:28], values))
    assert error([r[3] for r in found[:28]]) < error([n for _, n in days[-35:-28]] * 4)
