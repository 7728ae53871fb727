"""Changed figures, rows set aside, unusual days and split payments. Rows not from the exports are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from statistics import median

from pyspark.sql import functions as F

from starmart.plans import changes, jobs, quarantine, refresh, sales, summaries
from starmart.sources.raw import RAW_DATASETS
from starmart.sources.store import LayerStore


def test_changed_days_since_the_last_report(spark, tmp_path):
    names = "order_id string, purchase_date_id long, order_quantity long, price double"
    store = LayerStore(spark, str(tmp_path))
    first = [("a", 20200101, 1, 2.0), ("b", 20200102, 1, None), ("c", 20200103, 2, 5.0), ("d", 20200104, 1, 1.0)]
    second = [("a", 20200101, 1, 2.5), *first[1:3], ("e", 20200105, 3, None)]
    expected = [{(d, None, q, None, p) for _, d, q, p in first}, {(20200101, 1, 1, 2.0, 2.5), (20200104, 1, None, 1.0, None), (20200105, None, 3, None, None)}, set()]
    for rows, changed in zip((first, second, second), expected):
        store.replace(spark.createDataFrame(rows, names), "dm", "fact_orders")
        assert {tuple(r) for r in changes.report_changes(store).collect()} == changed


def test_broken_rows_are_set_aside_whole(spark, sf001, tmp_path):
    raw = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in RAW_DATASETS}
    begins = F.substring("order_id", 1, 1)
    bought = F.when(begins == "0", "unknown").when(begins != "1", F.col("order_purchase_timestamp"))
    broken = raw | {
        "raw_orders": raw["raw_orders"].withColumn("order_purchase_timestamp", bought),
        "raw_order_items": raw["raw_order_items"].withColumn("shipping_limit_date", F.when(begins == "2", "unknown").otherwise(F.col("shipping_limit_date"))),
    }
    whole = raw | {"raw_orders": raw["raw_orders"].where(~begins.isin("0", "1")), "raw_order_items": raw["raw_order_items"].where(begins != "2")}
    for folder, tables in (("broken", broken), ("whole", whole)):
        for name, rows in tables.items():
            rows.write.parquet(f"{tmp_path}/{folder}/{name}.parquet")
    store, other = LayerStore(spark, f"{tmp_path}/store"), LayerStore(spark, f"{tmp_path}/other")
    for _ in range(2):  # the second run sets no row aside twice
        results = quarantine.refresh_with_quarantine(spark, f"{tmp_path}/broken", store)
    refresh.refresh_mart(spark, f"{tmp_path}/whole", other)
    aside = {"t_orders": broken["raw_orders"].where(begins.isin("0", "1")).count(), "t_order_items": broken["raw_order_items"].where(begins == "2").count()}
    assert {r.table_name: n for r, n in results if n} == aside and len(results) == 20
    for layer, table in other.tables():
        if layer != "stg":
            assert store.read(layer, table).exceptAll(other.read(layer, table)).isEmpty() and store.read(layer, table).count() == other.read(layer, table).count()
    orders = store.read("quarantine", "stg_orders")
    assert orders.count() == aside["t_orders"] and {tuple(r[0]) for r in orders.select("broken_columns").distinct().collect()} == {("order_purchase_timestamp",)}


def test_unusual_days_equal_plain_medians(spark):
    chance = random.Random(5)
    days = [(date(2020, 1, 1) + timedelta(i), chance.choice([3, 4, 5, 9, 40]), chance.choice([None, 10.0, 10.01, 12.35, 99.99])) for i in range(150)]
    rows = [(int(day.strftime("%Y%m%d")), quantity, price) for day, quantity, price in days]
    expected = []
    for i in range(56, len(rows)):
        row = [rows[i][0], rows[i][1], rows[i][2] or 0.0]
        for column in (1, 2):
            value = lambda n: Fraction(str(rows[n][column] or 0))
            past = [value(i - 7 * week) for week in range(1, 9)]
            usual = median(past)
            spread = median(abs(v - usual) for v in past)
            row += [float(usual), float(spread), abs(value(i) - usual) > 5 * spread]
        expected.append(tuple(row))
    assert any(row[5] for row in expected) and any(row[8] for row in expected)
    found = summaries.unusual_order_days(spark.createDataFrame(rows, "date_id long, order_quantity long, price double"))
    assert sorted(map(tuple, found.collect())) == expected


def plain_split(items, payments) -> set[tuple]:
    """Each order and payment type by itself, in fractions."""
    weights, paid = defaultdict(lambda: defaultdict(Fraction)), defaultdict(Decimal)
    for order, _, product, price, freight in set(items):
        weights[order][product] += Fraction(str(price or 0)) + Fraction(str(freight))
    for order, _, kind, value in set(payments):
        paid[order, kind] += Decimal(str(value))
    found = set()
    for (order, kind), total in paid.items():
        cents = int((total * 100).quantize(Decimal(1), ROUND_HALF_UP))
        shares = weights.get(order) or {None: Fraction(1)}
        if not sum(shares.values()):
            shares = dict.fromkeys(shares, Fraction(1))
        exact = {product: cents * weight / sum(shares.values()) for product, weight in shares.items()}
        left = cents - sum(map(int, exact.values()))
        lucky = sorted(exact, key=lambda product: (int(exact[product]) - exact[product], product))[:left]
        found |= {(order, kind, product, (int(share) + (product in lucky)) / 100) for product, share in exact.items()}
    return found


def test_payments_are_split_to_the_cent(spark, sf001):
    chance = random.Random(6)
    items = [(f"o{chance.randrange(60)}", i, chance.choice("abcdefg"), chance.choice([None, 0.0, 1.005, 3.33, 10.0]), chance.choice([0.0, 0.0, 2.5])) for i in range(200)]
    payments = [(f"o{chance.randrange(70)}", i, chance.choice(["card", "slip"]), chance.choice([0.0, 0.01, 1.005, 10.0, 99.99])) for i in range(150)]
    found = sales.payment_allocation(
        spark.createDataFrame(items + items[:20], "order_id string, order_item_id long, product_id string, price double, freight_value double"),
        spark.createDataFrame(payments + payments[:20], "order_id string, payment_sequential long, payment_type string, payment_value double"),
    ).collect()
    expected = plain_split(items, payments)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert jobs.payment_allocation(spark, sf001).where("amount is null").isEmpty()
