"""Approximate reports against exact brute-force answers on the sf0.01 tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starmart.plans import jobs


def test_distinct_buyers_within_bounds(spark, sf01):
    got = {r.purchase_date: (r.approx_buyers, r.n_rows) for r in jobs.approx_distinct_buyers_daily(spark, sf01).collect()}
    orders = spark.read.parquet(f"{sf01}/raw_orders.parquet")
    persons = spark.read.parquet(f"{sf01}/raw_customers.parquet").select("customer_id", "customer_unique_id").distinct()
    joined = orders.join(persons, "customer_id").withColumn("d", F.to_date(F.col("order_purchase_timestamp").cast("timestamp_ntz")))
    exact = {r.d: (r.n, r.rows) for r in joined.groupBy("d").agg(F.count_distinct("customer_unique_id").alias("n"), F.count("*").alias("rows")).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[d][0] - exact[d][0]) / exact[d][0] for d in exact]
    assert all(got[d][1] == exact[d][1] for d in exact)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_price_quantiles_are_actual_prices_within_rank_bounds(spark, sf01):
    items = spark.read.parquet(f"{sf01}/raw_order_items.parquet").filter(F.col("price").isNotNull())
    prices = {}
    for r in items.select("seller_id", "price").collect():
        prices.setdefault(r.seller_id, []).append(r.price)
    for row in jobs.approx_price_quantiles(spark, sf01).collect():
        values = sorted(prices[row.seller_id])
        n = len(values)
        assert row.n_items == n
        tolerance = max(1, math.floor(0.01 * n))
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (row.seller_id, q, v)
            assert min(abs(r - target) for r in ranks) <= tolerance


def test_top_products_cover_heavy_hitters(spark, sf01):
    items = spark.read.parquet(f"{sf01}/raw_order_items.parquet")
    n = items.count()
    exact = {r.product_id: r["count"] for r in items.groupBy("product_id").count().collect()}
    got = jobs.approx_top_products(spark, sf01).collect()
    assert len(got) <= 50
    ids = {r.product_id for r in got}
    assert {p for p, c in exact.items() if c > 0.01 * n} <= ids
    assert all(exact[r.product_id] >= 0.005 * n for r in got)
    assert all(abs(r.est_lines - exact[r.product_id]) <= 0.001 * n for r in got)
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    order = [(-r.est_lines, r.product_id) for r in got]
    assert order == sorted(order)


def test_frequent_items_summary_is_a_bounded_lower_bound(spark):
    """A skewed column summarised with few counters: estimates within n/(m+1) below the truth."""
    import random

    from starmart.plans.approx import approx_top_products

    rng = random.Random(5)
    rows = [("hot",)] * 3000 + [(f"p{rng.randint(0, 400)}",) for _ in range(7000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "product_id string").repartition(4)
    got = approx_top_products(df, k=50, min_share=0.005).collect()
    n = len(rows)
    exact = {}
    for (p,) in rows:
        exact[p] = exact.get(p, 0) + 1
    assert got[0].product_id == "hot"
    for r in got:
        assert abs(r.est_lines - exact[r.product_id]) <= n / 1000 and exact[r.product_id] >= 0.005 * n
