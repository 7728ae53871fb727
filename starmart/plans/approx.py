"""Approximate reports: bounded memory per group, whatever the group's size.

Distinct buyers use HyperLogLog++ sketches and price quantiles use Spark's
quantile summaries; both are merged across tasks, so a hot day or seller
costs one fixed-size summary, not one entry per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starmart.functions.timefmt import parse_timestamp, to_day

# Relative standard deviation of the distinct-count sketches (about 1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Quantiles reported per seller.
PRICE_QUANTILES = (0.25, 0.5, 0.75, 0.99)
# Stored daily summaries keep 2^13 counters of one byte: a standard error of about 1.2% for any period.
SUMMARY_BITS = 13


def _persons_by_day(raw_orders: DataFrame, raw_customers: DataFrame) -> GroupedData:
    """Orders joined to the persons who placed them, grouped by purchase day."""
    persons = raw_customers.select("customer_id", "customer_unique_id").distinct()
    joined = raw_orders.select("customer_id", "order_purchase_timestamp").join(persons, "customer_id", "inner")
    return joined.groupBy(to_day(parse_timestamp("order_purchase_timestamp", "order_purchase_timestamp")).alias("purchase_date"))


def approx_distinct_buyers_daily(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Per purchase day: estimated distinct persons, and exact joined rows."""
    return _persons_by_day(raw_orders, raw_customers).agg(
        F.approx_count_distinct("customer_unique_id", rsd=DISTINCT_RSD).cast("double").alias("approx_buyers"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def daily_buyer_summaries(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Per purchase day, a small sketch of the persons who ordered and the exact number of joined rows.

    Store these. Sketches merge, so a person who ordered on several days of a period counts once in it.
    """
    return _persons_by_day(raw_orders, raw_customers).agg(
        F.hll_sketch_agg("customer_unique_id", SUMMARY_BITS).alias("buyers"), F.count(F.lit(1)).alias("n_rows")
    ).where("purchase_date is not null")


def buyers_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated distinct persons and exact rows of each period, from stored daily summaries alone.

    ``periods`` has dates ``first_day`` and ``last_day``, both included; any will do.
    Repeated periods count once; one without orders has zeros.
    """
    periods = periods.select("first_day", "last_day").distinct()
    known = summaries.agg(F.min("purchase_date").alias("a"), F.max("purchase_date").alias("b"))
    first, last = F.greatest("first_day", "a"), F.least("last_day", "b")
    days = periods.join(F.broadcast(known)).where(first <= last).select("first_day", "last_day", F.explode(F.sequence(first, last)).alias("purchase_date"))
    found = days.join(summaries, "purchase_date").groupBy("first_day", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("approx_buyers"), F.sum("n_rows").alias("n_rows")
    )
    return periods.join(found, ["first_day", "last_day"], "left").select(
        "first_day", "last_day", F.coalesce("approx_buyers", F.lit(0.0)).alias("approx_buyers"), F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
    )


def usual_periods(summaries: DataFrame, days: int = 28) -> DataFrame:
    """The ``days`` that end with each day that has a summary, and each calendar year that has one."""
    day = F.col("purchase_date")
    year = F.make_date(F.year(day), F.lit(1), F.lit(1)), F.make_date(F.year(day), F.lit(12), F.lit(31))
    rolling = summaries.select(F.date_sub(day, days - 1).alias("first_day"), day.alias("last_day"))
    return rolling.union(summaries.select(*year)).distinct()


def approx_price_quantiles(raw_order_items: DataFrame) -> DataFrame:
    """Per seller: item count and approximate price quartiles and 99th percentile.

    Every reported value is an actual price of the seller, within
    ``n / QUANTILE_ACCURACY`` ranks of the exact one.
    """
    priced = raw_order_items.filter(F.col("price").isNotNull())
    q = F.percentile_approx("price", list(PRICE_QUANTILES), QUANTILE_ACCURACY)
    per_seller = priced.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n_items"), q.alias("__q"))
    return per_seller.select(
        "seller_id",
        "n_items",
        *[F.col("__q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p99"))],
    )


# Items that the frequent-items sketch tracks; estimates are within n / 4000 of the true count of n lines or closer.
TRACKED_ITEMS = 16_384


def approx_top_products(raw_order_items: DataFrame, k: int = 50, min_share: float = 0.005) -> DataFrame:
    """The products with the most item lines, from a mergeable frequent-items sketch.

    Every task keeps a sketch of bounded size, and the sketches are merged. An
    estimate can be slightly high, so the cut-off lies a little above
    ``min_share`` of all lines: no product below it is reported, and every
    product above twice of it is. Products are ranked by estimate, ties by id,
    and the top ``k`` are kept.
    """
    most = int(1 / min_share)  # no more products can reach the share
    sketched = raw_order_items.agg(
        F.expr(f"approx_top_k(product_id, {most}, {TRACKED_ITEMS})").alias("found"), F.count(F.lit(1)).alias("n")
    )
    frequent = sketched.select("n", F.inline("found")).where(F.col("count") >= F.col("n") * (min_share + 0.0005))
    top = frequent.orderBy(F.col("count").desc(), F.col("item").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("item").asc()))
    return top.select(rank.cast("int").alias("rank"), F.col("item").alias("product_id"), F.col("count").cast("long").alias("est_lines"))
