"""Reports on what was known or under way at a past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.timefmt import parse_timestamp, to_day

FOREVER = "9999-12-31"


def seller_rating_at_purchase(t_order_items: DataFrame, t_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """For each item line, how many reviews its seller had when the buyer ordered, and their mean score.

    A review belongs to every seller with a line in its order, once each. Only
    reviews answered before the purchase count; one answered at the very moment, or
    without an answer time, does not.

    Reviews and lines of a seller meet on one time line, which is cut into days: totals of
    whole days are added up first, one row per seller and day, and then only
    the rows of a day are put in order. So the best seller's lines are spread over tasks.
    """
    lines = t_order_items.select("order_id", "order_item_id", "seller_id")
    bought = t_orders.select("order_id", F.col("order_purchase_timestamp").alias("at"))
    lines_at = lines.join(bought, "order_id").distinct()
    answered = parse_timestamp(F.col("review_answer_timestamp"), "review_answer_timestamp")
    own = reviews.select("order_id", "review_id", F.col("review_score").cast("long").alias("score"), answered.alias("at")).where("at is not null").distinct()
    reviewed = lines.select("order_id", "seller_id").where("seller_id is not null").distinct().join(own, "order_id")

    events = lines_at.select("seller_id", "at", F.lit(0).alias("is_review"), "order_id", "order_item_id", F.lit(None).cast("long").alias("score")).union(
        reviewed.select("seller_id", "at", F.lit(1), F.lit(None), F.lit(None), "score")
    ).withColumn("day", to_day("at"))
    found = {"n": F.sum("is_review"), "scored": F.count("score"), "total": F.sum("score")}
    # At one moment, lines come before reviews.
    today = Window.partitionBy("seller_id", "day").orderBy("at", "is_review").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until_now = events.withColumns({name: total.over(today) for name, total in found.items()}).where("is_review = 0")
    before = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = events.groupBy("seller_id", "day").agg(*(total.alias(f"day_{name}") for name, total in found.items()))
    by_day = by_day.select("seller_id", "day", *(F.sum(f"day_{name}").over(before).alias(f"past_{name}") for name in found))
    joined = until_now.join(by_day, ["seller_id", "day"], "left")
    both = {name: F.coalesce(F.col(f"past_{name}"), F.lit(0)) + F.coalesce(F.col(name), F.lit(0)) for name in found}
    return joined.select(
        "order_id",
        "order_item_id",
        "seller_id",
        F.col("at").alias("purchased_at"),
        both["n"].cast("long").alias("n_reviews"),
        F.try_divide(both["total"], both["scored"]).cast("double").alias("avg_score"),
    )


def orders_in_transit_daily(t_orders: DataFrame) -> DataFrame:
    """Distinct orders under way to the buyer on each day, and those past their estimated day.

    An order is under way from its pick-up day until the day before its
    delivery, or for good if it has none. Each row is a span of days, and what
    earlier rows of the same order cover is cut off, so no day counts twice. Days are then
    counted by adding up starts and ends, without a row per order and day.
    """
    picked_up, due = to_day("order_delivered_carrier_date"), to_day("order_estimated_delivery_date")
    delivered = F.coalesce(to_day("order_delivered_customer_date"), F.lit(FOREVER).cast("date"))
    rows = t_orders.select("order_id", picked_up.alias("first"), delivered.alias("until"), due.alias("due")).where("first is not null")
    late = F.when(F.col("due").isNotNull(), F.greatest("first", F.date_add("due", 1)))
    kinds = F.array(F.struct(F.lit(False).alias("late"), "first", "until"), F.struct(F.lit(True).alias("late"), late.alias("first"), "until"))
    spans = rows.where("order_id is not null").select("order_id", F.inline(kinds)).where("first < until").distinct()

    earlier = Window.partitionBy("order_id", "late").orderBy("first", "until").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.max("until").over(earlier)
    spans = spans.select("late", F.greatest("first", covered).alias("first"), "until").where("first < until")
    ends = F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("change")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("change")))
    changes = spans.select("late", F.inline(ends)).groupBy("day").agg(
        F.sum(F.when(~F.col("late"), F.col("change"))).alias("in_transit"), F.sum(F.when(F.col("late"), F.col("change"))).alias("overdue")
    )
    calendar = rows.agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("long").alias(name)
    return calendar.join(changes, "day", "left").select("day", total("in_transit"), total("overdue"))
