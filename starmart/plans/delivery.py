"""Delivery performance: lead times and late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.timefmt import month_start, seconds_between, to_day
from starmart.plans.reference_sql import with_cleaned

_DELIVERY_COLS = (
    "order_id",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def _delivered(t_orders: DataFrame) -> DataFrame:
    return (
        t_orders.select(*_DELIVERY_COLS)
        .filter(F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull())
        .distinct()
        .withColumns(
            {
                "lead_days": seconds_between("order_purchase_timestamp", "order_delivered_customer_date") / 86400.0,
                "late": to_day("order_delivered_customer_date") > to_day("order_estimated_delivery_date"),
            }
        )
    )


def delivery_lead_times(t_orders: DataFrame) -> DataFrame:
    """Per delivered order: delivery day, days from purchase, and lateness.

    ``late`` compares calendar days of delivery and estimate; it is null when
    there is no estimate. Lead days can be negative on inconsistent rows.
    """
    return _delivered(t_orders).select(
        "order_id",
        to_day("order_delivered_customer_date").alias("delivered_date"),
        F.col("lead_days").cast("double").alias("lead_days"),
        "late",
    )


def late_delivery_monthly(t_orders: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, late ones, their share, mean lead."""
    rows = _delivered(t_orders)
    monthly = rows.groupBy(month_start("order_purchase_timestamp").alias("purchase_month")).agg(
        F.count_distinct("order_id").alias("delivered"),
        F.count_distinct(F.when(F.col("late"), F.col("order_id"))).alias("late_orders"),
        F.avg("lead_days").alias("avg_lead_days"),
    )
    return monthly.select(
        "purchase_month",
        "delivered",
        "late_orders",
        (F.col("late_orders") / F.col("delivered")).cast("double").alias("late_share"),
        F.col("avg_lead_days").cast("double").alias("avg_lead_days"),
    )


# Reference SQL (DuckDB, over one view per raw export) --------------------------

_DELIVERED_SQL = """, d AS (
  SELECT order_id, order_purchase_timestamp, order_delivered_customer_date,
         CAST(date_diff('second', order_purchase_timestamp, order_delivered_customer_date) AS DOUBLE) / 86400.0
           AS lead_days,
         CASE WHEN order_estimated_delivery_date IS NULL THEN NULL
              ELSE CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) END AS late
  FROM (SELECT DISTINCT order_id, order_purchase_timestamp, order_delivered_customer_date,
                        order_estimated_delivery_date
        FROM t_orders
        WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL) x)
"""

DELIVERY_LEAD_TIMES_SQL = with_cleaned(
    _DELIVERED_SQL
    + "SELECT order_id, CAST(order_delivered_customer_date AS DATE) AS delivered_date, lead_days, late FROM d"
)

LATE_DELIVERY_MONTHLY_SQL = with_cleaned(
    _DELIVERED_SQL
    + """SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
       CAST(count(DISTINCT order_id) AS BIGINT) AS delivered,
       CAST(count(DISTINCT CASE WHEN late THEN order_id END) AS BIGINT) AS late_orders,
       CAST(count(DISTINCT CASE WHEN late THEN order_id END) AS DOUBLE) / count(DISTINCT order_id) AS late_share,
       avg(lead_days) AS avg_lead_days
FROM d GROUP BY CAST(date_trunc('month', order_purchase_timestamp) AS DATE)"""
)


def seller_lateness(t_orders: DataFrame, t_order_items: DataFrame) -> DataFrame:
    """Per seller: delivered orders, late ones, late share and mean days late.

    An order counts for every seller with a line in it. It is late when its
    delivery day is after its estimated day; days late are counted over the
    late orders only. Orders are reduced to one row per (seller, order)
    before the per-seller aggregate, so a hot seller is pre-summed on every
    task.
    """
    delivered = (
        t_orders.filter(F.col("order_delivered_customer_date").isNotNull())
        .select(
            "order_id",
            F.datediff(to_day("order_delivered_customer_date"), to_day("order_estimated_delivery_date")).alias(
                "__days_after"
            ),
        )
        .groupBy("order_id")
        .agg(F.max("__days_after").alias("__days_after"))
    )
    pairs = t_order_items.select("seller_id", "order_id").distinct().join(delivered, "order_id", "inner")
    late = F.col("__days_after") > 0
    per_seller = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(late).alias("late_orders"),
        F.avg(F.when(late, F.col("__days_after"))).alias("avg_days_late"),
    )
    return per_seller.select(
        "seller_id",
        "delivered_orders",
        "late_orders",
        (F.col("late_orders") / F.col("delivered_orders")).cast("double").alias("late_share"),
        F.col("avg_days_late").cast("double").alias("avg_days_late"),
    )


SELLER_LATENESS_SQL = with_cleaned(
    """, d AS (
  SELECT order_id, max(date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                                 CAST(order_delivered_customer_date AS DATE))) AS days_after
  FROM t_orders WHERE order_delivered_customer_date IS NOT NULL GROUP BY order_id),
p AS (SELECT DISTINCT seller_id, order_id FROM t_order_items)
SELECT p.seller_id, CAST(count(*) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE d.days_after > 0) AS BIGINT) AS late_orders,
       CAST(count(*) FILTER (WHERE d.days_after > 0) AS DOUBLE) / count(*) AS late_share,
       avg(CASE WHEN d.days_after > 0 THEN d.days_after END) AS avg_days_late
FROM p JOIN d ON p.order_id = d.order_id
GROUP BY p.seller_id"""
)
