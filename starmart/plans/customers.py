"""Buyers as persons: repeat purchases, cohorts, addresses and scores.

A person (``customer_unique_id``) can hold several buyer records
(``customer_id``); orders reach the person through the distinct pairs of the
two ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.missing import null_if_missing
from starmart.functions.timefmt import month_start, parse_timestamp, seconds_between
from starmart.operators.quantiles import exact_percentiles
from starmart.plans.reference_sql import with_cleaned


def person_orders(t_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Orders with their person: (customer_unique_id, order_id, purchase time).

    Orders whose buyer record is unknown are left out; a buyer record shared
    by several persons links the order to each.
    """
    persons = raw_customers.select("customer_id", "customer_unique_id").distinct()
    return t_orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        persons, "customer_id", "inner"
    )


def repeat_buyers(t_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Persons with two or more distinct orders, and their first and last purchase."""
    per_person = person_orders(t_orders, raw_customers).groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )
    return per_person.filter(F.col("n_orders") >= 2)


def customer_cohorts(t_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Per month of first purchase, distinct buyers active in each later month.

    Each person's purchase months are gathered in one shuffle by person (a
    set bounded by the calendar, however many orders the person has); the
    first of them is the cohort. Every (person, month) then counts once, so
    active buyers are a plain count, and a cohort's size is its count in
    month 0.
    """
    months = person_orders(t_orders, raw_customers).groupBy("customer_unique_id").agg(
        F.collect_set(month_start("order_purchase_timestamp")).alias("__months")
    )
    per_month = months.select(
        F.array_min("__months").alias("cohort_month"), F.explode("__months").alias("__month")
    ).withColumn(
        "months_since",
        (
            (F.year("__month") * 12 + F.month("__month")) - (F.year("cohort_month") * 12 + F.month("cohort_month"))
        ).cast("int"),
    )
    active = per_month.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_buyers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_buyers"))).over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_since", "active_buyers", size.cast("long").alias("cohort_size"))


def repeat_purchase_interval(t_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Per person with two or more orders, the exact median of the days between one order and the next.

    An order counts once, at its earliest purchase time.
    """
    orders = person_orders(t_orders, raw_customers).groupBy("customer_unique_id", "order_id")
    orders = orders.agg(F.min("order_purchase_timestamp").alias("purchased")).where("order_id is not null")
    in_time = Window.partitionBy("customer_unique_id").orderBy(F.col("purchased").asc_nulls_last(), "order_id")
    gap = seconds_between(F.lag("purchased").over(in_time), "purchased") / 86400.0
    rows = orders.select("customer_unique_id", gap.alias("days"))
    repeated = rows.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n_orders")).where("n_orders >= 2")
    medians = exact_percentiles(rows, "customer_unique_id", "days", {"median_days": 0.5}, width=7.0)
    return repeated.join(medians, "customer_unique_id", "left")


def buyer_address_history(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Where each person lived: one row per period in which their orders name the same zip prefix.

    Where orders of one moment name several, the least in byte order counts. A
    period lasts until the next one begins; the last has no end. Orders
    without a purchase time say nothing about a period.
    """
    zips = raw_customers.select(
        "customer_id", "customer_unique_id", null_if_missing("customer_zip_code_prefix").alias("zip_code_prefix")
    )
    zips = zips.where("zip_code_prefix is not null").distinct()
    purchased = parse_timestamp(null_if_missing("order_purchase_timestamp"), "order_purchase_timestamp")
    orders = raw_orders.select("customer_id", purchased.alias("valid_from")).where("valid_from is not null")
    moments = orders.join(zips, "customer_id").groupBy("customer_unique_id", "valid_from")
    moments = moments.agg(F.min("zip_code_prefix").alias("zip_code_prefix"))
    in_time = Window.partitionBy("customer_unique_id").orderBy("valid_from")
    before = F.lag("zip_code_prefix").over(in_time)
    periods = moments.withColumn("moved", ~F.col("zip_code_prefix").eqNullSafe(before)).where("moved")
    return periods.select(
        "customer_unique_id", "zip_code_prefix", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to")
    )


def persons_below(values: DataFrame, width: float = 10.0) -> DataFrame:
    """For ``measure``, ``value`` rows: each distinct pair with ``below``, the rows of a lower value, and ``total``.

    Values are summed up per range first, so no task orders all of them.
    """
    counted = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.withColumn("range", F.floor(F.col("value") / width))
    ranges = counted.groupBy("measure", "range").agg(F.sum("n").alias("in_range"))
    lower = Window.partitionBy("measure").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "measure",
        "range",
        F.coalesce(F.sum("in_range").over(lower), F.lit(0)).alias("before"),
        F.sum("in_range").over(Window.partitionBy("measure")).alias("total"),
    )
    within = Window.partitionBy("measure", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("before") + F.coalesce(F.sum("n").over(within), F.lit(0))
    return counted.join(ranges, ["measure", "range"]).select("measure", "value", below.alias("below"), "total")


def buyer_rfm_scores(buyer_totals: DataFrame) -> DataFrame:
    """Score every buyer from 1 to 5 on how recently, how often and for how much they ordered.

    A score is 1 plus the fifths of all persons with a strictly lower value, so
    equal values get equal scores. A null value of orders is rated as 0.
    """
    measures = {
        "recency_score": F.col("last_date_id").cast("double"),
        "frequency_score": F.col("n_orders").cast("double"),
        "value_score": F.coalesce("price", F.lit(0.0)),
    }
    pairs = F.array(*(F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()))
    rated = persons_below(buyer_totals.select(F.inline(pairs)))
    score = (1 + F.floor(5 * F.col("below") / F.col("total"))).cast("int")
    # The least value of each score: at most five per measure.
    steps = rated.groupBy("measure", score.alias("score")).agg(F.min("value").alias("least")).collect()

    def score_of(name: str):
        reached = [F.when(measures[name] >= row.least, row.score) for row in steps if row.measure == name]
        return F.array_max(F.array(F.lit(1), *reached)).cast("int").alias(name)

    return buyer_totals.select("customer_unique_id", "last_date_id", "n_orders", "price", *map(score_of, measures))


# Reference SQL (DuckDB, over one view per raw export) --------------------------

REPEAT_BUYERS_SQL = with_cleaned(
    """SELECT p.customer_unique_id, CAST(count(DISTINCT o.order_id) AS BIGINT) AS n_orders,
       min(o.order_purchase_timestamp) AS first_purchase, max(o.order_purchase_timestamp) AS last_purchase
FROM t_orders o JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM raw_customers) p
  ON o.customer_id = p.customer_id
GROUP BY p.customer_unique_id
HAVING count(DISTINCT o.order_id) >= 2"""
)

CUSTOMER_COHORTS_SQL = with_cleaned(
    """, po AS (
  SELECT p.customer_unique_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m
  FROM t_orders o JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM raw_customers) p
    ON o.customer_id = p.customer_id),
first AS (SELECT customer_unique_id, min(m) AS cohort_month FROM po GROUP BY customer_unique_id),
sizes AS (SELECT cohort_month, count(*) AS n FROM first GROUP BY cohort_month)
SELECT f.cohort_month,
       CAST((year(po.m) * 12 + month(po.m)) - (year(f.cohort_month) * 12 + month(f.cohort_month)) AS INTEGER)
         AS months_since,
       CAST(count(DISTINCT po.customer_unique_id) AS BIGINT) AS active_buyers, CAST(s.n AS BIGINT) AS cohort_size
FROM po JOIN first f ON po.customer_unique_id = f.customer_unique_id
JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY f.cohort_month, months_since, s.n"""
)
