"""Sales, payments, baskets and reviews, read straight from the cleaned layer.

Aggregates group with partial aggregation, so the hot seller and the
bestseller product are pre-summed on every task before any shuffle. Lookups
that meet the items (categories, orders) are reduced to one row per key first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import exact, money_total
from starmart.functions.missing import null_if_missing
from starmart.functions.timefmt import parse_timestamp, seconds_between, to_day
from starmart.operators.quantiles import exact_percentiles
from starmart.plans.reference_sql import exact_sum, money, nz, with_cleaned


def seller_totals(t_order_items: DataFrame) -> DataFrame:
    """Per seller: item lines, distinct orders, exact sales and freight."""
    return t_order_items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count_distinct("order_id").alias("n_orders"),
        money_total("price").alias("price_total"),
        money_total("freight_value").alias("freight_total"),
    )


def seller_daily_summary(t_order_items: DataFrame, t_orders: DataFrame) -> DataFrame:
    """Per seller and purchase day: item lines and exact sales of existing orders."""
    orders = t_orders.select("order_id", to_day("order_purchase_timestamp").alias("purchase_date"))
    joined = t_order_items.select("order_id", "seller_id", "price").join(orders, "order_id", "inner")
    return joined.groupBy("seller_id", "purchase_date").agg(
        F.count(F.lit(1)).alias("item_rows"),
        money_total("price").alias("price_total"),
    )


def payment_type_totals(t_order_payments: DataFrame) -> DataFrame:
    """Per payment type: payments, orders, exact value and mean installments."""
    return t_order_payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count_distinct("order_id").alias("n_orders"),
        money_total("payment_value").alias("value_total"),
        F.avg(F.col("payment_installments").cast("double")).alias("avg_installments"),
    )


def payment_allocation(t_order_items: DataFrame, t_order_payments: DataFrame) -> DataFrame:
    """Each order's payments by type, split over its products to the cent by price and freight.

    Repeated rows count once. Shares are rounded down to whole cents; the
    cents left over go one each to the products that lost most, ties to the least id. If no product of
    an order has a weight, all weigh the same. Payments of orders without lines keep a null product.
    All arithmetic is on whole cents and weights of up to ten decimals, so nothing is lost.
    """
    paid = t_order_payments.distinct().groupBy("order_id", "payment_type").agg((F.round(F.sum(exact("payment_value")), 2) * 100).cast("decimal(15,0)").alias("cents"))
    line = F.coalesce(exact("price"), F.lit(0)) + F.coalesce(exact("freight_value"), F.lit(0))
    products = t_order_items.distinct().groupBy("order_id", "product_id").agg(F.sum(line).alias("weight"))
    order = Window.partitionBy("order_id")
    weight = F.when(F.max("weight").over(order) == 0, F.lit(1)).otherwise(F.col("weight")).cast("decimal(22,10)")
    products = products.select("order_id", "product_id", weight.alias("weight"))
    products = products.withColumn("total", F.sum("weight").over(order).cast("decimal(22,10)"))

    shares = paid.join(products, "order_id", "left").withColumn("exact_share", F.col("cents") * F.col("weight"))
    shares = shares.withColumns({"whole": F.expr("exact_share div total"), "lost": F.expr("exact_share % total")})
    split = Window.partitionBy("order_id", "payment_type")
    left_over = F.col("cents") - F.sum("whole").over(split)
    place = F.row_number().over(split.orderBy(F.col("lost").desc(), "product_id"))
    cents = F.when(F.col("total").isNull(), F.col("cents")).otherwise(F.col("whole") + F.when(place <= left_over, 1).otherwise(0))
    return shares.select("order_id", "payment_type", "product_id", (cents.cast("decimal(20,2)") / 100).cast("double").alias("amount"))


def payment_reconciliation(t_order_items: DataFrame, t_order_payments: DataFrame) -> DataFrame:
    """Per order: items plus freight against payments, and the difference.

    Both sides are summed per order first; the outer join then meets two
    tables already partitioned by ``order_id``.
    """
    items = t_order_items.groupBy("order_id").agg(
        F.round(
            F.coalesce(F.sum(exact("price")), F.lit(0)) + F.coalesce(F.sum(exact("freight_value")), F.lit(0)), 2
        ).alias("__items")
    )
    payments = t_order_payments.groupBy("order_id").agg(F.round(F.sum(exact("payment_value")), 2).alias("__paid"))
    joined = items.join(payments, "order_id", "full_outer")
    return joined.select(
        "order_id",
        F.col("__items").cast("double").alias("items_total"),
        F.col("__paid").cast("double").alias("payments_total"),
        (F.col("__paid") - F.col("__items")).cast("double").alias("difference"),
    )


def basket_size_distribution(raw_order_items: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """How many orders have one, two, three or more item lines.

    A basket's size is its number of distinct line numbers, so exact repeats
    of a line do not enlarge it.
    """
    items = raw_order_items.select("order_id", "order_item_id", "product_id").join(
        raw_orders.select("order_id"), "order_id", "left_semi"
    )
    baskets = items.groupBy("order_id").agg(
        F.count_distinct("order_item_id").alias("basket_size"),
        F.count_distinct("product_id").alias("__products"),
    )
    return baskets.groupBy(F.col("basket_size").cast("long").alias("basket_size")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.avg(F.col("__products").cast("double")).alias("n_distinct_products_avg"),
    )


def review_score_daily(raw_order_reviews: DataFrame) -> DataFrame:
    """Per day of review creation: reviews, mean score, low and high counts."""
    reviews = raw_order_reviews.distinct()
    day = to_day(parse_timestamp("review_creation_date", "review_creation_date"))
    return reviews.groupBy(day.alias("review_date")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg(F.col("review_score").cast("double")).alias("avg_score"),
        F.count_if(F.col("review_score").isin(1, 2)).alias("low_reviews"),
        F.count_if(F.col("review_score").isin(4, 5)).alias("high_reviews"),
    )


def category_review_scores(
    raw_order_reviews: DataFrame, raw_order_items: DataFrame, dim_product_cat: DataFrame
) -> DataFrame:
    """Mean review score per display category, linking reviews via order items."""
    reviews = raw_order_reviews.select("review_id", "order_id", "review_score").distinct()
    lines = raw_order_items.select("order_id", "product_id").distinct()
    cats = dim_product_cat.select("product_id", "product_cat_name").distinct()
    joined = reviews.join(lines, "order_id", "inner").join(cats, "product_id", "inner")
    return joined.groupBy("product_cat_name").agg(
        F.count_distinct("review_id", "order_id", "product_id").alias("n_pairs"),
        F.count_distinct("order_id").alias("n_orders"),
        F.avg(F.col("review_score").cast("double")).alias("avg_score"),
    ).select("product_cat_name", "n_pairs", "n_orders", "avg_score")


def category_price_percentiles(raw_order_items: DataFrame, dim_product_cat: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of item prices per display category.

    Percentiles interpolate linearly at position (n - 1) * share.
    """
    cats = dim_product_cat.select("product_id", "product_cat_name").distinct()
    priced = raw_order_items.select("product_id", "price").filter(F.col("price").isNotNull())
    # Counted first, so that a bestseller's lines are few rows when they are joined.
    counted = priced.groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("n")).join(cats, "product_id", "inner")
    totals = counted.groupBy("product_cat_name").agg(
        F.sum("n").alias("n_items"), F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )
    percentiles = exact_percentiles(counted, "product_cat_name", "price", {"p50": 0.5, "p90": 0.9}, count="n")
    percentiles = percentiles.withColumnRenamed("product_cat_name", "category")
    return totals.join(percentiles, F.col("product_cat_name").eqNullSafe(F.col("category"))).select(
        "product_cat_name", "n_items", "min_price", "p50", "p90", "max_price"
    )


__all__ = [
    "basket_size_distribution",
    "freight_share_by_state",
    "payment_installment_mix",
    "review_response_times",
    "category_price_percentiles",
    "category_review_scores",
    "payment_reconciliation",
    "payment_type_totals",
    "review_score_daily",
    "seller_category_mix",
    "seller_daily_summary",
    "seller_totals",
]


# Reference SQL (DuckDB, over one view per raw export) --------------------------

SELLER_TOTALS_SQL = with_cleaned(
    f"""SELECT seller_id, CAST(count(*) AS BIGINT) AS item_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
       {money('price')} AS price_total, {money('freight_value')} AS freight_total
FROM t_order_items GROUP BY seller_id"""
)

SELLER_DAILY_SUMMARY_SQL = with_cleaned(
    f"""SELECT i.seller_id, CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
       CAST(count(*) AS BIGINT) AS item_rows, {money('i.price')} AS price_total
FROM t_order_items i JOIN t_orders o ON i.order_id = o.order_id
GROUP BY i.seller_id, CAST(o.order_purchase_timestamp AS DATE)"""
)

PAYMENT_TYPE_TOTALS_SQL = with_cleaned(
    f"""SELECT payment_type, CAST(count(*) AS BIGINT) AS n_payments, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
       {money('payment_value')} AS value_total, avg(CAST(payment_installments AS DOUBLE)) AS avg_installments
FROM t_order_payments GROUP BY payment_type"""
)

PAYMENT_RECONCILIATION_SQL = with_cleaned(
    f"""SELECT coalesce(i.order_id, p.order_id) AS order_id, CAST(i.t AS DOUBLE) AS items_total,
       CAST(p.t AS DOUBLE) AS payments_total, CAST(p.t - i.t AS DOUBLE) AS difference
FROM (SELECT order_id, round(coalesce({exact_sum('price')}, 0) + coalesce({exact_sum('freight_value')}, 0), 2) AS t
      FROM t_order_items GROUP BY order_id) i
FULL OUTER JOIN (SELECT order_id, round({exact_sum('payment_value')}, 2) AS t
                 FROM t_order_payments GROUP BY order_id) p ON i.order_id = p.order_id"""
)

BASKET_SIZE_DISTRIBUTION_SQL = """SELECT CAST(basket_size AS BIGINT) AS basket_size, CAST(count(*) AS BIGINT) AS n_orders,
       avg(CAST(np AS DOUBLE)) AS n_distinct_products_avg
FROM (SELECT order_id, count(DISTINCT order_item_id) AS basket_size, count(DISTINCT product_id) AS np
      FROM raw_order_items i WHERE EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id)
      GROUP BY order_id) b
GROUP BY basket_size"""

REVIEW_SCORE_DAILY_SQL = """SELECT CAST(CAST(review_creation_date AS TIMESTAMP) AS DATE) AS review_date,
       CAST(count(*) AS BIGINT) AS n_reviews, avg(CAST(review_score AS DOUBLE)) AS avg_score,
       CAST(count(*) FILTER (WHERE review_score IN (1, 2)) AS BIGINT) AS low_reviews,
       CAST(count(*) FILTER (WHERE review_score IN (4, 5)) AS BIGINT) AS high_reviews
FROM (SELECT DISTINCT * FROM raw_order_reviews) r
GROUP BY CAST(CAST(review_creation_date AS TIMESTAMP) AS DATE)"""


def payment_installment_mix(t_order_payments: DataFrame) -> DataFrame:
    """Per payment type and number of installments: payments, orders and exact value."""
    return t_order_payments.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count_distinct("order_id").alias("n_orders"),
        money_total("payment_value").alias("value_total"),
    )


def review_response_times(raw_order_reviews: DataFrame) -> DataFrame:
    """Per day of review creation: answered reviews, mean and 90th percentile hours to answer.

    Distinct review rows count once.
    """
    reviews = raw_order_reviews.select("review_id", "order_id", "review_creation_date", "review_answer_timestamp").distinct()
    created = parse_timestamp("review_creation_date", "review_creation_date")
    answered = parse_timestamp(null_if_missing("review_answer_timestamp"), "review_answer_timestamp")
    hours = reviews.select(
        to_day(created).alias("review_date"), (seconds_between(created, answered) / 3600.0).alias("hours")
    ).filter(F.col("hours").isNotNull())
    means = hours.groupBy("review_date").agg(F.count(F.lit(1)).alias("n_answered"), F.avg("hours").alias("avg_hours"))
    return means.join(exact_percentiles(hours, "review_date", "hours", {"p90_hours": 0.9}), "review_date")


PAYMENT_INSTALLMENT_MIX_SQL = with_cleaned(
    f"""SELECT payment_type, payment_installments, CAST(count(*) AS BIGINT) AS n_payments,
       CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders, {money('payment_value')} AS value_total
FROM t_order_payments GROUP BY payment_type, payment_installments"""
)

REVIEW_RESPONSE_TIMES_SQL = f"""SELECT CAST(CAST(review_creation_date AS TIMESTAMP) AS DATE) AS review_date,
       CAST(count(*) AS BIGINT) AS n_answered, avg(h) AS avg_hours, quantile_cont(h, 0.9) AS p90_hours
FROM (SELECT review_creation_date,
             date_diff('second', CAST(review_creation_date AS TIMESTAMP),
                       CAST({nz('review_answer_timestamp')} AS TIMESTAMP)) / 3600.0 AS h
      FROM (SELECT DISTINCT review_id, order_id, review_creation_date, review_answer_timestamp
            FROM raw_order_reviews) r) x
WHERE h IS NOT NULL
GROUP BY CAST(CAST(review_creation_date AS TIMESTAMP) AS DATE)"""


def freight_share_by_state(t_order_items: DataFrame, t_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Per buyer state: orders, exact item value and freight, freight's share, median freight per order.

    Item lines are summed per order first; an order counts once under each
    distinct state of its buyer record.
    """
    per_order = t_order_items.groupBy("order_id").agg(
        F.sum(exact("price")).alias("__items"), F.sum(exact("freight_value")).alias("__freight")
    )
    states = raw_customers.select("customer_id", "customer_state").filter(F.col("customer_state").isNotNull()).distinct()
    orders = t_orders.select("order_id", "customer_id").distinct().join(states, "customer_id", "inner")
    joined = orders.select("order_id", "customer_state").distinct().join(per_order, "order_id", "inner")
    totals = joined.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("__items").alias("__items"),
        F.sum("__freight").alias("__freight"),
    )
    freights = joined.select("customer_state", F.col("__freight").cast("double").alias("freight"))
    freights = exact_percentiles(freights, "customer_state", "freight", {"median_order_freight": 0.5})
    return totals.join(freights, "customer_state", "left").select(
        "customer_state",
        "n_orders",
        F.round("__items", 2).cast("double").alias("items_value"),
        F.round("__freight", 2).cast("double").alias("freight_value"),
        F.try_divide(F.col("__freight").cast("double"), F.col("__items").cast("double")).alias("freight_share"),
        "median_order_freight",
    )


def seller_category_mix(t_order_items: DataFrame, dim_product_cat: DataFrame) -> DataFrame:
    """Per seller and display category: item lines and exact value, and the seller's main category.

    The main category has the most lines (ties: the smaller name); the window
    runs per seller over its categories only.
    """
    cats = dim_product_cat.select("product_id", "product_cat_name").distinct()
    lines = t_order_items.select("seller_id", "product_id", "price").join(cats, "product_id", "inner")
    mix = lines.groupBy("seller_id", "product_cat_name").agg(
        F.count(F.lit(1)).alias("item_rows"), money_total("price").alias("price_total")
    )
    first = F.row_number().over(
        Window.partitionBy("seller_id").orderBy(F.col("item_rows").desc(), F.col("product_cat_name").asc())
    )
    return mix.select("seller_id", "product_cat_name", "item_rows", "price_total", (first == 1).alias("is_main"))


FREIGHT_SHARE_BY_STATE_SQL = with_cleaned(
    f""", per_order AS (
  SELECT order_id, {exact_sum('price')} AS items, {exact_sum('freight_value')} AS freight
  FROM t_order_items GROUP BY order_id),
j AS (
  SELECT DISTINCT o.order_id, s.customer_state, p.items, p.freight
  FROM (SELECT DISTINCT order_id, customer_id FROM t_orders) o
  JOIN (SELECT DISTINCT customer_id, customer_state FROM raw_customers WHERE customer_state IS NOT NULL) s
    ON o.customer_id = s.customer_id
  JOIN per_order p ON p.order_id = o.order_id)
SELECT customer_state, CAST(count(*) AS BIGINT) AS n_orders, CAST(round(sum(items), 2) AS DOUBLE) AS items_value,
       CAST(round(sum(freight), 2) AS DOUBLE) AS freight_value,
       CASE WHEN sum(items) = 0 THEN NULL ELSE CAST(sum(freight) AS DOUBLE) / CAST(sum(items) AS DOUBLE) END
         AS freight_share,
       quantile_cont(CAST(freight AS DOUBLE), 0.5) AS median_order_freight
FROM j GROUP BY customer_state"""
)
