"""Reports over the order fact: what were order value and quantity, by day,
month, category, status, buyer and product.

All totals of money are exact decimal sums rounded once to cents. Each
report is a ``groupBy`` with partial aggregation, so a hot key (a bestseller
product, a busy day) is pre-aggregated on every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import exact, money_total, round_money
from starmart.functions.timefmt import date_key, date_of_key, day_start, month_start, padded_month_name, year_text


def _day_columns(date_id_col: str = "date_id"):
    return day_start(date_of_key(F.col(date_id_col)))


def daily_order_summary(fact_orders: DataFrame) -> DataFrame:
    """Order quantity and exact order value per purchase day of the fact.

    ``date`` is the day at midnight, the same value the date dimension holds
    for that ``date_id``. Days without fact rows are absent.
    """
    daily = fact_orders.groupBy(F.col("purchase_date_id").alias("date_id")).agg(
        F.sum("order_quantity").cast("long").alias("order_quantity"),
        money_total("price").alias("price"),
    )
    return daily.select(_day_columns().alias("date"), "date_id", "order_quantity", "price")


def monthly_order_summary(fact_orders: DataFrame) -> DataFrame:
    """Quantity, value and distinct orders per calendar month of purchase.

    Year and padded month name are written as in the date dimension.
    """
    month = month_start(date_of_key("purchase_date_id"))
    monthly = fact_orders.groupBy(month.alias("month_day")).agg(
        F.sum("order_quantity").cast("long").alias("order_quantity"),
        money_total("price").alias("price"),
        F.count_distinct("order_id").alias("n_orders"),
    )
    return monthly.select(
        year_text("month_day").alias("year"),
        padded_month_name("month_day").alias("month"),
        F.col("month_day").cast("timestamp_ntz").alias("month_start"),
        "order_quantity",
        "price",
        "n_orders",
    )


def _distinct_pairs(df: DataFrame, key: str, attr: str) -> DataFrame:
    return df.select(key, attr).distinct()


def category_daily_summary(fact_orders: DataFrame, dim_product_cat: DataFrame) -> DataFrame:
    """Quantity and value per purchase day and display category.

    A fact row counts once under each distinct display category of its product.
    """
    cats = _distinct_pairs(dim_product_cat, "product_id", "product_cat_name")
    joined = fact_orders.join(cats, "product_id", "inner")
    return joined.groupBy(F.col("purchase_date_id").alias("date_id"), "product_cat_name").agg(
        F.sum("order_quantity").cast("long").alias("order_quantity"),
        money_total("price").alias("price"),
    )


def category_totals(fact_orders: DataFrame, dim_product_cat: DataFrame) -> DataFrame:
    """Whole-period quantity, value, orders and products per display category."""
    cats = _distinct_pairs(dim_product_cat, "product_id", "product_cat_name")
    joined = fact_orders.join(cats, "product_id", "inner")
    return joined.groupBy("product_cat_name").agg(
        F.sum("order_quantity").cast("long").alias("order_quantity"),
        money_total("price").alias("price"),
        F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct("product_id").alias("n_products"),
    )


def status_daily_summary(fact_orders: DataFrame, dim_status_order: DataFrame) -> DataFrame:
    """Quantity and value per purchase day and order status text."""
    status = dim_status_order.select("order_status_id", "order_status")
    joined = fact_orders.join(status, "order_status_id", "inner")
    return joined.groupBy(F.col("purchase_date_id").alias("date_id"), "order_status").agg(
        F.sum("order_quantity").cast("long").alias("order_quantity"),
        money_total("price").alias("price"),
    )


def customer_state_summary(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Distinct orders, quantity and value per buyer state."""
    states = _distinct_pairs(dim_customers, "customer_id", "customer_state")
    joined = fact_orders.join(states, "customer_id", "inner")
    return joined.groupBy("customer_state").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("order_quantity").cast("long").alias("order_quantity"),
        money_total("price").alias("price"),
    )


def buyer_totals(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per person: distinct orders, quantity, value, first and last day key."""
    persons = _distinct_pairs(dim_customers, "customer_id", "customer_unique_id")
    joined = fact_orders.join(persons, "customer_id", "inner")
    return joined.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("order_quantity").cast("long").alias("order_quantity"),
        money_total("price").alias("price"),
        F.min("purchase_date_id").alias("first_date_id"),
        F.max("purchase_date_id").alias("last_date_id"),
    )


def product_sales_totals(fact_orders: DataFrame) -> DataFrame:
    """Per product: distinct orders, quantity, value, first and last day key.

    The bestseller's rows are pre-aggregated on every task, so its group is
    no heavier to finish than any other.
    """
    return fact_orders.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("order_quantity").cast("long").alias("order_quantity"),
        money_total("price").alias("price"),
        F.min("purchase_date_id").alias("first_date_id"),
        F.max("purchase_date_id").alias("last_date_id"),
    )


# Buckets each day's products are spread over before the final ranking.
TOP_K_BUCKETS = 64


def top_products_by_day(fact_orders: DataFrame, k: int = 10, buckets: int = TOP_K_BUCKETS) -> DataFrame:
    """For each purchase day, the ``k`` products with the highest value.

    Fact rows are first reduced to one row per (day, product). The ranking
    then runs in two steps so no single task holds all products of a busy
    day: products are spread over ``buckets`` hash buckets per day and the
    best ``k`` of each bucket survive; the final rank runs over at most
    ``k * buckets`` rows per day. Ties go to the smaller product id.
    """
    per_product = fact_orders.groupBy(F.col("purchase_date_id").alias("date_id"), "product_id").agg(
        money_total("price").alias("price"),
        F.sum("order_quantity").cast("long").alias("order_quantity"),
    )
    order = [F.col("price").desc_nulls_last(), F.col("product_id").asc()]
    bucket = F.pmod(F.xxhash64("product_id"), F.lit(buckets))
    local = Window.partitionBy("date_id", "__bucket").orderBy(*order)
    survivors = (
        per_product.withColumn("__bucket", bucket)
        .withColumn("__local_rank", F.row_number().over(local))
        .filter(F.col("__local_rank") <= k)
    )
    final = Window.partitionBy("date_id").orderBy(*order)
    ranked = survivors.withColumn("rank_in_day", F.row_number().over(final).cast("int")).filter(
        F.col("rank_in_day") <= k
    )
    return ranked.select("date_id", "rank_in_day", "product_id", "price", "order_quantity")


def cumulative_daily_summary(daily: DataFrame) -> DataFrame:
    """Daily summary with running totals from the first day.

    The running window has no partition key: it runs over the daily rows,
    one per calendar day, a size fixed by the calendar rather than the data.
    """
    upto = Window.orderBy("date_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "date_id",
        "order_quantity",
        "price",
        F.sum("order_quantity").over(upto).cast("long").alias("cum_quantity"),
        F.sum(exact("price")).over(upto).cast("double").alias("cum_price"),
    )


def rolling_7day_summary(daily: DataFrame) -> DataFrame:
    """Per summary day, totals over that day and the six calendar days before.

    The frame is a range over the day number, so missing days count as zero
    rather than stretching the window over seven summary rows.
    """
    day_number = F.unix_date(date_of_key(F.col("date_id")))
    week = Window.orderBy(day_number).rangeBetween(-6, 0)
    return daily.select(
        "date_id",
        F.sum("order_quantity").over(week).cast("long").alias("quantity_7d"),
        F.sum(exact("price")).over(week).cast("double").alias("price_7d"),
        F.count(F.lit(1)).over(week).cast("int").alias("days_with_orders"),
    )


def dense_daily_summary(daily: DataFrame) -> DataFrame:
    """Daily summary over an unbroken calendar; days without orders are zero.

    Each summary day is followed by the days up to the next one, so the
    summary is computed once. The window runs over one row per calendar day.
    """
    day = date_of_key(F.col("date_id"))
    until = F.coalesce(F.date_sub(F.lead("day").over(Window.orderBy("day")), 1), F.col("day"))
    rows = daily.select(day.alias("day"), "order_quantity", "price").withColumn("until", until)
    dense = rows.withColumn("each_day", F.explode(F.sequence("day", "until")))
    has = F.col("each_day") == F.col("day")
    return dense.select(
        day_start("each_day").alias("date"),
        date_key("each_day").alias("date_id"),
        F.when(has, F.col("order_quantity")).otherwise(F.lit(0)).cast("long").alias("order_quantity"),
        F.when(has, F.col("price")).otherwise(F.lit(0.0)).alias("price"),
        has.alias("has_orders"),
    )


def unusual_order_days(dense_daily: DataFrame, weeks: int = 8, times: int = 5) -> DataFrame:
    """Days whose quantity or value departs from the same weekday of the weeks before.

    Usual is the median of those days, the spread the median distance from it. A day is unusual
    if it lies more than ``times`` the spread away. Days without so many weeks before them are left
    out; a missing price counts as 0. Amounts are compared in whole cents, of which halves and quarters are
    exact. The window runs over one row per calendar day.
    """
    by_day = Window.orderBy("date_id")

    def median(values: Column) -> Column:
        ordered = F.array_sort(values)
        return (ordered[(weeks - 1) // 2] + ordered[weeks // 2]) / 2

    cents = F.round(exact(F.coalesce("price", F.lit(0.0))) * 100).cast("double")
    rows = dense_daily.select("date_id", "order_quantity", F.coalesce("price", F.lit(0.0)).alias("price"), F.col("order_quantity").cast("double").alias("of_quantity"), cents.alias("of_price"))
    rows = rows.withColumns({f"past_{name}": F.array(*(F.lag(f"of_{name}", 7 * week).over(by_day) for week in range(1, weeks + 1))) for name in ("quantity", "price")})
    rows = rows.where(F.col("past_price")[weeks - 1].isNotNull())
    found = []
    for name, unit in (("quantity", 1), ("price", 100)):
        rows = rows.withColumn("usual", median(F.col(f"past_{name}")))
        rows = rows.withColumn("spread", median(F.transform(f"past_{name}", lambda value: F.abs(value - F.col("usual")))))
        found += [f"usual_{name}", f"{name}_spread", f"unusual_{name}"]
        unusual = F.abs(F.col(f"of_{name}") - F.col("usual")) > F.col("spread") * times
        rows = rows.withColumns(dict(zip(found[-3:], (F.col("usual") / unit, F.col("spread") / unit, unusual))))
    return rows.select("date_id", "order_quantity", "price", *found)


def category_monthly_growth(fact_orders: DataFrame, dim_product_cat: DataFrame) -> DataFrame:
    """Per display category and purchase month: value, the previous month's, and the change.

    The previous month is the latest earlier month in which the category had
    fact rows. The window runs per category over its months only.
    """
    cats = _distinct_pairs(dim_product_cat, "product_id", "product_cat_name")
    joined = fact_orders.join(cats, "product_id", "inner")
    monthly = joined.groupBy("product_cat_name", (F.col("purchase_date_id") / 100).cast("int").alias("month")).agg(
        F.sum(exact("price")).alias("__value"),
        F.sum("order_quantity").cast("long").alias("order_quantity"),
    )
    previous = F.lag("__value").over(Window.partitionBy("product_cat_name").orderBy("month"))
    return monthly.select(
        "product_cat_name",
        "month",
        "order_quantity",
        F.round("__value", 2).cast("double").alias("price"),
        F.round(previous, 2).cast("double").alias("previous_price"),
        F.round(F.col("__value") - previous, 2).cast("double").alias("change"),
    )


def order_cube(fact_orders: DataFrame, dim_product_cat: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Quantity, value and distinct orders per month, display category and buyer state, with all subtotals.

    A null in one of the three columns stands for all its values. A fact row
    counts under every distinct category of its product and state of its
    customer, but once in each subtotal over them.

    An order's rows are brought together before they are spread over the subtotals.
    Each order is then counted where it is, and only sums per combination are shuffled.
    """
    values = lambda dim, key, value: dim.groupBy(key).agg(F.collect_set(value).alias(value))
    rows = fact_orders.join(values(dim_product_cat, "product_id", "product_cat_name"), "product_id", "left")
    rows = rows.join(values(dim_customers, "customer_id", "customer_state"), "customer_id", "left")
    rows = rows.repartition("order_id")
    month = month_start(date_of_key("purchase_date_id"))
    # Each value and, once, null for all of them.
    or_all = lambda found: F.explode(F.concat(F.coalesce(found, F.array().cast("array<string>")), F.array(F.lit(None).cast("string"))))
    rows = rows.withColumn("purchase_month", F.explode(F.array(month, F.lit(None).cast("date"))))
    rows = rows.withColumn("product_cat_name", or_all(F.col("product_cat_name")))
    rows = rows.withColumn("customer_state", or_all(F.col("customer_state")))
    combination = ("purchase_month", "product_cat_name", "customer_state")
    orders = rows.groupBy("order_id", *combination).agg(F.sum("order_quantity").alias("order_quantity"), F.sum(exact("price")).alias("price"))
    return orders.groupBy(*combination).agg(
        F.sum("order_quantity").cast("long").alias("order_quantity"),
        round_money(F.sum("price")).alias("price"),
        F.count("order_id").alias("n_orders"),
    )


# Days forecast at a time, whole weeks, and the weeks of history that a forecast averages.
FORECAST_DAYS = 28
FORECAST_WEEKS = 8


def daily_order_forecast(dense_daily: DataFrame) -> DataFrame:
    """Expected quantity and value for the coming four weeks, and for the last four known ones as a test.

    A day's forecast is the mean of its weekday over the eight weeks before the
    forecast period, so forecasts of known days never look at those days.
    ``dense_daily`` has a row for every calendar day, and all steps work on
    such rows alone.
    """
    day = F.col("date").cast("date")
    back = F.date_diff(F.max(day).over(Window.partitionBy()), day)
    history = dense_daily.select(day.alias("day"), "order_quantity", "price", back.alias("back"))
    history = history.withColumn("weekday", F.dayofweek("day"))

    def usual(first: int) -> DataFrame:
        weeks = history.where(F.col("back").between(first, first + 7 * FORECAST_WEEKS - 1))
        means = (F.coalesce(F.avg(c), F.lit(0.0)).alias(f"forecast_{n}") for c, n in (("order_quantity", "quantity"), ("price", "price")))
        return weeks.groupBy("weekday").agg(*means)

    last = history.where(F.col("back") < FORECAST_DAYS)
    # The coming days fall on the same weekdays as the last ones.
    coming = last.select(
        F.date_add("day", FORECAST_DAYS).alias("day"),
        F.lit(None).cast("long").alias("order_quantity"),
        F.lit(None).cast("double").alias("price"),
        "weekday",
    )
    known = last.select("day", "order_quantity", "price", "weekday").join(usual(FORECAST_DAYS), "weekday", "left")
    return known.unionByName(coming.join(usual(0), "weekday", "left")).select(
        day_start("day").alias("date"),
        "order_quantity",
        "price",
        F.greatest("forecast_quantity", F.lit(0.0)).alias("forecast_quantity"),
        F.greatest("forecast_price", F.lit(0.0)).alias("forecast_price"),
    )
