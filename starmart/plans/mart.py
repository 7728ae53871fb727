"""The star schema: date, product category, status and customer dimensions
around the order fact.

Builders take cleaned tables (and dimensions) as DataFrames and return lazy
DataFrames; nothing here reads or writes storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import money_total
from starmart.functions.timefmt import date_key, day_start, padded_month_name, require_not_null, to_day, year_text
from starmart.operators.relational import lookup_join, spread, surrogate_key


def build_dim_date(t_orders: DataFrame, t_order_items: DataFrame) -> DataFrame:
    """Sparse date dimension: purchase and shipping-limit days of joined rows.

    Orders are joined to their items once; both days of every joined row are
    collected and de-duplicated in one aggregate (partial aggregation leaves
    at most one row per day and task before the shuffle). A null day fails
    the job. No gap days are filled.
    """
    orders = t_orders.select("order_id", "order_purchase_timestamp")
    items = t_order_items.select("order_id", "shipping_limit_date")
    joined = orders.join(items, "order_id", "inner")
    days = joined.select(
        F.explode(
            F.array(
                require_not_null(to_day("order_purchase_timestamp"), "dim_date: null purchase day on a joined row"),
                require_not_null(to_day("shipping_limit_date"), "dim_date: null shipping-limit day on a joined row"),
            )
        ).alias("day")
    ).distinct()
    return days.select(
        day_start("day").alias("date"),
        date_key("day").alias("date_id"),
        padded_month_name("day").alias("month"),
        year_text("day").alias("year"),
    )


def build_dim_product_cat(t_products: DataFrame, t_translation: DataFrame) -> DataFrame:
    """Each cleaned product with its display category; untranslated ones drop.

    The translation table is a small reference list; Spark broadcasts it on
    its measured size, so products are not shuffled for this join.
    """
    names = t_translation.select("product_category_name", "product_cat_name")
    products = t_products.select("product_id", "product_category_name")
    return lookup_join(products, names, "product_category_name").select("product_id", "product_cat_name")


def build_dim_status_order(t_orders: DataFrame) -> DataFrame:
    """Distinct order statuses numbered from 1 in collation order, null last."""
    return surrogate_key(t_orders, "order_status", "order_status_id")


def build_dim_customers(t_customers: DataFrame) -> DataFrame:
    """The cleaned customers, unchanged."""
    return t_customers


def build_fact_orders(
    t_orders: DataFrame,
    t_order_items: DataFrame,
    dim_status_order: DataFrame,
    dim_product_cat: DataFrame,
    dim_customers: DataFrame,
    partition_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Order fact: per order and product, item rows and exact total price.

    Rows are orders joined to their items, their status key, their product's
    category row and their customer row (all inner joins, so a duplicate key
    multiplies the measures, as in the star schema's definition).

    The purchase-day key is the day's yyyymmdd number, the same key the date
    dimension holds. Every joined row's purchase day is in the date dimension
    by construction (it is built from the same order-item join), so the key
    is derived here instead of looked up, which spares the plan the second
    orders-items join the date dimension needs.

    An order without a purchase day matches no date and drops out.

    Join order keeps shuffles low at scale: orders meet the status keys and the
    customers first. The status keys come out of one task, so they are small
    enough to broadcast, and orders are not shuffled on their few statuses; items meet the product dimension; the
    two sides then join on ``order_id`` last, and the final aggregate groups on
    keys that include ``order_id``, so it reuses that partitioning instead of
    shuffling again.

    ``partition_cols`` are columns both orders and items carry (such as a
    storage month); orders then meet only the items of the same partition,
    and the columns are kept at the end of the output.
    """
    status = dim_status_order.select("order_status", "order_status_id")
    customers = dim_customers.select("customer_id")
    products = dim_product_cat.select("product_id")
    keys = ["order_id", *partition_cols]
    orders = (
        t_orders.select(
            *keys,
            "customer_id",
            "order_status",
            to_day("order_purchase_timestamp").alias("purchase_day"),
        )
        .where(F.col("purchase_day").isNotNull())
        .join(F.broadcast(status), "order_status", "inner")
        .join(customers, "customer_id", "inner")
        .select(*keys, "customer_id", "order_status_id", date_key("purchase_day").alias("purchase_date_id"))
    )
    items = t_order_items.select(*keys, "product_id", "price").join(products, "product_id", "inner")
    # A month's items are few enough for the tasks that adaptive execution makes of them.
    joined = orders.join(items if partition_cols else spread(items, *keys), keys, "inner")
    fact = joined.groupBy(
        "order_id", "order_status_id", "purchase_date_id", "product_id", "customer_id", *partition_cols
    ).agg(
        F.count("order_id").alias("order_quantity"),
        money_total("price").alias("price"),
    )
    return fact.select(
        "order_id",
        "order_quantity",
        "price",
        "order_status_id",
        "purchase_date_id",
        "product_id",
        "customer_id",
        *partition_cols,
    )
