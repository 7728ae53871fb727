"""Cleaning: staged tables to the cleaned layer.

Each cleaner takes one staged table and returns its cleaned form. None of them
deduplicates, trims or fills values; they either drop incomplete rows or
parse timestamp text, and every other column passes through unchanged.
All are narrow transforms: one stage, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.functions.text import display_name
from starmart.functions.timefmt import parse_timestamp
from starmart.operators.relational import drop_incomplete_rows
from starmart.plans.reference_sql import with_cleaned

# The five order milestones, parsed from text.
ORDER_TIMESTAMPS: tuple[str, ...] = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def clean_customers(stg_customers: DataFrame) -> DataFrame:
    """Drop every customer row with a missing value in any column."""
    return drop_incomplete_rows(stg_customers)


def clean_orders(stg_orders: DataFrame) -> DataFrame:
    """Parse the five order timestamps; keep every row, nulls included.

    Unparseable timestamp text fails the job.
    """
    present = [c for c in ORDER_TIMESTAMPS if c in stg_orders.columns]
    return stg_orders.withColumns({c: parse_timestamp(c, c) for c in present})


def clean_order_items(stg_order_items: DataFrame) -> DataFrame:
    """Parse ``shipping_limit_date``; keep every row."""
    return stg_order_items.withColumn(
        "shipping_limit_date", parse_timestamp("shipping_limit_date", "shipping_limit_date")
    )


def clean_order_payments(stg_order_payments: DataFrame) -> DataFrame:
    """Drop every payment row with a missing value (null or NaN) in any column."""
    return drop_incomplete_rows(stg_order_payments)


def clean_products(stg_products: DataFrame) -> DataFrame:
    """Drop every product row with a missing value, including unused measures."""
    return drop_incomplete_rows(stg_products)


def clean_category_names(stg_translation: DataFrame) -> DataFrame:
    """Add ``product_cat_name``: the English name with spaces, title-cased."""
    return stg_translation.withColumn("product_cat_name", display_name("product_category_name_english"))


# Staging table -> (cleaned table, cleaner).
CLEANERS = {
    "stg_customers": ("t_customers", clean_customers),
    "stg_orders": ("t_orders", clean_orders),
    "stg_order_items": ("t_order_items", clean_order_items),
    "stg_order_payments": ("t_order_payments", clean_order_payments),
    "stg_products": ("t_products", clean_products),
    "stg_product_cat_name_translation": ("t_product_cat_name_translation", clean_category_names),
}


# Reference SQL (DuckDB, over one view per raw export) --------------------------

CLEAN_CUSTOMERS_SQL = with_cleaned("SELECT * FROM t_customers")
CLEAN_ORDERS_SQL = with_cleaned("SELECT * FROM t_orders")
CLEAN_ORDER_ITEMS_SQL = with_cleaned("SELECT * FROM t_order_items")
CLEAN_ORDER_PAYMENTS_SQL = with_cleaned("SELECT * FROM t_order_payments")
CLEAN_PRODUCTS_SQL = with_cleaned("SELECT * FROM t_products")
CLEAN_CATEGORY_NAMES_SQL = with_cleaned("SELECT * FROM t_translation")
