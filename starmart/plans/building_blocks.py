"""The mart's building blocks, one job each, run over the raw exports.

Every source, sink, operator and column function the mart is made of can be
run on its own here, on the exports of a source folder, so each can be
checked in isolation against a plain SQL statement of what it does.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import money, text, timefmt
from starmart.operators import relational as ops
from starmart.plans.context import Mart
from starmart.plans.reference_sql import exact_sum as exact_sum_sql
from starmart.plans.reference_sql import money as money_sql
from starmart.plans.reference_sql import nz, title_case_sql, with_cleaned
from starmart.session import new_work_dir
from starmart.sources.csv import read_csv, write_csv
from starmart.sources.raw import read_raw
from starmart.sources.staging import stage
from starmart.sources.store import LayerStore


def _mart(spark: SparkSession, source_dir: str) -> Mart:
    return Mart.from_folder(spark, source_dir)


# Sources and sinks -----------------------------------------------------------------


def csv_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers written as a headered CSV folder and read back, staged."""
    path = new_work_dir(spark, "csv-scan")
    write_csv(read_raw(spark, source_dir, "raw_customers"), path)
    return read_csv(spark, path)


def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders written to a layer table and read back whole."""
    store = LayerStore(spark, new_work_dir(spark, "table-scan"))
    store.replace(stage(read_raw(spark, source_dir, "raw_orders")), "stg", "stg_orders")
    return store.read("stg", "stg_orders")


def sql_query_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """A SQL query over a cleaned table registered as a view: the largest payment of each type, in how many installments."""
    m = _mart(spark, source_dir)
    suffix = uuid.uuid4().hex[:8]
    view = f"t_order_payments_{suffix}"
    m.payments.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT payment_type, max(payment_value) AS largest, max_by(payment_installments, "
        f"struct(payment_value, payment_installments)) AS installments FROM {view} GROUP BY payment_type"
    )


def sink_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers written twice with replace: the table holds one copy."""
    store = LayerStore(spark, new_work_dir(spark, "sink-replace"))
    sellers = stage(read_raw(spark, source_dir, "raw_sellers"))
    store.replace(sellers, "stg", "stg_sellers")
    store.replace(sellers, "stg", "stg_sellers")
    return store.read("stg", "stg_sellers")


def sink_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers appended twice (creating the table first): two copies of each row."""
    store = LayerStore(spark, new_work_dir(spark, "sink-append"))
    sellers = stage(read_raw(spark, source_dir, "raw_sellers"))
    store.append(sellers, "stg", "stg_sellers")
    store.append(sellers, "stg", "stg_sellers")
    return store.read("stg", "stg_sellers")


# Projections and filters ---------------------------------------------------------------


def project_alias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item lines with columns picked, ordered and renamed."""
    items = _mart(spark, source_dir).order_items
    return items.select(
        F.col("order_id"), F.col("product_id").alias("product"), F.col("price").alias("item_price")
    )


def derive_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item lines with the shipping limit replaced by its day and a line total added."""
    items = _mart(spark, source_dir).order_items
    return items.withColumns(
        {
            "shipping_limit_date": timefmt.to_day("shipping_limit_date"),
            "line_total": money.round_money(money.exact("price") + money.exact("freight_value")),
        }
    )


def drop_incomplete_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged products without the rows that miss any value."""
    return ops.drop_incomplete_rows(_mart(spark, source_dir).staged("raw_products"))


def derived_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per status, counted over a derived table of distinct (order, status)."""
    pairs = _mart(spark, source_dir).orders.select("order_id", "order_status").distinct().alias("s")
    return pairs.groupBy(F.col("s.order_status")).agg(F.count(F.lit(1)).alias("n_orders"))


# Joins --------------------------------------------------------------------------------------


def join_inner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders joined to their item lines, one to many."""
    m = _mart(spark, source_dir)
    orders = m.orders.select("order_id", "order_purchase_timestamp")
    return orders.join(m.order_items.select("order_id", "product_id", "price"), "order_id", "inner")


def join_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with the display name of their category; untranslated ones drop."""
    m = _mart(spark, source_dir)
    names = m.category_names.select("product_category_name", "product_cat_name")
    products = m.products.select("product_id", "product_category_name")
    return ops.lookup_join(products, names, "product_category_name").select(
        "product_id", "product_cat_name"
    )


def join_on_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with the date-dimension key of their purchase day."""
    m = _mart(spark, source_dir)
    orders = m.orders.select("order_id", "order_purchase_timestamp")
    return ops.join_on_day(orders, "order_purchase_timestamp", m.dim_date).select("order_id", "date_id")


def join_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item lines joined to their order and all four dimensions, before grouping."""
    m = _mart(spark, source_dir)
    orders = (
        m.orders.select("order_id", "customer_id", "order_status", timefmt.to_day("order_purchase_timestamp").alias("day"))
        .join(F.broadcast(m.dim_status_order), "order_status", "inner")
        .join(m.dim_date.select(F.to_date("date").alias("day"), "date_id"), "day", "inner")
        .join(m.customers.select("customer_id"), "customer_id", "inner")
    )
    items = m.order_items.select("order_id", "product_id", "price").join(
        m.dim_product_cat.select("product_id"), "product_id", "inner"
    )
    return orders.join(items, "order_id", "inner").select(
        "order_id", "product_id", "order_status_id", "date_id", "customer_id", "price"
    )


def join_existence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct purchase days of orders that have at least one item line."""
    m = _mart(spark, source_dir)
    with_items = ops.join_existence(m.orders, m.order_items.select("order_id"), "order_id")
    return with_items.select(timefmt.to_day("order_purchase_timestamp").alias("day")).distinct()


# Aggregations, windows, sorts and set operations ------------------------------------------


def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw orders without repeated rows."""
    return read_raw(spark, source_dir, "raw_orders").distinct()


def group_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item lines counted per order, product and seller."""
    items = _mart(spark, source_dir).order_items
    return items.groupBy("order_id", "product_id", "seller_id").agg(F.count("order_id").alias("n_lines"))


def group_sum_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact decimal sum of item prices per order; null when every price is null."""
    items = _mart(spark, source_dir).order_items
    return items.groupBy("order_id").agg(money.exact_sum("price").alias("price_sum"))


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct statuses numbered in collation order, null last."""
    return _mart(spark, source_dir).dim_status_order


def sort_desc(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension, newest day first."""
    return ops.sort_desc(_mart(spark, source_dir).dim_date, "date")


def union_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipping-limit days and purchase days of joined rows, without repeats."""
    m = _mart(spark, source_dir)
    joined = m.orders.join(m.order_items, "order_id", "inner")
    shipping = joined.select(timefmt.to_day("shipping_limit_date").alias("day"))
    purchase = joined.select(timefmt.to_day("order_purchase_timestamp").alias("day"))
    return ops.union_distinct(shipping, purchase)


# Column functions --------------------------------------------------------------------------


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir).orders


def parse_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids with their purchase time parsed from text."""
    return _orders(spark, source_dir).select("order_id", "order_purchase_timestamp")


def timestamp_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids with the calendar day of their purchase."""
    return _orders(spark, source_dir).select("order_id", timefmt.to_day("order_purchase_timestamp").alias("purchase_day"))


def date_to_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids with the midnight of their purchase day."""
    return _orders(spark, source_dir).select("order_id", timefmt.day_start("order_purchase_timestamp").alias("purchase_day"))


def format_date_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids with the yyyymmdd key of their purchase day."""
    return _orders(spark, source_dir).select("order_id", timefmt.date_key(timefmt.to_day("order_purchase_timestamp")).alias("date_id"))


def format_month_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids with the padded English month name of their purchase."""
    return _orders(spark, source_dir).select("order_id", timefmt.padded_month_name("order_purchase_timestamp").alias("month"))


def format_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids with the four-digit year of their purchase, as text."""
    return _orders(spark, source_dir).select("order_id", timefmt.year_text("order_purchase_timestamp").alias("year"))


def cast_bigint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day keys as text cast to bigint, failing on a null."""
    keys = format_date_key(spark, source_dir).select("order_id", F.col("date_id").cast("string").alias("key"))
    return keys.select("order_id", timefmt.require_not_null(F.col("key"), "null day key").cast("long").alias("date_id"))


def _names(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir).text_staged("raw_category_translation")


def replace_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    """English category names with every underscore replaced by a space."""
    names = _names(spark, source_dir)
    return names.select(
        "product_category_name", text.replace_literal("product_category_name_english", "_", " ").alias("name")
    )


def title_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """English category names title-cased word by word."""
    names = _names(spark, source_dir)
    return names.select("product_category_name", text.title_case("product_category_name_english").alias("name"))


def cast_decimal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item prices as exact decimals."""
    items = _mart(spark, source_dir).order_items
    return items.select("order_id", "order_item_id", F.col("price").cast(money.MONEY_DECIMAL).alias("price"))


def round_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order, the exact price total rounded to cents, halves away from zero."""
    items = _mart(spark, source_dir).order_items
    return items.groupBy("order_id").agg(money.round_money(money.exact_sum("price")).alias("price"))


# Reference SQL (DuckDB, over one view per raw export) --------------------------

_STAGED_SELLERS = (
    f"SELECT {nz('seller_id')} AS seller_id, CAST({nz('seller_zip_code_prefix')} AS BIGINT) AS seller_zip_code_prefix, "
    f"{nz('seller_city')} AS seller_city, {nz('seller_state')} AS seller_state FROM raw_sellers"
)

BUILDING_BLOCK_SQL: dict[str, str] = {
    "csv_scan": with_cleaned("SELECT * FROM stg_customers"),
    "table_scan": with_cleaned("SELECT * FROM stg_orders"),
    "sink_replace": _STAGED_SELLERS,
    "sink_append": f"{_STAGED_SELLERS} UNION ALL {_STAGED_SELLERS}",
    "project_alias": with_cleaned("SELECT order_id, product_id AS product, price AS item_price FROM t_order_items"),
    "derive_column": with_cleaned(
        "SELECT order_id, order_item_id, product_id, seller_id, CAST(shipping_limit_date AS DATE) AS shipping_limit_date, "
        "price, freight_value, CAST(round(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,15)) "
        "+ CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(38,15)), 2) AS DOUBLE) AS line_total FROM t_order_items"
    ),
    "drop_incomplete_rows": with_cleaned("SELECT * FROM t_products"),
    "derived_table": with_cleaned(
        "SELECT order_status, CAST(count(*) AS BIGINT) AS n_orders "
        "FROM (SELECT DISTINCT order_id, order_status FROM t_orders) s GROUP BY order_status"
    ),
    "distinct_rows": "SELECT DISTINCT * FROM raw_orders",
    "group_count": with_cleaned(
        "SELECT order_id, product_id, seller_id, CAST(count(order_id) AS BIGINT) AS n_lines "
        "FROM t_order_items GROUP BY order_id, product_id, seller_id"
    ),
    "group_sum_exact": with_cleaned(
        f"SELECT order_id, {exact_sum_sql('price')} AS price_sum FROM t_order_items GROUP BY order_id"
    ),
    "parse_timestamp": with_cleaned("SELECT order_id, order_purchase_timestamp FROM t_orders"),
    "timestamp_to_date": with_cleaned(
        "SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS purchase_day FROM t_orders"
    ),
    "date_to_timestamp": with_cleaned(
        "SELECT order_id, CAST(CAST(order_purchase_timestamp AS DATE) AS TIMESTAMP) AS purchase_day FROM t_orders"
    ),
    "format_date_key": with_cleaned(
        "SELECT order_id, CAST(strftime(CAST(order_purchase_timestamp AS DATE), '%Y%m%d') AS BIGINT) AS date_id "
        "FROM t_orders"
    ),
    "format_month_name": with_cleaned(
        "SELECT order_id, rpad(strftime(order_purchase_timestamp, '%B'), 9, ' ') AS month FROM t_orders"
    ),
    "format_year": with_cleaned("SELECT order_id, strftime(order_purchase_timestamp, '%Y') AS year FROM t_orders"),
    "cast_bigint": with_cleaned(
        "SELECT order_id, CAST(strftime(CAST(order_purchase_timestamp AS DATE), '%Y%m%d') AS BIGINT) AS date_id "
        "FROM t_orders"
    ),
    "replace_literal": (
        f"SELECT {nz('product_category_name')} AS product_category_name, "
        f"replace({nz('product_category_name_english')}, '_', ' ') AS name FROM raw_category_translation"
    ),
    "title_case": (
        f"SELECT {nz('product_category_name')} AS product_category_name, "
        f"{title_case_sql(nz('product_category_name_english'))} AS name FROM raw_category_translation"
    ),
    "cast_decimal": with_cleaned(
        "SELECT order_id, order_item_id, CAST(CAST(price AS VARCHAR) AS DECIMAL(38,15)) AS price FROM t_order_items"
    ),
    "round_money": with_cleaned(f"SELECT order_id, {money_sql('price')} AS price FROM t_order_items GROUP BY order_id"),
}
