"""Reference SQL (DuckDB dialect) for the cleaned layer.

These common table expressions restate, in plain SQL over the raw exports
(one view per raw dataset), what the Spark builders compute. Query modules
prepend them to their own reference SQL, and the tests run both and compare.
Staged types are those the inference gives the exports: zip prefixes become
bigint, every other text column stays text.
"""

from __future__ import annotations

from starmart.functions.missing import MISSING_TOKENS


def _tokens_sql() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


TOKENS = _tokens_sql()


def nz(col: str) -> str:
    """SQL for a text column with missing tokens mapped to null."""
    return f"(CASE WHEN {col} IN ({TOKENS}) THEN NULL ELSE {col} END)"


def ts(col: str) -> str:
    """SQL parsing a text timestamp column (fails on bad text)."""
    return f"CAST({nz(col)} AS TIMESTAMP)"


def exact_sum(col: str) -> str:
    """SQL for an exact decimal sum of a double column."""
    return f"sum(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,15)))"


def money(col: str) -> str:
    """SQL for an exact sum rounded to cents, as double."""
    return f"CAST(round({exact_sum(col)}, 2) AS DOUBLE)"


STAGED_CTES = f"""
stg_customers AS (
  SELECT {nz('customer_id')} AS customer_id, {nz('customer_unique_id')} AS customer_unique_id,
         CAST({nz('customer_zip_code_prefix')} AS BIGINT) AS customer_zip_code_prefix,
         {nz('customer_city')} AS customer_city, {nz('customer_state')} AS customer_state
  FROM raw_customers),
stg_orders AS (
  SELECT {nz('order_id')} AS order_id, {nz('customer_id')} AS customer_id, {nz('order_status')} AS order_status,
         {nz('order_purchase_timestamp')} AS order_purchase_timestamp, {nz('order_approved_at')} AS order_approved_at,
         {nz('order_delivered_carrier_date')} AS order_delivered_carrier_date,
         {nz('order_delivered_customer_date')} AS order_delivered_customer_date,
         {nz('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM raw_orders),
stg_order_items AS (
  SELECT {nz('order_id')} AS order_id, order_item_id, {nz('product_id')} AS product_id, {nz('seller_id')} AS seller_id,
         {nz('shipping_limit_date')} AS shipping_limit_date, price, freight_value
  FROM raw_order_items),
stg_order_payments AS (
  SELECT {nz('order_id')} AS order_id, payment_sequential, {nz('payment_type')} AS payment_type,
         payment_installments, payment_value
  FROM raw_order_payments),
stg_products AS (
  SELECT {nz('product_id')} AS product_id, {nz('product_category_name')} AS product_category_name,
         product_name_length, product_description_length, product_photos_qty,
         product_weight_g, product_length_cm, product_height_cm, product_width_cm
  FROM raw_products),
stg_translation AS (
  SELECT {nz('product_category_name')} AS product_category_name,
         {nz('product_category_name_english')} AS product_category_name_english
  FROM raw_category_translation)"""

CLEANED_CTES = f"""{STAGED_CTES},
t_customers AS (
  SELECT * FROM stg_customers
  WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL AND customer_zip_code_prefix IS NOT NULL
    AND customer_city IS NOT NULL AND customer_state IS NOT NULL),
t_orders AS (
  SELECT order_id, customer_id, order_status,
         CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_timestamp,
         CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
         CAST(order_delivered_carrier_date AS TIMESTAMP) AS order_delivered_carrier_date,
         CAST(order_delivered_customer_date AS TIMESTAMP) AS order_delivered_customer_date,
         CAST(order_estimated_delivery_date AS TIMESTAMP) AS order_estimated_delivery_date
  FROM stg_orders),
t_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, CAST(shipping_limit_date AS TIMESTAMP) AS shipping_limit_date,
         price, freight_value
  FROM stg_order_items),
t_order_payments AS (
  SELECT * FROM stg_order_payments
  WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL AND payment_type IS NOT NULL
    AND payment_installments IS NOT NULL AND payment_value IS NOT NULL AND NOT isnan(payment_value)),
t_products AS (
  SELECT * FROM stg_products
  WHERE product_id IS NOT NULL AND product_category_name IS NOT NULL AND product_name_length IS NOT NULL
    AND product_description_length IS NOT NULL AND product_photos_qty IS NOT NULL
    AND product_weight_g IS NOT NULL AND NOT isnan(product_weight_g)
    AND product_length_cm IS NOT NULL AND NOT isnan(product_length_cm)
    AND product_height_cm IS NOT NULL AND NOT isnan(product_height_cm)
    AND product_width_cm IS NOT NULL AND NOT isnan(product_width_cm)),
t_translation AS (
  SELECT product_category_name, product_category_name_english,
         CASE WHEN product_category_name_english IS NULL THEN NULL ELSE array_to_string(list_transform(
           regexp_extract_all(replace(product_category_name_english, '_', ' '),
                              '([\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]+|[^\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]+)'),
           lambda x: upper(x[1]) || lower(x[2:])), '') END AS product_cat_name
  FROM stg_translation)"""

def with_cleaned(select_sql: str) -> str:
    """Reference SQL: the cleaned layer's CTEs followed by ``select_sql``."""
    return f"WITH {CLEANED_CTES}\n{select_sql}"


# Column names and types of the raw exports, in file order.
RAW_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "raw_customers": [
        ("customer_id", "string"),
        ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "string"),
        ("customer_city", "string"),
        ("customer_state", "string"),
    ],
    "raw_geolocation": [
        ("geolocation_zip_code_prefix", "string"),
        ("geolocation_lat", "double"),
        ("geolocation_lng", "double"),
        ("geolocation_city", "string"),
        ("geolocation_state", "string"),
    ],
    "raw_order_items": [
        ("order_id", "string"),
        ("order_item_id", "bigint"),
        ("product_id", "string"),
        ("seller_id", "string"),
        ("shipping_limit_date", "string"),
        ("price", "double"),
        ("freight_value", "double"),
    ],
    "raw_order_payments": [
        ("order_id", "string"),
        ("payment_sequential", "bigint"),
        ("payment_type", "string"),
        ("payment_installments", "bigint"),
        ("payment_value", "double"),
    ],
    "raw_order_reviews": [
        ("review_id", "string"),
        ("order_id", "string"),
        ("review_score", "bigint"),
        ("review_comment_title", "string"),
        ("review_comment_message", "string"),
        ("review_creation_date", "string"),
        ("review_answer_timestamp", "string"),
    ],
    "raw_orders": [
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_status", "string"),
        ("order_purchase_timestamp", "string"),
        ("order_approved_at", "string"),
        ("order_delivered_carrier_date", "string"),
        ("order_delivered_customer_date", "string"),
        ("order_estimated_delivery_date", "string"),
    ],
    "raw_products": [
        ("product_id", "string"),
        ("product_category_name", "string"),
        ("product_name_length", "bigint"),
        ("product_description_length", "bigint"),
        ("product_photos_qty", "bigint"),
        ("product_weight_g", "double"),
        ("product_length_cm", "double"),
        ("product_height_cm", "double"),
        ("product_width_cm", "double"),
    ],
    "raw_sellers": [
        ("seller_id", "string"),
        ("seller_zip_code_prefix", "string"),
        ("seller_city", "string"),
        ("seller_state", "string"),
    ],
    "raw_category_translation": [
        ("product_category_name", "string"),
        ("product_category_name_english", "string"),
    ],
}


def missing_sql(col: str, kind: str) -> str:
    """SQL predicate: the value counts as missing for its type."""
    if kind == "string":
        return f"({col} IS NULL OR {col} IN ({TOKENS}))"
    if kind == "double":
        return f"({col} IS NULL OR isnan({col}))"
    return f"({col} IS NULL)"


def inferred_type_sql(col: str) -> str:
    """SQL aggregate giving the inferred type of a text column."""
    v = nz(col)
    return (
        f"CASE WHEN count({v}) = 0 THEN 'string' "
        f"WHEN bool_and({v} IS NULL OR (regexp_full_match({v}, '[+-]?[0-9]+') AND TRY_CAST({v} AS BIGINT) IS NOT NULL)) "
        f"THEN 'bigint' "
        f"WHEN bool_and({v} IS NULL OR regexp_full_match({v}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) "
        f"THEN 'double' "
        f"WHEN bool_and({v} IS NULL OR lower({v}) IN ('true', 'false')) THEN 'boolean' "
        f"ELSE 'string' END"
    )


def title_case_sql(expr: str) -> str:
    """SQL title-casing each run of cased letters, as Python's ``str.title``."""
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"regexp_extract_all({expr}, '([\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]+|[^\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]+)'), "
        f"lambda x: upper(x[1]) || lower(x[2:])), '') END"
    )
