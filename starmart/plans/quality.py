"""Data-quality audits of the raw exports and of what the mart keeps.

They answer "how dirty is the input, and where do rows go": missing values
and repeats per dataset, inferred table definitions, and which item rows the
fact silently loses, and why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.missing import TOKENS_SQL, quote_name, sql_literal
from starmart.functions.money import money_total
from starmart.plans.reference_sql import RAW_SCHEMAS, TOKENS, inferred_type_sql, missing_sql, money, with_cleaned
from starmart.sources.raw import RawExports
from starmart.sources.staging import inferred_types_frame


def _type_name(data_type: T.DataType) -> str:
    return data_type.simpleString()


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: ordinal, name, type name and the table's row count.

    The row count is one aggregate over the table; the column list comes
    from its schema.
    """
    entries = [
        F.struct(
            F.lit(i).cast("int").alias("ordinal"),
            F.lit(f.name).alias("column_name"),
            F.lit(_type_name(f.dataType)).alias("data_type"),
            F.col("row_count").alias("row_count"),
        )
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.inline(F.array(*entries)))


def _missing_sql(name: str, kind: str) -> str:
    q = quote_name(name)
    if kind == "string":
        return f"({q} IS NULL OR {q} IN ({TOKENS_SQL}))"
    if kind in ("double", "float"):
        return f"({q} IS NULL OR isnan({q}))"
    return f"({q} IS NULL)"


def column_null_counts(raw: RawExports) -> DataFrame:
    """Missing values per column of every raw dataset.

    ``missing_count`` counts nulls, NaN and missing-value tokens;
    ``token_count`` counts the tokens alone. One aggregate pass per dataset;
    its one-row result is turned into one row per column with ``stack``.
    """
    frames = []
    for name, df in raw.items():
        aggs = [F.count(F.lit(1)).alias("row_count")]
        entries = []
        for i, f in enumerate(df.schema.fields):
            kind = f.dataType.simpleString()
            token = f"{quote_name(f.name)} IN ({TOKENS_SQL})" if kind == "string" else "false"
            aggs.append(F.expr(f"count_if({_missing_sql(f.name, kind)})").alias(f"m{i}"))
            aggs.append(F.expr(f"count_if(coalesce({token}, false))").alias(f"t{i}"))
            entries.append(f"{sql_literal(f.name)}, m{i}, t{i}")
        unpivot = f"stack({len(entries)}, {', '.join(entries)}) AS (column_name, missing_count, token_count)"
        frames.append(
            df.agg(*aggs).selectExpr(
                f"{sql_literal(name)} AS table_name",
                unpivot,
                "row_count",
            ).select(
                "table_name",
                "column_name",
                F.col("missing_count").cast("long").alias("missing_count"),
                F.col("token_count").cast("long").alias("token_count"),
                F.col("row_count").cast("long").alias("row_count"),
            )
        )
    return _union_all(frames)


def duplicate_row_counts(raw: RawExports) -> DataFrame:
    """Rows, distinct rows, exact repeats and distinct first-column values.

    Rows are grouped on all their columns (nulls equal to nulls), which
    collapses repeats on every task before the shuffle; the counts are then
    taken over the groups.
    """
    frames = []
    for name, df in raw.items():
        first = df.columns[0]
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        frames.append(
            groups.agg(
                F.sum("__n").cast("long").alias("row_count"),
                F.count(F.lit(1)).cast("long").alias("distinct_rows"),
                F.count_distinct(F.col(first)).cast("long").alias("distinct_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                F.coalesce("row_count", F.lit(0)).alias("row_count"),
                "distinct_rows",
                (F.coalesce("row_count", F.lit(0)) - F.col("distinct_rows")).alias("repeated_rows"),
                "distinct_keys",
            )
        )
    return _union_all(frames)


def infer_schema(raw: RawExports) -> DataFrame:
    """Inferred table definition of every raw dataset, one row per column."""
    return _union_all([inferred_types_frame(df, name) for name, df in raw.items()])


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def fact_item_loss(
    t_order_items: DataFrame,
    t_orders: DataFrame,
    dim_product_cat: DataFrame,
    dim_customers: DataFrame,
) -> DataFrame:
    """Item rows by the first reason the fact loses them, or ``kept``.

    Reasons, in order: ``order_missing`` (no order row), ``status_null``
    (every order row has a null status), ``product_not_in_dim`` (product
    missing, incomplete or untranslated), ``customer_not_in_dim`` (no order
    row's customer is in the dimension). Order facts are reduced to one row
    per order and product facts to one row per product before they meet the
    items, so a hot product or order adds no skew to the joins.
    """
    known_customers = dim_customers.select("customer_id").distinct().withColumn("__in_dim", F.lit(True))
    order_flags = (
        t_orders.select("order_id", "customer_id", "order_status")
        .join(known_customers, "customer_id", "left")
        .groupBy("order_id")
        .agg(
            F.bool_or(F.col("order_status").isNotNull()).alias("__has_status"),
            F.bool_or(F.coalesce("__in_dim", F.lit(False))).alias("__has_customer"),
        )
        .withColumn("__has_order", F.lit(True))
    )
    known_products = dim_product_cat.select("product_id").distinct().withColumn("__has_product", F.lit(True))
    items = t_order_items.select("order_id", "product_id", "price")
    flagged = items.join(order_flags, "order_id", "left").join(known_products, "product_id", "left")
    reason = (
        F.when(F.col("__has_order").isNull(), F.lit("order_missing"))
        .when(~F.col("__has_status"), F.lit("status_null"))
        .when(F.col("__has_product").isNull(), F.lit("product_not_in_dim"))
        .when(~F.col("__has_customer"), F.lit("customer_not_in_dim"))
        .otherwise(F.lit("kept"))
    )
    return flagged.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("item_rows"),
        money_total("price").alias("price_total"),
    )


def orphan_order_items(raw_order_items: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Raw item rows whose order id matches no raw order (exact text)."""
    return raw_order_items.join(raw_orders.select("order_id"), "order_id", "left_anti")


def orders_without_items(t_orders: DataFrame, raw_order_items: DataFrame) -> DataFrame:
    """Distinct orders (id, status, purchase time) that have no item line."""
    orders = t_orders.select("order_id", "order_status", "order_purchase_timestamp").distinct()
    return orders.join(raw_order_items.select("order_id"), "order_id", "left_anti")


def untranslated_categories(
    t_products: DataFrame, raw_translation: DataFrame, raw_order_items: DataFrame
) -> DataFrame:
    """Category names of cleaned products with no exact translation.

    ``n_item_rows`` counts item lines of the products carrying each name;
    lines are counted per product first, so the bestseller is one row.
    """
    names = t_products.select("product_id", "product_category_name").distinct()
    untranslated = names.join(
        raw_translation.select("product_category_name"), "product_category_name", "left_anti"
    )
    lines = raw_order_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("__lines"))
    return (
        untranslated.join(lines, "product_id", "left")
        .groupBy("product_category_name")
        .agg(
            F.count_distinct("product_id").alias("n_products"),
            F.coalesce(F.sum("__lines"), F.lit(0)).cast("long").alias("n_item_rows"),
        )
    )


def products_missing_attributes(stg_products: DataFrame, raw_order_items: DataFrame) -> DataFrame:
    """Per column: products with a missing value there, and their item lines."""
    # Staged text has its tokens as null already, so only null and NaN remain.
    markers = [
        F.when(
            F.col(f.name).isNull() | (F.isnan(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.lit(False)),
            F.lit(f.name),
        )
        for f in stg_products.schema.fields
    ]
    missing = (
        stg_products.select("product_id", F.explode(F.array(*markers)).alias("column_name"))
        .filter(F.col("column_name").isNotNull())
        .distinct()
    )
    lines = raw_order_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("__lines"))
    return (
        missing.join(lines, "product_id", "left")
        .groupBy("column_name")
        .agg(
            F.count_distinct("product_id").alias("n_products"),
            F.coalesce(F.sum("__lines"), F.lit(0)).cast("long").alias("n_item_rows"),
        )
    )


def order_timeline_anomalies(t_orders: DataFrame) -> DataFrame:
    """Orders whose milestones are out of order, one row per finding.

    Checks approval before purchase, carrier pick-up before approval and
    delivery before pick-up; a pair with a null time is skipped.
    """
    checks = [
        ("approved_before_purchase", "order_purchase_timestamp", "order_approved_at"),
        ("carrier_before_approved", "order_approved_at", "order_delivered_carrier_date"),
        ("delivered_before_carrier", "order_delivered_carrier_date", "order_delivered_customer_date"),
    ]
    findings = F.array(
        *[
            F.when(
                F.col(later) < F.col(earlier),
                F.struct(
                    F.lit(name).alias("anomaly"),
                    F.col(earlier).alias("earlier_ts"),
                    F.col(later).alias("later_ts"),
                ),
            )
            for name, earlier, later in checks
        ]
    )
    exploded = t_orders.select("order_id", F.explode(findings).alias("f")).filter(F.col("f").isNotNull())
    return exploded.select("order_id", "f.anomaly", "f.earlier_ts", "f.later_ts").distinct()


# Reference SQL (DuckDB, over one view per raw export) --------------------------

TABLE_PROFILE_SQL = """SELECT CAST(o AS INTEGER) AS ordinal, c AS column_name, t AS data_type,
       (SELECT CAST(count(*) AS BIGINT) FROM raw_order_items) AS row_count
FROM (VALUES (1, 'order_id', 'string'), (2, 'order_item_id', 'bigint'), (3, 'product_id', 'string'),
             (4, 'seller_id', 'string'), (5, 'shipping_limit_date', 'timestamp_ntz'), (6, 'price', 'double'),
             (7, 'freight_value', 'double')) v(o, c, t)"""

COLUMN_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {missing_sql(col, kind)}) AS BIGINT) AS missing_count, "
    + (
        f"CAST(count(*) FILTER (WHERE {col} IN ({TOKENS})) AS BIGINT) AS token_count, "
        if kind == "string"
        else "CAST(0 AS BIGINT) AS token_count, "
    )
    + f"CAST(count(*) AS BIGINT) AS row_count FROM {table}"
    for table, cols in RAW_SCHEMAS.items()
    for col, kind in cols
)

DUPLICATE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, CAST((SELECT count(*) FROM {table}) AS BIGINT) AS row_count, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d) AS BIGINT) AS distinct_rows, "
    f"CAST((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d) AS BIGINT) "
    f"AS repeated_rows, "
    f"CAST((SELECT count(DISTINCT {cols[0][0]}) FROM {table}) AS BIGINT) AS distinct_keys"
    for table, cols in RAW_SCHEMAS.items()
)

INFER_SCHEMA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, CAST({i} AS INTEGER) AS ordinal, '{col}' AS column_name, "
    + (f"{inferred_type_sql(col)} AS sql_type FROM {table}" if kind == "string" else f"'{kind}' AS sql_type")
    for table, cols in RAW_SCHEMAS.items()
    for i, (col, kind) in enumerate(cols, start=1)
)


ORPHAN_ORDER_ITEMS_SQL = """SELECT * FROM raw_order_items i
WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id)"""

ORDERS_WITHOUT_ITEMS_SQL = with_cleaned(
    """SELECT DISTINCT order_id, order_status, order_purchase_timestamp FROM t_orders o
WHERE NOT EXISTS (SELECT 1 FROM raw_order_items i WHERE i.order_id = o.order_id)"""
)

UNTRANSLATED_CATEGORIES_SQL = with_cleaned(
    """SELECT u.product_category_name, CAST(count(DISTINCT u.product_id) AS BIGINT) AS n_products,
       CAST(coalesce(sum(l.n), 0) AS BIGINT) AS n_item_rows
FROM (SELECT DISTINCT product_id, product_category_name FROM t_products p
      WHERE NOT EXISTS (SELECT 1 FROM raw_category_translation t
                        WHERE t.product_category_name = p.product_category_name)) u
LEFT JOIN (SELECT product_id, count(*) AS n FROM raw_order_items GROUP BY product_id) l ON u.product_id = l.product_id
GROUP BY u.product_category_name"""
)

PRODUCTS_MISSING_ATTRIBUTES_SQL = with_cleaned(
    "SELECT m.column_name, CAST(count(DISTINCT m.product_id) AS BIGINT) AS n_products, "
    "CAST(coalesce(sum(l.n), 0) AS BIGINT) AS n_item_rows FROM (SELECT DISTINCT product_id, column_name FROM ("
    + " UNION ALL ".join(
        f"SELECT product_id, '{col}' AS column_name FROM stg_products WHERE "
        + (f"({col} IS NULL OR isnan({col}))" if kind == "double" else f"{col} IS NULL")
        for col, kind in RAW_SCHEMAS["raw_products"]
    )
    + ") s) m LEFT JOIN (SELECT product_id, count(*) AS n FROM raw_order_items GROUP BY product_id) l "
    "ON m.product_id = l.product_id GROUP BY m.column_name"
)

ORDER_TIMELINE_ANOMALIES_SQL = with_cleaned(
    """SELECT order_id, 'approved_before_purchase' AS anomaly, order_purchase_timestamp AS earlier_ts,
       order_approved_at AS later_ts FROM t_orders WHERE order_approved_at < order_purchase_timestamp
UNION
SELECT order_id, 'carrier_before_approved', order_approved_at, order_delivered_carrier_date
FROM t_orders WHERE order_delivered_carrier_date < order_approved_at
UNION
SELECT order_id, 'delivered_before_carrier', order_delivered_carrier_date, order_delivered_customer_date
FROM t_orders WHERE order_delivered_customer_date < order_delivered_carrier_date"""
)
