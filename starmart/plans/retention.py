"""Deleting the stored data of buyers who have not ordered for long."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.timefmt import parse_timestamp
from starmart.plans.refresh import clean_layer, mart_layer
from starmart.session import new_work_dir
from starmart.sources.staging import infer_types_many, stage
from starmart.sources.store import COMPRESSION, LayerStore, WriteResult


def text_key(name: str) -> Column:
    """A key as text, as its type can differ between staged tables."""
    return F.col(name).cast("string").alias("__key")


def lost_keys(key: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys that were in ``before`` and are no longer in ``after``, written once for all tables that are compared with them."""
    path = new_work_dir(before.sparkSession, "purge")
    lost = before.select(text_key(key)).join(after.select(text_key(key)), "__key", "left_anti").distinct()
    lost.write.option("compression", COMPRESSION).parquet(path)
    return before.sparkSession.read.schema(lost.schema).parquet(path)


def without_lost(rows: DataFrame, key: str, lost: DataFrame) -> DataFrame:
    """``rows`` but for those with a lost key. Rows that never had a match stay."""
    return rows.join(lost, rows[key].cast("string") == lost["__key"], "left_anti")


def active_buyers(customers: DataFrame, orders: DataFrame, since: str) -> DataFrame:
    """The buyer records of persons who ordered on or after a day, and those that name no person."""
    purchased = parse_timestamp(F.col("order_purchase_timestamp").cast("string"), "order_purchase_timestamp")
    recent = orders.where(purchased >= F.lit(since).cast("timestamp_ntz")).select(text_key("customer_id")).distinct()
    persons = customers.join(recent, customers["customer_id"].cast("string") == recent["__key"], "left_semi")
    active = persons.select(F.col("customer_unique_id").alias("__person")).distinct().withColumn("__active", F.lit(True))
    marked = customers.join(active, customers["customer_unique_id"] == active["__person"], "left")
    return marked.where("__active or customer_unique_id is null").select(*customers.columns)


def purge_inactive_persons(store: LayerStore, since: str) -> DataFrame:
    """Delete what the store holds of persons without an order on or after ``since``.

    Their buyer records go, then the orders that lose their buyer, then the
    items, payments and reviews that lose their order. These staging tables are
    shown together, so a stopped purge can be run again; the cleaned and mart
    tables are rebuilt from them. Afterwards the store equals a refresh from
    exports without these rows, and no older version of a table is left.

    Returns ``layer``, ``table_name``, ``row_count`` and ``rows_removed`` per table.
    Use the store object that wrote the tables: versions written by other runs are
    not deleted, and the purge fails if there are any.
    """
    store.drop_old_versions()
    spark, staged = store.spark, lambda name: store.read("stg", name)
    before = {key: store.row_count(*key) for key in store.tables()}

    def rewrite(frames: dict[str, DataFrame]) -> list[WriteResult]:
        """Write the rows that are left, and again only where all values of a text column now fit a narrower type."""
        written = {table: store.replace(frame, "stg", table, publish=False) for table, frame in frames.items()}
        left = {table: spark.read.parquet(result.path) for table, result in written.items()}
        for table, types in infer_types_many(left).items():
            if set(types.values()) - {"string"}:
                written[table] = store.replace(stage(left[table], types), "stg", table, publish=False)
        return list(written.values())

    customers, orders = staged("stg_customers"), staged("stg_orders")
    written = rewrite({"stg_customers": active_buyers(customers, orders, since)})
    lost = lost_keys("customer_id", customers, spark.read.parquet(written[0].path))
    written += rewrite({"stg_orders": without_lost(orders, "customer_id", lost)})
    lost = lost_keys("order_id", orders, spark.read.parquet(written[1].path))
    parts = ("stg_order_items", "stg_order_payments", "stg_order_reviews")
    written += rewrite({table: without_lost(staged(table), "order_id", lost) for table in parts})
    store.publish(*written)
    clean_layer(store)
    mart_layer(store)
    store.drop_old_versions()
    after = {key: store.row_count(*key) for key in before}
    rows = [(*key, n, before[key] - n) for key, n in after.items()]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count long, rows_removed long")
