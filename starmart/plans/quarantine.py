"""A refresh that sets broken rows aside instead of stopping at them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import refresh
from starmart.plans.cleaning import CLEANERS, ORDER_TIMESTAMPS
from starmart.sources.store import LayerStore, WriteResult

# Staging table -> the columns that its cleaner parses; the first must have a value.
PARSED = {"stg_orders": ORDER_TIMESTAMPS, "stg_order_items": ("shipping_limit_date",)}


def broken_columns(columns: tuple[str, ...]) -> Column:
    """Names of the columns that hold text which is no date-time, and of the first one if it has no value."""
    unreadable = lambda name: F.col(name).isNotNull() & F.col(name).try_cast("timestamp_ntz").isNull()
    faults = [F.when(unreadable(name) | (F.col(name).isNull() if name == columns[0] else F.lit(False)), F.lit(name)) for name in columns]
    return F.array_compact(F.array(*faults))


def refresh_with_quarantine(spark: SparkSession, source_dir: str, store: LayerStore, fmt: str = "parquet") -> list[tuple[WriteResult, int]]:
    """Rebuild all three layers from the raw exports; return each table written and the rows left out of it.

    Broken rows stay in staging. They are written whole, with ``broken_columns``,
    to the layer ``quarantine`` under the name of their staging table, which each run replaces.
    """
    results = [(written, 0) for written in refresh.ingest_all_datasets(spark, source_dir, store, fmt=fmt)]
    for staging_table, (table, clean) in CLEANERS.items():
        staged, set_aside = store.read("stg", staging_table), 0
        if staging_table in PARSED:
            broken = broken_columns(PARSED[staging_table])
            faulty = staged.withColumn("broken_columns", broken).where(F.size("broken_columns") > 0)
            set_aside = store.replace(faulty, "quarantine", staging_table).row_count
            staged = staged.where(F.size(broken) == 0)
        results.append((store.replace(clean(staged), "cln", table), set_aside))
    return results + [(written, 0) for written in refresh.mart_layer(store)]


def quarantine_report(spark: SparkSession, results: list[tuple[WriteResult, int]]) -> DataFrame:
    """Per table, its rows and the broken rows left out of it."""
    rows = [(r.layer, r.table_name, int(r.row_count), int(set_aside)) for r, set_aside in results]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count long, rows_set_aside long")
