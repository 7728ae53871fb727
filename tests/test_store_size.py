"""Stored tables consist mostly of hexadecimal ids, and are kept in little more than half the space of a plain write."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starmart.sources.store import LayerStore


def stored_bytes(folder: str) -> int:
    return sum(os.path.getsize(f"{folder}/{name}") for name in os.listdir(folder) if name.endswith(".parquet"))


def test_replaced_and_appended_tables_are_compact(spark, tmp_path):
    ids = spark.range(40_000).coalesce(1).select(F.md5(F.col("id").cast("string")).alias("order_id"))
    ids.write.option("compression", "snappy").parquet(str(tmp_path / "plain"))
    plain, store = stored_bytes(str(tmp_path / "plain")), LayerStore(spark, str(tmp_path / "store"))
    path = store.replace(ids, "stg", "stg_ids").path
    assert stored_bytes(path) < 0.7 * plain
    store.append(ids, "stg", "stg_ids")
    assert stored_bytes(path) < 1.4 * plain
