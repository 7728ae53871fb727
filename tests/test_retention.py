"""Deleting inactive persons against a refresh from exports without their rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import jobs, mart, refresh, retention
from starmart.sources.raw import RAW_DATASETS
from starmart.sources.store import LayerStore

SINCE = "2018-07-01"


def exports_without_inactive(spark, source: str, target: str) -> None:
    """Copy the exports, leaving rows out by plain loops over them."""
    rows = {name: spark.read.parquet(f"{source}/{name}.parquet") for name in RAW_DATASETS}
    schemas, rows = {name: frame.schema for name, frame in rows.items()}, {name: frame.collect() for name, frame in rows.items()}
    recent = {r.customer_id for r in rows["raw_orders"] if r.order_purchase_timestamp >= SINCE}
    persons = {r.customer_unique_id for r in rows["raw_customers"] if r.customer_id in recent}

    def keep(name: str, parent: str, key: str, before: set) -> None:
        lost = before - {r[key] for r in rows[parent]}
        rows[name] = [r for r in rows[name] if r[key] not in lost]

    customers, orders = {r.customer_id for r in rows["raw_customers"]}, {r.order_id for r in rows["raw_orders"]}
    rows["raw_customers"] = [r for r in rows["raw_customers"] if r.customer_unique_id in persons]
    keep("raw_orders", "raw_customers", "customer_id", customers)
    for name in ("raw_order_items", "raw_order_payments", "raw_order_reviews"):
        keep(name, "raw_orders", "order_id", orders)
    for name, own in rows.items():
        spark.createDataFrame(own, schemas[name]).write.parquet(f"{target}/{name}.parquet")


def test_purged_tables_equal_a_refresh_without_the_rows(spark, sf001, tmp_path):
    exports_without_inactive(spark, sf001, str(tmp_path / "exports"))
    store, expected = (LayerStore(spark, str(tmp_path / name)) for name in ("purged", "expected"))
    counts = {(r.layer, r.table_name): r.row_count for r in refresh.refresh_mart(spark, sf001, store)}
    refresh.refresh_mart(spark, str(tmp_path / "exports"), expected)
    report = {(r.layer, r.table_name): (r.row_count, r.rows_removed) for r in retention.purge_inactive_persons(store, SINCE).collect()}
    assert len(report) == 20 and report["stg", "stg_customers"][1] > 0
    for layer, table in expected.tables():
        found, wanted = store.read(layer, table), expected.read(layer, table)
        assert found.schema == wanted.schema, table
        assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty(), table
        assert report[layer, table] == (wanted.count(), counts[layer, table] - wanted.count())
        assert len(os.listdir(store.table_dir(layer, table))) == 1
    again = retention.purge_inactive_persons(store, SINCE)
    assert again.where("rows_removed <> 0").isEmpty()


def test_versions_of_other_runs_stop_a_purge(spark, tmp_path):
    frame = spark.range(3)
    LayerStore(spark, str(tmp_path)).replace(frame, "stg", "stg_x")
    store = LayerStore(spark, str(tmp_path))
    store.replace(frame, "stg", "stg_x")
    with pytest.raises(RuntimeError, match="other runs"):
        store.drop_old_versions()
    assert len(store.versions("stg", "stg_x")) == 2


def test_stop_before_the_fact_keeps_the_old_status_keys(spark, sf001, tmp_path, monkeypatch):
    store = LayerStore(spark, str(tmp_path))
    old = jobs.fact_orders(spark, sf001, store).count(), store.current_path("dm", "dim_status_order"), store.current_path("dm", "fact_orders")

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(mart, "build_fact_orders", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.fact_orders(spark, sf001, store)
    assert (store.read("dm", "fact_orders").count(), store.current_path("dm", "dim_status_order"), store.current_path("dm", "fact_orders")) == old


def test_types_come_from_the_rows_as_written(spark, sf001, tmp_path, monkeypatch):
    """The rows that are left are matched once, not again to infer types; here their cities are numbers, made up for the test."""
    raw = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in RAW_DATASETS}
    recent = raw["raw_orders"].where(raw["raw_orders"].order_purchase_timestamp >= SINCE).select("customer_id")
    persons = [r[0] for r in raw["raw_customers"].join(recent, "customer_id").select("customer_unique_id").distinct().collect()]
    city = F.when(F.col("customer_unique_id").isin(persons), "7").otherwise(F.col("customer_city"))
    raw["raw_customers"] = raw["raw_customers"].withColumn("customer_city", city)
    for name, rows in raw.items():
        rows.write.parquet(f"{tmp_path}/exports/{name}.parquet")
    store, infer, plans = LayerStore(spark, str(tmp_path / "store")), retention.infer_types_many, []
    refresh.refresh_mart(spark, str(tmp_path / "exports"), store)
    assert dict(store.read("stg", "stg_customers").dtypes)["customer_city"] == "string"

    def watched(frames):
        plans.extend(frame._jdf.queryExecution().optimizedPlan().toString() for frame in frames.values())
        return infer(frames)

    monkeypatch.setattr(retention, "infer_types_many", watched)
    retention.purge_inactive_persons(store, SINCE)
    assert len(plans) == 5 and not any("Join" in plan for plan in plans)
    assert store.read("stg", "stg_customers").select("customer_city").distinct().collect() == [(7,)]
    assert dict(store.read("cln", "t_customers").dtypes)["customer_city"] == "bigint"


def test_a_purge_does_not_read_tables_to_count_their_rows(spark, sf001, tmp_path, monkeypatch):
    store, read = LayerStore(spark, str(tmp_path)), []
    counts = {(r.layer, r.table_name): r.row_count for r in refresh.refresh_mart(spark, sf001, store)}
    current = store.read
    monkeypatch.setattr(store, "read", lambda *key: read.append(key) or current(*key))
    report = {(r.layer, r.table_name): (r.row_count, r.rows_removed) for r in retention.purge_inactive_persons(store, SINCE).collect()}
    unused = {("stg", "stg_geolocation"), ("stg", "stg_sellers"), ("cln", "t_order_payments"), ("dm", "dim_date"), ("dm", "fact_orders")}
    assert not unused & set(read)
    assert {key: left + removed for key, (left, removed) in report.items()} == counts
    assert all(current(*key).count() == left for key, (left, _) in report.items())


def test_rows_that_others_add_are_counted(spark, tmp_path):
    store, other = LayerStore(spark, str(tmp_path)), LayerStore(spark, str(tmp_path))
    store.replace(spark.range(3), "stg", "stg_x")
    assert (store.row_count("stg", "stg_x"), other.row_count("stg", "stg_x")) == (3, 3)
    other.append(spark.range(2), "stg", "stg_x")
    assert store.row_count("stg", "stg_x") == 5
    store.append(spark.range(2), "stg", "stg_x")
    assert store.row_count("stg", "stg_x") == 7
    other.replace(spark.range(0), "stg", "stg_x")
    assert (store.row_count("stg", "stg_x"), other.row_count("stg", "stg_x")) == (0, 0)
    with pytest.raises(FileNotFoundError):
        store.row_count("stg", "stg_y")
