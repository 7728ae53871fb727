"""Rebuilding single tables, loading with given types, and tables shown together."""

from __future__ import annotations

import pytest

from starmart.plans import refresh
from starmart.sources.csv import read_csv_text
from starmart.sources.store import LayerStore


def test_given_types_keep_leading_zeros_and_reject_misfits(spark, tmp_path):
    (tmp_path / "raw_customers.csv").write_bytes(b"\xef\xbb\xbfcustomer_id,zip,n\r\nc1,08621,1\r\nc2, NA,\r\nNA,01000\r\n")
    store = LayerStore(spark, str(tmp_path / "mart"))
    load = lambda types, **how: refresh.ingest_to_staging(spark, str(tmp_path), "raw_customers", store, fmt="csv", types=types, **how)
    for multi_line in (True, False):
        load({"n": "bigint", "zip": "string"}, multi_line=multi_line)
        staged = store.read("stg", "stg_customers")
        assert staged.dtypes == [("customer_id", "string"), ("zip", "string"), ("n", "bigint")]
        assert {tuple(r) for r in staged.collect()} == {("c1", "08621", 1), ("c2", " NA", None), (None, "01000", None)}
    with pytest.raises(Exception, match="column zip holds a value that is no bigint"):
        load({"zip": "bigint"})
    with pytest.raises(ValueError, match="no_such"):
        load({"no_such": "bigint"})
    assert store.read("stg", "stg_customers").count() == 3
    assert read_csv_text(spark, str(tmp_path / "raw_customers.csv")).columns == ["customer_id", "zip", "n"]


def test_rebuild_fails_without_a_trace(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "mart"))
    for name in ("no_such_table", "stg_orders"):
        with pytest.raises(ValueError, match=name):
            refresh.rebuild_table(store, name)
    for name in ("t_orders", "dim_date", "dim_product_cat", "dim_status_order", "dim_customers", "fact_orders"):
        with pytest.raises(FileNotFoundError):
            refresh.rebuild_table(store, name)
    assert store.tables() == []


def test_fact_and_status_keys_are_shown_together(spark, sf001, tmp_path):
    store = LayerStore(spark, str(tmp_path / "mart"))
    refresh.refresh_mart(spark, sf001, store)
    shown = [store.current_path("dm", name) for name in ("dim_status_order", "fact_orders")]

    def stop(layer, table):
        if table == "fact_orders":
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        refresh.mart_layer(store, on_table=stop)
    assert [store.current_path("dm", name) for name in ("dim_status_order", "fact_orders")] == shown
    others = {table: store.current_path(*table) for table in store.tables() if table[1] not in ("dim_status_order", "fact_orders")}
    refresh.rebuild_table(store, "fact_orders")
    assert not set(shown) & {store.current_path("dm", name) for name in ("dim_status_order", "fact_orders")}
    assert others == {table: store.current_path(*table) for table in others}
