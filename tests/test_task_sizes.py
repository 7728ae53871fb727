"""Jobs over large tables keep each task small and read and shuffle their rows once."""

from __future__ import annotations

from starmart.plans import refresh
from starmart.plans.context import Mart
from starmart.plans.upsert import FactMerger
from starmart.sources.raw import RawExports
from starmart.sources.store import LayerStore
from starmart.streaming.jobs import DailySummaryStream
from starmart.streaming.order_reviews import OrderReviewStream, orders_and_reviews


def scans(df, column: str) -> int:
    """How often the plan reads a file source with this column."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum("Relation [" in line and column in line for line in plan.splitlines())


def test_fact_is_grouped_in_all_tasks(spark, sf001):
    # As over large tables, neither side of the join fits into a broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = Mart.from_folder(spark, sf001).fact_orders
        assert fact.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_daily_stream_reads_a_batch_once(spark, sf001, tmp_path):
    job = DailySummaryStream(Mart.from_folder(spark, sf001), str(tmp_path / "partials"), str(tmp_path / "daily"))
    assert scans(job.partials(spark.read.parquet(f"{sf001}/raw_order_items.parquet")), "order_item_id") == 1


def test_review_stream_reads_stored_rows_once_for_each_side(spark, sf001, tmp_path, monkeypatch):
    job, found = OrderReviewStream(spark, str(tmp_path / "reviews")), []
    monkeypatch.setattr(job.matches, "write", lambda pairs, batch_id: found.append(pairs))
    exports = RawExports.from_folder(spark, sf001)
    job.process(orders_and_reviews(exports["raw_orders"], exports["raw_order_reviews"]), 0)
    # Each side takes the batch's rows and the earlier ones.
    assert scans(found[0], "is_review") <= 4


def test_merge_joins_customers_without_shuffling_them(spark, sf001, tmp_path):
    mart = Mart.from_folder(spark, sf001)
    merger = FactMerger(spark, str(tmp_path / "fact"), mart.dim_product_cat, mart.customers)
    joined = mart.orders.select("customer_id", "order_id").hint("merge").join(merger.customers, "customer_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(customer_id") == 1
    assert sorted(merger.customers.collect()) == sorted(mart.customers.select("customer_id").collect())


def test_refresh_takes_exports_as_frames(spark, sf001, tmp_path):
    written = lambda source, name: [(r.table_name, r.row_count) for r in refresh.refresh_mart(spark, source, LayerStore(spark, str(tmp_path / name)))]
    assert written(RawExports.from_folder(spark, sf001), "frames") == written(sf001, "folder")
