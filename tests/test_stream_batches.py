"""An export of many small part files streams in few batches, as each batch has a fixed cost."""

from __future__ import annotations

import os

from starmart.sources.raw import RAW_DATASETS, raw_path
from starmart.streaming import jobs as streaming
from starmart.streaming import order_reviews, overdue


def batches_over_parts(spark, source_dir, tmp_path, job) -> tuple[int, list, list]:
    """Batches of a job over exports in four part files; its rows, and those from the exports as they are."""
    parted = str(tmp_path / "parted")
    for name in RAW_DATASETS:
        spark.read.parquet(raw_path(source_dir, name)).repartition(4).write.parquet(raw_path(parted, name))
    rows = [sorted(map(str, job(spark, folder, str(tmp_path / work)).collect())) for folder, work in ((parted, "a"), (source_dir, "b"))]
    return len([name for name in os.listdir(tmp_path / "a/checkpoint/commits") if name.isdigit()]), *rows


def test_daily_summary_takes_small_files_together(spark, sf001, tmp_path):
    batches, parted, whole = batches_over_parts(spark, sf001, tmp_path, streaming.stream_daily_order_summary)
    assert batches == 1 and parted == whole


def test_overdue_orders_take_small_files_together(spark, sf001, tmp_path):
    batches, parted, whole = batches_over_parts(spark, sf001, tmp_path, overdue.stream_overdue_orders)
    assert batches == 1 and parted == whole


def test_status_counts_take_small_files_together(spark, sf001, tmp_path):
    batches, parted, whole = batches_over_parts(spark, sf001, tmp_path, streaming.stream_order_status_counts)
    assert batches == 1 and parted == whole


def test_reviews_take_small_files_together(spark, sf001, tmp_path):
    batches, parted, whole = batches_over_parts(spark, sf001, tmp_path, order_reviews.stream_orders_with_reviews)
    assert batches == 1 and parted == whole
