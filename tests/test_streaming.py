"""Streaming jobs reach the same final result as their batch statements."""

from __future__ import annotations

import pytest

from compare import assert_matches_sql, duck_over
from starmart.streaming import jobs as streaming

CASES = [
    ("stream_order_status_counts", streaming.STREAM_ORDER_STATUS_COUNTS_SQL),
    ("stream_hourly_orders", streaming.STREAM_HOURLY_ORDERS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_final_result(spark, sf01, name, sql):
    df = getattr(streaming, name)(spark, sf01)
    assert_matches_sql(df, duck_over(sf01), sql)


def test_daily_stream_replayed_batch_counts_once(spark, sf001, tmp_path):
    """Running a batch's processing twice (a replay) leaves the result unchanged."""
    from starmart.plans.context import Mart

    job = streaming.DailySummaryStream(Mart.from_folder(spark, sf001), str(tmp_path / "p"), str(tmp_path / "d"))
    items = spark.read.parquet(f"{sf001}/raw_order_items.parquet")
    job.process(items, 0)
    first = sorted(job.result(spark).collect())
    job.process(items, 0)
    assert sorted(job.result(spark).collect()) == first


def test_daily_stream_updates_days_touched_by_late_rows(spark, sf001, tmp_path):
    """A second batch with rows for already-reported days rewrites those days."""
    from compare import assert_same_bag, rows_of_spark
    from starmart.plans import jobs
    from starmart.plans.context import Mart

    items = spark.read.parquet(f"{sf001}/raw_order_items.parquet")
    early, late = items.randomSplit([0.7, 0.3], seed=9)
    job = streaming.DailySummaryStream(Mart.from_folder(spark, sf001), str(tmp_path / "p"), str(tmp_path / "d"))
    job.process(early, 0)
    first = {r.date_id: r.order_quantity for r in job.result(spark).collect()}
    job.process(late, 1)
    final = job.result(spark)
    assert_same_bag(rows_of_spark(final), rows_of_spark(jobs.daily_order_summary(spark, sf001)))
    grown = [d for d, q in ((r.date_id, r.order_quantity) for r in final.collect()) if q > first.get(d, 0)]
    assert grown


def test_status_counts_deduplicate_across_batches(spark, sf001, tmp_path):
    """Rows repeated in a later file are counted once; each file is its own batch."""
    from pyspark.sql import functions as F

    from starmart.streaming.sources import read_landing

    orders = spark.read.parquet(f"{sf001}/raw_orders.parquet")
    first, second = orders.randomSplit([0.5, 0.5], seed=4)
    landing = str(tmp_path / "landing")
    first.coalesce(1).write.parquet(landing)
    second.unionByName(first.limit(50)).coalesce(1).write.mode("append").parquet(landing)
    stream = read_landing(spark, landing, orders.schema, max_files_per_trigger=1)
    query = streaming.start_status_counts(stream, str(tmp_path / "counts"), str(tmp_path / "ck"))
    query.awaitTermination()
    assert len(query.recentProgress) >= 2
    got = {r.order_status: r.n_orders for r in spark.read.parquet(str(tmp_path / "counts")).collect()}
    from starmart.functions.missing import MISSING_TOKENS

    status = F.col("order_status")
    staged = orders.select("order_id", F.when(~status.isin(*MISSING_TOKENS), status).alias("s"))
    want = {r.s: r.n for r in staged.groupBy("s").agg(F.count_distinct("order_id").alias("n")).collect()}
    assert got == want


def test_status_counts_keep_only_the_orders_in_state(spark, tmp_path):
    """One state store for each partition; an order counts once in each of its statuses, over restarts and a batch that runs again."""
    from starmart.streaming.sources import read_landing

    landing, counts, checkpoint = (str(tmp_path / name) for name in ("landing", "counts", "checkpoint"))
    schema = "order_id string, order_status string"

    def land(*rows) -> dict:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        return run()

    def run() -> dict:
        query = streaming.start_status_counts(read_landing(spark, landing, spark.createDataFrame([], schema).schema), counts, checkpoint)
        query.awaitTermination()
        assert {len(progress.stateOperators) for progress in query.recentProgress} == {1}
        return {r.order_status: r.n_orders for r in spark.read.parquet(counts).collect()}

    assert land(("a", "sent"), ("a", "sent"), ("b", None), ("b", None), ("c", "new")) == {"sent": 1, None: 1, "new": 1}
    expected = {"sent": 2, None: 1, "new": 1}
    assert land(("a", "sent"), ("b", None), ("c", "sent")) == expected
    (tmp_path / "checkpoint/commits/1").unlink()  # as if stopped before the second batch was recorded as done
    (tmp_path / "checkpoint/commits/.1.crc").unlink(missing_ok=True)
    assert run() == expected
    assert land(("a", "sent"), ("c", "new")) == expected


def test_merged_partials_survive_a_stop_at_any_point(spark, sf001, tmp_path, monkeypatch):
    """The report stays the same before, in and after a merge; late rows and replays go on as before."""
    import os

    from starmart.plans import jobs
    from starmart.plans.context import Mart
    from starmart.streaming import partials

    chunks = spark.read.parquet(f"{sf001}/raw_order_items.parquet").randomSplit([1.0] * 3, seed=2)
    job = streaming.DailySummaryStream(Mart.from_folder(spark, sf001), str(tmp_path / "p"), str(tmp_path / "d"))
    report = lambda: sorted(map(tuple, job.report().collect()))
    job.process(chunks[0], 0)
    job.process(chunks[1], 1)
    before = report()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:  # before anything is written
        patch.setattr(job.stored, "combine", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            job.merge()
    assert report() == before
    clear = partials.MonthlyPartials._clear_away
    calls = iter([clear, stop])
    with monkeypatch.context() as patch:  # after the merge is committed, before the small files go
        patch.setattr(partials.MonthlyPartials, "_clear_away", lambda self: next(calls)(self))
        with pytest.raises(RuntimeError, match="stopped"):
            job.merge()
    assert report() == before
    job.merge()
    job.process(chunks[1], 1)  # runs again after it was merged
    assert report() == before
    job.process(chunks[2], 2)
    assert report() == sorted(map(tuple, jobs.daily_order_summary(spark, sf001).collect())) == sorted(map(tuple, job.result(spark).collect()))
    job.merge()
    job.merge()
    files = [folder for folder, _, names in os.walk(tmp_path) if folder.startswith(str(tmp_path / "p")) and any(name.endswith(".parquet") for name in names)]
    months = [folder.rsplit("month=", 1)[1] for folder in files]
    assert len(months) == len(set(months)) and not any("batch_id" in folder for folder in files)
    assert report() == sorted(map(tuple, job.result(spark).collect()))
