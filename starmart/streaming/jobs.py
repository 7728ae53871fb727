"""Streaming jobs: staging loads and reports kept current as exports land.

Each job is a Structured Streaming query with a checkpoint folder, so it can
be stopped and started again without losing or repeating input:

* staging loads append to a Parquet file sink, whose commit log makes each
  file's rows land exactly once;
* status counts use the streaming de-duplication state store, so a
  repeated order row is counted once across batches, and add up what each
  batch found new;
* day and hour reports accept rows however late they arrive: each batch
  writes its partial aggregates under its batch id (a replayed batch
  overwrites its own output), and the report is the aggregate of all
  partials. The daily report also keeps a per-day table current by
  recomputing only the days a batch touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.money import exact, round_money
from starmart.functions.timefmt import date_key, date_of_key, day_start, hour_start, parse_timestamp, to_day
from starmart.operators.relational import spread
from starmart.plans import cleaning
from starmart.plans.context import Mart
from starmart.plans.reference_sql import nz, ts
from starmart.sources.staging import stage
from starmart.sources.store import is_folder
from starmart.session import new_work_dir
from starmart.streaming.partials import MonthlyPartials
from starmart.streaming.sources import read_landing, write_batch_partials


def with_trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_batches(stream: DataFrame, process, checkpoint_path: str, available_now: bool, interval: str) -> StreamingQuery:
    """Hand every batch of the stream and its number to ``process``."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
    return with_trigger(writer, available_now, interval).start()


# Staging load --------------------------------------------------------------------


def start_staging_stream(
    stream: DataFrame,
    target_path: str,
    checkpoint_path: str,
    types: dict[str, str] | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Stage every arriving row and append it to the staging table at ``target_path``.

    Missing tokens become null; text columns take ``types`` (text stays text
    where none is given). The file sink records committed files, so a reader
    of ``target_path`` sees each landed row once, across restarts.
    """
    staged = stage(stream, types or {})
    writer = staged.writeStream.format("parquet").option("checkpointLocation", checkpoint_path).outputMode("append")
    return with_trigger(writer, available_now, interval).start(target_path)


# Order status counts -------------------------------------------------------------------


def new_status_orders(stream: DataFrame) -> DataFrame:
    """Orders not seen before in their status as exported, de-duplicated across batches in state."""
    return stream.select("order_id", "order_status").dropDuplicates(["order_status", "order_id"])


def start_status_counts(
    stream: DataFrame,
    target_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Keep the status counts as a Parquet table at ``target_path``.

    Each batch stores how many orders it adds to each status, beside the table,
    and replaces the table with the sums (one row per status). Only the orders
    are kept in state: a second state for the few counts would cost every batch
    about as much time again.
    """
    spark, added_path = stream.sparkSession, f"{target_path.rstrip('/')}-added"

    def write(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("order_status").agg(F.count(F.lit(1)).alias("n_orders"))
        write_batch_partials(added, added_path, batch_id)
        counts = spark.read.schema(added.schema).parquet(added_path).groupBy("order_status")
        counts.agg(F.sum("n_orders").alias("n_orders")).write.mode("overwrite").parquet(target_path)

    return start_batches(new_status_orders(stream), write, checkpoint_path, available_now, interval)


# Hourly orders ---------------------------------------------------------------------------


def _hourly_partials(batch: DataFrame) -> DataFrame:
    ts = parse_timestamp(F.col("order_purchase_timestamp"), "order_purchase_timestamp")
    rows = stage(batch.select("order_id", "order_purchase_timestamp"), {}).select(
        "order_id", hour_start(ts).alias("window_start")
    )
    return rows.groupBy("window_start", "order_id").agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "month", F.date_format("window_start", "yyyyMM").cast("int")
    )


def start_hourly_orders(
    stream: DataFrame,
    partials_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Write per-batch (hour, order) row counts; late rows land in their own hour."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_partials(_hourly_partials(batch), partials_path, batch_id, ["month"])

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    return with_trigger(writer, available_now, interval).start()


def hourly_orders(spark: SparkSession, partials_path: str) -> DataFrame:
    """Orders and rows per purchase hour, over every batch written so far."""
    partials = spark.read.parquet(partials_path)
    return partials.groupBy("window_start").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("n_rows").cast("long").alias("n_rows"),
    )


# Daily order summary ------------------------------------------------------------------------


class DailySummaryStream:
    """The daily order summary, kept current while order items stream in.

    Orders, products and customers are read whole (``mart``); each batch of
    items is cleaned, joined to them as the fact defines, and reduced to
    per-fact-key partial counts and exact sums under its batch id. The days
    a batch touches are then recomputed from all partials of their months
    (the partition grain) and rewritten in the per-day table. ``merge`` keeps the
    number of stored files, and so the cost of a batch, from growing with the batches.
    """

    _KEYS = ("date_id", "order_id", "order_status", "product_id", "customer_id")

    def __init__(self, mart: Mart, partials_path: str, daily_path: str):
        self.mart = mart
        self.daily_path = daily_path
        items = mart.raw["raw_order_items"]
        self.stored = MonthlyPartials(items.sparkSession, partials_path, self.partials(items).schema, self._combined)
        self._finished = -1

    def partials(self, batch: DataFrame) -> DataFrame:
        """Counts and sums per fact key. A status is its own key: numbers can change as orders arrive.

        Items meet the orders before the customers, so a small batch takes few rows to them.
        """
        m = self.mart
        items = cleaning.clean_order_items(stage(batch, {})).select("order_id", "product_id", "price")
        items = items.join(m.dim_product_cat.select("product_id"), "product_id", "inner")
        orders = m.orders.select("order_id", "customer_id", "order_status", to_day("order_purchase_timestamp").alias("day"))
        orders = orders.where("order_status is not null and day is not null").withColumn("date_id", date_key("day")).drop("day")
        placed = spread(items.join(orders, "order_id", "inner"), "customer_id")
        joined = placed.join(m.customers.select("customer_id"), "customer_id", "inner")
        partials = joined.groupBy(*self._KEYS).agg(F.count(F.lit(1)).alias("n"), F.sum(exact("price")).alias("price_sum"))
        # Rebalancing spares every task a small file for each month.
        return partials.withColumn("month", (F.col("date_id") / 100).cast("int")).hint("rebalance", "month")

    def _combined(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*self._KEYS, "month").agg(F.sum("n").alias("n"), F.sum("price_sum").alias("price_sum"))

    def _days_from(self, partials: DataFrame) -> DataFrame:
        facts = partials.groupBy(*self._KEYS).agg(
            F.sum("n").alias("order_quantity"),
            round_money(F.sum("price_sum")).alias("price"),
        )
        daily = facts.groupBy("date_id").agg(
            F.sum("order_quantity").cast("long").alias("order_quantity"),
            round_money(F.sum(exact("price"))).alias("price"),
        )
        return daily.select(day_start(date_of_key("date_id")).alias("date"), "date_id", "order_quantity", "price")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        months = self.stored.write(self.partials(batch), batch_id)
        if months:
            (
                self._days_from(self.stored.read(months))
                .withColumn("month", (F.col("date_id") / 100).cast("int"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("month")
                .parquet(self.daily_path)
            )
        self._finished = max(self._finished, batch_id)

    def merge(self) -> None:
        """Merge the small files of the batches that this run has finished. Call it while the stream is stopped."""
        self.stored.merge(self._finished)

    def report(self) -> DataFrame:
        """The daily summary, computed anew from all stored partial results."""
        return self._days_from(self.stored.read())

    def start(self, stream: DataFrame, checkpoint_path: str, available_now: bool = True, interval: str = "10 seconds"):
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint_path)
        return with_trigger(writer, available_now, interval).start()

    def result(self, spark: SparkSession) -> DataFrame:
        """The per-day table as kept by the stream."""
        return spark.read.parquet(self.daily_path).select("date", "date_id", "order_quantity", "price")


# Jobs over a source folder -----------------------------------------------------------

# A batch takes as many files as fit in this size, so that the fixed cost of a
# batch is not paid for every small part file.
BATCH_BYTES = 512 << 20


def stream_of(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    """An export as a stream of its files: one file, or the part files of a folder."""
    path = f"{source_dir}/{dataset}.parquet"
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return read_landing(spark, path, schema, max_bytes_per_trigger=BATCH_BYTES)
    return read_landing(spark, source_dir, schema, file_glob=f"{dataset}.parquet", max_bytes_per_trigger=BATCH_BYTES)


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def stream_order_status_counts(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct orders per status, with the orders export read as a stream.

    With a ``work_dir``, a later call goes on from where the last one stopped.
    """
    work = work_dir or new_work_dir(spark, "stream-status")
    run_to_end(start_status_counts(stream_of(spark, source_dir, "raw_orders"), f"{work}/counts", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/counts")


def stream_hourly_orders(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Orders and rows per purchase hour, with the orders export read as a stream.

    With a ``work_dir``, a later call goes on from where the last one stopped.
    """
    work = work_dir or new_work_dir(spark, "stream-hourly")
    run_to_end(start_hourly_orders(stream_of(spark, source_dir, "raw_orders"), f"{work}/partials", f"{work}/checkpoint"))
    return hourly_orders(spark, f"{work}/partials")


def stream_daily_order_summary(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """The daily order summary, with the items export read as a stream.

    With a ``work_dir``, a later call goes on from where the last one stopped.
    """
    work = work_dir or new_work_dir(spark, "stream-daily")
    job = DailySummaryStream(Mart.from_folder(spark, source_dir), f"{work}/partials", f"{work}/daily")
    run_to_end(job.start(stream_of(spark, source_dir, "raw_order_items"), f"{work}/checkpoint"))
    return job.result(spark)


# Reference SQL (DuckDB, over one view per raw export) --------------------------

STREAM_ORDER_STATUS_COUNTS_SQL = f"""SELECT order_status,
       CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders
FROM raw_orders GROUP BY order_status"""

STREAM_HOURLY_ORDERS_SQL = f"""SELECT date_trunc('hour', {ts('order_purchase_timestamp')}) AS window_start,
       CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders, CAST(count(*) AS BIGINT) AS n_rows
FROM raw_orders GROUP BY date_trunc('hour', {ts('order_purchase_timestamp')})"""
