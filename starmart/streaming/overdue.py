"""Orders whose estimated delivery day passes without delivery, reported as it happens.

The stream's clock is the latest purchase time it has read. Spark keeps a few
numbers per order in its state and hands on those of the orders that a batch
touches. They are stored by the months of their estimated days. A batch then looks only at the
months it touches and those that the clock has passed since the batch before, so an order
is reported when the clock gets there, even if no further row of it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starmart.functions.timefmt import parse_timestamp, to_day
from starmart.session import new_work_dir
from starmart.sources.staging import stage
from starmart.sources.store import hadoop_fs
from starmart.streaming.jobs import run_to_end, stream_of, with_trigger
from starmart.streaming.order_reviews import month_of
from starmart.streaming.partials import MonthlyPartials
from starmart.streaming.sources import write_batch_partials

STATES = "order_id string, estimated date, delivered date, canceled boolean, clock date, batch long, month int"
CHANGES = "order_id string, overdue boolean, estimated date, delivered date, batch long, month int"


def order_states(orders: DataFrame) -> DataFrame:
    """What all rows of an order say together, with every month in which they expect it."""
    rows = stage(orders.select("order_id", "order_status", "order_purchase_timestamp", "order_estimated_delivery_date", "order_delivered_customer_date"), {})
    day = lambda name: to_day(parse_timestamp(name, name))
    followed = rows.where("order_id is not null").select(
        "order_id",
        day("order_purchase_timestamp").alias("clock"),
        day("order_estimated_delivery_date").alias("estimated"),
        day("order_delivered_customer_date").alias("delivered"),
        F.coalesce(F.col("order_status").rlike(r"(?i)^\s*canceled\s*$"), F.lit(False)).alias("canceled"),
    )
    return followed.groupBy("order_id").agg(
        F.max("estimated").alias("estimated"),
        F.min("delivered").alias("delivered"),
        F.max("canceled").alias("canceled"),
        F.max("clock").alias("clock"),
        F.collect_set(month_of("estimated")).alias("months"),
    )


def latest(rows: DataFrame, *keys: str) -> DataFrame:
    """The newest row of each order, or of each order and further keys."""
    values = [name for name in rows.columns if name not in ("order_id", "month")]
    newest = rows.groupBy("order_id", *keys).agg(F.max_by(F.struct(*values), "batch").alias("now"))
    return newest.select("order_id", "now.*", *keys)


def latest_by_month(rows: DataFrame) -> DataFrame:
    return latest(rows, "month")


class OverdueOrders:
    """The states of all orders and the changes to the report, each stored once, under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.clocks = spark, f"{path}/clock"
        self.states = MonthlyPartials(spark, f"{path}/states", StructType.fromDDL(STATES), latest_by_month)
        self.changes = MonthlyPartials(spark, f"{path}/changes", StructType.fromDDL(CHANGES), latest_by_month)

    def _clock_before(self, batch_id: int):
        """The clock's day as the batches before this one left it, None at first."""
        fs, folder = hadoop_fs(self.spark, self.clocks)
        if not fs.exists(folder):
            return None
        clocks = self.spark.read.schema("clock date, batch_id long").parquet(self.clocks)
        return clocks.where(F.col("batch_id") < batch_id).agg(F.max("clock")).first()[0]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Store the states of the orders that a batch touches, then report what has changed."""
        # An order without an estimate is kept under month 0, as it still moves the clock.
        months = F.when(F.size("months") > 0, F.col("months")).otherwise(F.array(F.lit(0)))
        states = batch.withColumns({"batch": F.lit(batch_id).cast("long"), "month": F.explode(months)}).drop("months")
        # Each task of the state holds all months and would write a small file for each; so a month gets eight at most.
        touched = self.states.write(states.repartition("month", F.pmod(F.xxhash64("order_id"), F.lit(8))), batch_id)
        before = self._clock_before(batch_id)
        clock = max(filter(None, (before, self.states.of_batch(batch_id).agg(F.max("clock")).first()[0])), default=None)
        if clock is None:
            return
        write_batch_partials(self.spark.createDataFrame([(clock,)], "clock date"), self.clocks, batch_id)

        number = lambda day: day.year * 100 + day.month
        in_reach = F.col("month").isin(touched) | F.col("month").between(number(before or clock), number(clock))
        now = latest(self.states.read(before=batch_id + 1).where(in_reach))
        passed = F.col("estimated") < F.lit(clock)
        newly_passed = passed & (F.lit(before is None) | (F.col("estimated") >= F.lit(before)))
        overdue = F.coalesce(passed & ~F.col("canceled") & (F.col("delivered").isNull() | (F.col("delivered") > F.col("estimated"))), F.lit(False))
        now = now.where((F.col("batch") == batch_id) | newly_passed).select("order_id", overdue.alias("overdue"), "estimated", "delivered")
        said = latest(self.changes.read(before=batch_id).where(in_reach)).select("order_id", F.struct("overdue", "estimated", "delivered").alias("said"))
        changed = F.when(F.col("overdue"), ~F.struct("overdue", "estimated", "delivered").eqNullSafe(F.col("said"))).otherwise(F.coalesce("said.overdue", F.lit(False)))
        found = now.join(said, "order_id", "left").where(changed).drop("said")
        self.changes.write(found.withColumns({"batch": F.lit(batch_id).cast("long"), "month": month_of("estimated")}), batch_id)

    def report(self) -> DataFrame:
        """One row per order that is overdue as things stand."""
        return latest(self.changes.read()).where("overdue").select("order_id", F.col("estimated").alias("estimated_date"), F.col("delivered").alias("delivered_date"))


def start_overdue_orders(orders: DataFrame, target_path: str, checkpoint_path: str, available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Store each change to the report under ``target_path``, once, also across restarts."""
    process = OverdueOrders(orders.sparkSession, target_path).process
    writer = order_states(orders).writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint_path)
    return with_trigger(writer, available_now, interval).start()


def overdue_orders(spark: SparkSession, target_path: str) -> DataFrame:
    """The report as it stands: one row per overdue order."""
    return OverdueOrders(spark, target_path).report()


def stream_overdue_orders(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Orders past their estimated day without delivery, with the orders export read as a stream.

    With a ``work_dir``, a later call goes on from where the last one stopped.
    """
    work = work_dir or new_work_dir(spark, "stream-overdue")
    run_to_end(start_overdue_orders(stream_of(spark, source_dir, "raw_orders"), f"{work}/changes", f"{work}/checkpoint"))
    return overdue_orders(spark, f"{work}/changes")
