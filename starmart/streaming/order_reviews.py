"""Reviews matched to their orders while both exports stream in.

A join that waits in a stream's memory has to forget old rows, and then loses
what comes months late. Here rows wait on storage, by the month of their time. A
batch reads only the months that its own rows can match, so its work is
bounded by the time bound however long the stream runs, and a late row finds
the rows of its own time.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starmart.functions.timefmt import parse_timestamp, seconds_between
from starmart.operators.relational import spread
from starmart.session import new_work_dir
from starmart.sources.staging import stage
from starmart.streaming.jobs import run_to_end, start_batches, stream_of
from starmart.streaming.partials import MonthlyPartials

DAY_SECONDS = 86_400
ROWS = "is_review boolean, order_id string, review_id string, review_score bigint, at timestamp_ntz, month int"
MATCHES = "order_id string, review_id string, review_score bigint, purchased_at timestamp_ntz, review_created_at timestamp_ntz, month int"


def month_of(time: str):
    return (F.year(time) * 100 + F.month(time)).cast("int")


def months_near(months: list[int], days: int) -> list[int]:
    """All months with a day at most so many days before or after one of these months."""
    starts = [date(month // 100, month % 100, 1) for month in months]
    near = (start + timedelta(offset) for start in starts for offset in range(-days, 31 + days))
    return sorted({day.year * 100 + day.month for day in near})


def orders_and_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rows of both exports in one form; those without order or time match nothing and are left out."""
    bought = stage(orders.select("order_id", "order_purchase_timestamp"), {})
    written = stage(reviews.select("order_id", "review_id", "review_score", "review_creation_date"), {})
    rows = bought.select(
        F.lit(False).alias("is_review"),
        "order_id",
        F.lit(None).cast("string").alias("review_id"),
        F.lit(None).cast("long").alias("review_score"),
        parse_timestamp("order_purchase_timestamp", "order_purchase_timestamp").alias("at"),
    ).union(
        written.select(F.lit(True), "order_id", "review_id", F.col("review_score").cast("long"), parse_timestamp("review_creation_date", "review_creation_date"))
    )
    return rows.where("order_id is not null and at is not null").withColumn("month", month_of("at"))


class OrderReviewStream:
    """Pairs of an order and a review written within some days of the purchase, each delivered once.

    Every batch stores its rows, then pairs those not seen before with all rows
    stored so far. So a pair is found when its second row arrives, whichever that is, and
    repeated rows find nothing new. A batch that runs again replaces what it wrote.
    """

    def __init__(self, spark: SparkSession, path: str, within_days: int = 30):
        self.within_days = within_days
        self.rows = MonthlyPartials(spark, f"{path}/rows", StructType.fromDDL(ROWS), DataFrame.distinct)
        self.matches = MonthlyPartials(spark, f"{path}/matches", StructType.fromDDL(MATCHES), DataFrame.distinct)
        self._finished = -1

    def _new_pairs(self, fresh: DataFrame, earlier: DataFrame) -> DataFrame:
        """Pairs with at least one row that no earlier batch brought.

        Rows are dealt out by order once; telling new rows from repeated ones and pairing them both keep that order.
        """
        rows = spread(fresh.withColumn("is_new", F.lit(True)).unionByName(earlier.withColumn("is_new", F.lit(False))), "order_id")
        rows = rows.groupBy(*self.rows.schema.names).agg(F.min("is_new").alias("is_new"))
        bought = rows.where("not is_review").select("order_id", F.col("at").alias("purchased_at"), F.col("is_new").alias("new_order"))
        written = rows.where("is_review").select("order_id", "review_id", "review_score", F.col("at").alias("review_created_at"), "is_new")
        waited = seconds_between("purchased_at", "review_created_at")
        in_time = (F.col("purchased_at") <= F.col("review_created_at")) & (waited <= self.within_days * DAY_SECONDS)
        pairs = bought.join(written, "order_id").where(in_time & (F.col("new_order") | F.col("is_new")))
        return pairs.withColumn("month", month_of("purchased_at")).select(*self.matches.schema.names)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        months = self.rows.write(batch, batch_id)
        if months:
            earlier = self.rows.read(months_near(months, self.within_days), before=batch_id)
            # Rebalancing spares every task a small file for each month.
            self.matches.write(self._new_pairs(self.rows.of_batch(batch_id), earlier).hint("rebalance", "month"), batch_id)
        self._finished = max(self._finished, batch_id)

    def start(self, orders: DataFrame, reviews: DataFrame, checkpoint_path: str, available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
        return start_batches(orders_and_reviews(orders, reviews), self.process, checkpoint_path, available_now, interval)

    def merge(self) -> None:
        """Merge the small files of the batches that this run has finished. Call it while the stream is stopped."""
        self.matches.merge(self._finished)
        self.rows.merge(self._finished)

    def result(self) -> DataFrame:
        """All pairs found so far, with the days from purchase to review."""
        days = seconds_between("purchased_at", "review_created_at") / DAY_SECONDS
        return self.matches.read().drop("month").withColumn("days_to_review", days.cast("double"))


def stream_orders_with_reviews(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Reviews written within 30 days of the purchase, with their orders, from both exports read as streams.

    With a ``work_dir``, a later call goes on from where the last one stopped.
    """
    work = work_dir or new_work_dir(spark, "stream-reviews")
    job = OrderReviewStream(spark, work)
    run_to_end(job.start(stream_of(spark, source_dir, "raw_orders"), stream_of(spark, source_dir, "raw_order_reviews"), f"{work}/checkpoint"))
    return job.result()
