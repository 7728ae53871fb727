"""Keeping the order fact current by merging batches instead of rebuilding.

Orders, their item lines and the fact are kept as Parquet tables partitioned
by the month of the order's purchase (orders without a purchase time and item
lines whose order is unknown sit in month 0). Batches are cut by that month,
so rows are keyed by (order id, month): a batch of newly exported orders and
items replaces those orders' rows and item lines within its months. Only
those months are read and rewritten, so a merge costs the size of the batch's
months, not of the whole history; besides them it reads the ids of all
products and customers.

The stored fact holds each order's status as text. Status keys are numbered
when the fact is read, from the statuses kept per month, so a new status
renumbers the keys of all rows and no stored row can hold an outdated one.

A merge is idempotent: loading the same batch again replaces the same rows
with the same rows. A merge that stops part-way is repaired by loading the
batch again.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import cleaning, mart
from starmart.sources.staging import stage
from starmart.sources.store import COMPRESSION, hadoop_fs

MONTH = "month"
# Where item lines of orders outside their batch wait until their months are looked up.
UNPLACED = -1
FACT_COLUMNS = (
    "order_id",
    "order_quantity",
    "price",
    "order_status_id",
    "purchase_date_id",
    "product_id",
    "customer_id",
)


def purchase_month(ts_col: str = "order_purchase_timestamp"):
    """The yyyymm number of a timestamp's month."""
    c = F.col(ts_col)
    return (F.year(c) * 100 + F.month(c)).cast("int")


class FactMerger:
    """The order fact and the state it is built from, under one root folder.

    ``dim_product_cat`` and ``customers`` are the product and customer sides
    of the fact, read whole; batches bring orders and their item lines.
    """

    def __init__(self, spark: SparkSession, root: str, dim_product_cat: DataFrame, customers: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        # The product and customer sides are written once, so no merge
        # recomputes them from their sources.
        self.dim_product_cat = self._materialize(dim_product_cat.select("product_id"), "products")
        self.customers = self._bucketed(customers.select("customer_id"), "customer_id", "customers")

    def _materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under the work folder and read it back (cuts its lineage)."""
        path = self._path(f"incoming/{name}-{uuid.uuid4().hex[:12]}")
        df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _bucketed(self, df: DataFrame, key: str, name: str) -> DataFrame:
        """Write ``df`` in buckets of ``key``, so that joining it to a batch shuffles the batch only.

        Buckets need a table name while they are written and opened. Dropping it leaves the files.
        """
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        table = f"{name}_{uuid.uuid4().hex}"
        writer = df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).option("compression", COMPRESSION)
        writer.option("path", self._path(f"incoming/{table}")).saveAsTable(table)
        bucketed = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return bucketed

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _months(self, path: str) -> set[int]:
        """The months that have a partition under ``path``."""
        fs, folder = hadoop_fs(self.spark, path)
        names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
        return {int(name.removeprefix(f"{MONTH}=")) for name in names if name.startswith(f"{MONTH}=")}

    def read(self, name: str) -> DataFrame | None:
        return self.spark.read.parquet(self._path(name)) if self._months(self._path(name)) else None

    def _write_months(self, df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
        """Write rows in partitions by month and read them back, so that later steps don't compute them again."""
        df.write.mode(mode).option("compression", COMPRESSION).partitionBy(MONTH).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _aside(self, name: str) -> str:
        """A new folder for contents of a table that readers don't see yet."""
        return self._path(f"incoming/{name}-{uuid.uuid4().hex[:12]}")

    def _swap_in(self, aside: str, name: str) -> None:
        """Replace the month partitions present in ``aside``; others stay as they are.

        Months that the table doesn't have yet are moved into it, not copied.
        """
        months, table = self._months(aside), self._path(name)
        if months & self._months(table):
            (
                self.spark.read.parquet(aside)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .option("compression", COMPRESSION)
                .partitionBy(MONTH)
                .parquet(table)
            )
            return
        fs, folder = hadoop_fs(self.spark, table)
        fs.mkdirs(folder)
        for month in months:
            (_, source), (_, target) = (hadoop_fs(self.spark, f"{path}/{MONTH}={month}") for path in (aside, table))
            if not fs.rename(source, target):
                raise OSError(f"cannot move {source} to {target}")

    def fact(self) -> DataFrame:
        """The current order fact."""
        fact = self.read("fact_orders")
        if fact is None:
            raise FileNotFoundError("no batch has been merged yet")
        return fact.join(F.broadcast(self.dim_status_order()), "order_status").select(*FACT_COLUMNS)

    def dim_status_order(self) -> DataFrame:
        """The status keys of the current fact. Like any status dimension it is small, as it is numbered in one task."""
        return mart.build_dim_status_order(self.read("statuses"))

    def _place_items(self, batch_items: DataFrame, batch_orders: DataFrame, aside: str) -> DataFrame:
        """Write the batch's item lines to ``aside`` by the months they are kept in.

        Lines follow their orders. Those of orders outside the batch sit beside
        every month that their order already has, or in month 0 when it is
        unknown; stored orders are looked through only if there are such lines.
        """
        placed = batch_items.join(batch_orders.select("order_id", MONTH).distinct(), "order_id", "left")
        items = self._write_months(placed.withColumn(MONTH, F.coalesce(MONTH, F.lit(UNPLACED))), aside)
        if UNPLACED not in self._months(aside):
            return items
        strangers, old_orders = items.where(F.col(MONTH) == UNPLACED).drop(MONTH), self.read("orders")
        if old_orders is None:
            placed = strangers.withColumn(MONTH, F.lit(0))
        else:
            months = old_orders.select("order_id", MONTH).join(strangers.select("order_id").distinct(), "order_id", "left_semi").distinct()
            placed = strangers.join(months, "order_id", "left").withColumn(MONTH, F.coalesce(MONTH, F.lit(0)))
        self._write_months(placed, aside, "append")
        fs, unplaced = hadoop_fs(self.spark, f"{aside}/{MONTH}={UNPLACED}")
        fs.delete(unplaced, True)
        return self.spark.read.schema(items.schema).parquet(aside)

    def merge(self, raw_orders: DataFrame, raw_order_items: DataFrame) -> None:
        """Merge one batch of raw orders and raw item lines into the fact.

        Orders are keyed by (order id, purchase month), the grain batches are
        cut at: a batch replaces the rows its orders have in its months and
        leaves rows of the same id in other months alone. Every new content is
        computed from the state before the merge and written aside, each step
        from what the one before has written; only when all tables are complete
        are their new month partitions swapped in.
        """
        asides = {name: self._aside(name) for name in ("orders", "order_items", "statuses", "fact_orders")}
        month = F.coalesce(purchase_month(), F.lit(0))
        orders = self._write_months(cleaning.clean_orders(stage(raw_orders, {})).withColumn(MONTH, month), asides["orders"])
        items = self._place_items(cleaning.clean_order_items(stage(raw_order_items, {})), orders, asides["order_items"])
        months = self._months(asides["orders"]) | self._months(asides["order_items"])
        order_keys = orders.select("order_id", MONTH).distinct()
        item_keys = items.select("order_id", MONTH).unionByName(order_keys).distinct()

        def with_kept(name: str, batch: DataFrame, keys: DataFrame) -> DataFrame:
            """The batch and the rows of its months that it doesn't replace; the batch as it is if its months are new."""
            if not months & self._months(self._path(name)):
                return batch
            # The months are given as literals so that scans skip all other partitions.
            kept = self.read(name).where(F.col(MONTH).isin(*months)).join(keys, ["order_id", MONTH], "left_anti")
            asides[name] = self._aside(name)
            return self._write_months(kept.unionByName(batch), asides[name])

        with ThreadPoolExecutor(max_workers=2) as pool:
            orders, items = pool.map(with_kept, ("orders", "order_items"), (orders, items), (order_keys, item_keys))
        statuses = self._write_months(orders.select("order_status", MONTH).distinct(), asides["statuses"])
        own_keys = statuses.select("order_status", F.col("order_status").alias("order_status_id")).distinct()
        fact = mart.build_fact_orders(orders, items, own_keys, self.dim_product_cat, self.customers, partition_cols=(MONTH,))
        self._write_months(fact.withColumnRenamed("order_status_id", "order_status"), asides["fact_orders"])
        with ThreadPoolExecutor(max_workers=len(asides)) as pool:
            list(pool.map(self._swap_in, asides.values(), asides))
