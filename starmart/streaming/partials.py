"""Partial results that a stream's batches leave behind, and merging them.

Batches write small files by month and batch. A merge adds up all finished
batches into one set of files per month they touched, in a new folder that
counts only once Spark has committed it. From then on readers take a month from its
newest merge and leave the merged batches out, whether their files are still
there or not. So a merge that stops at any point loses nothing and counts
nothing twice, and the next one clears away what is left.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.sources.store import hadoop_fs
from starmart.streaming.sources import write_batch_partials


class MonthlyPartials:
    """Partial results with a ``month`` column, under one path."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, combine: Callable[[DataFrame], DataFrame]):
        """``combine`` adds up partial results of the same keys and keeps their columns."""
        self.spark, self.schema, self.combine = spark, schema, combine
        self.batches, self.merged = path, f"{path.rstrip('/')}-merged"
        self._written: set[str] = set()

    def _folders(self, path: str) -> list[str]:
        fs, folder = hadoop_fs(self.spark, path)
        return sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()) if fs.exists(folder) else []

    def _merges(self) -> list[str]:
        """Names of the committed merges, oldest first; each begins with its last batch."""
        done = lambda name: (found := hadoop_fs(self.spark, f"{self.merged}/{name}/_SUCCESS"))[0].exists(found[1])
        return [name for name in self._folders(self.merged) if name.startswith("merge=") and done(name)]

    @staticmethod
    def _last_batch(merges: list[str]) -> int:
        return int(merges[-1].removeprefix("merge=").split("-")[0]) if merges else -1

    def write(self, partials: DataFrame, batch_id: int) -> list[int]:
        """Store a batch's results; return the months it touched. A batch that runs again replaces what it wrote, or changes nothing if it is merged."""
        if batch_id <= self._last_batch(self._merges()):
            return []
        write_batch_partials(partials, self.batches, batch_id, ["month"])
        months = [row.month for row in self.of_batch(batch_id).select("month").distinct().collect()]  # as many as the calendar has
        self._written |= {f"{self.batches}/month={month}/batch_id={batch_id}" for month in months}
        return months

    def _of_batches(self) -> DataFrame:
        fs, folder = hadoop_fs(self.spark, self.batches)
        if not fs.exists(folder):  # nothing written so far
            return self.spark.createDataFrame([], StructType([*self.schema.fields]).add("batch_id", "long"))
        return self.spark.read.schema(StructType([*self.schema.fields]).add("batch_id", "long")).parquet(self.batches)

    def of_batch(self, batch_id: int) -> DataFrame:
        """What one batch has stored, until it is merged."""
        return self._of_batches().where(F.col("batch_id") == batch_id).select(*self.schema.names)

    def read(self, months: list[int] | None = None, before: int | None = None) -> DataFrame:
        """All partial results, or those of some months or of the batches before one, each counted once."""
        merges = self._merges()
        newest = {folder: f"{self.merged}/{merge}/{folder}" for merge in merges for folder in self._folders(f"{self.merged}/{merge}")}
        rows = self._of_batches().where(F.col("batch_id") > self._last_batch(merges))
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        rows = rows.select(*self.schema.names)
        if newest:
            merged = self.spark.read.option("basePath", self.merged).schema(self.schema).parquet(*newest.values())
            rows = rows.unionByName(merged.select(*self.schema.names))
        return rows if months is None else rows.where(F.col("month").isin(months))

    def merge(self, last_batch: int) -> None:
        """Merge all batches up to ``last_batch``, which must be finished. Merging again changes nothing."""
        self._clear_away()
        before = self._last_batch(self._merges())
        fresh = self._of_batches().where(F.col("batch_id").between(before + 1, last_batch))
        months = [row.month for row in fresh.select("month").distinct().collect()]
        if not months:
            return
        path = f"{self.merged}/merge={last_batch:012d}-{uuid.uuid4().hex[:8]}"
        columns = {field.name: F.col(field.name).cast(field.dataType) for field in self.schema}
        # Rebalancing gives a month one file, or several where it is large.
        self.combine(self.read(months)).withColumns(columns).hint("rebalance", "month").write.partitionBy("month").parquet(path)
        self._written |= {f"{path}/month={month}" for month in months}
        self._clear_away()

    def _clear_away(self) -> None:
        """Delete what merges have replaced, of the files that this object wrote. Others' files are never read again."""
        merges = self._merges()
        newest = {folder: merge for merge in merges for folder in self._folders(f"{self.merged}/{merge}")}
        for path in sorted(self._written):
            parent, name = path.rsplit("/", 1)
            if name.startswith("batch_id="):
                replaced = int(name.removeprefix("batch_id=")) <= self._last_batch(merges)
            else:
                replaced = newest.get(name, "") > parent.rsplit("/", 1)[1]
            if replaced:
                fs, folder = hadoop_fs(self.spark, path)
                fs.delete(folder, True)
                self._written.remove(path)
