"""Layered Parquet storage: ``<root>/<layer>/<table>/``.

Each replace writes a complete new version folder of the table and becomes
visible only when Spark's job commit has written the ``_SUCCESS`` marker.
Readers always take the newest committed version, so a write that stops
part-way is never seen: the table keeps showing its previous contents until
a rerun commits a new version. Appends add files to the current version.

Paths go through Hadoop's FileSystem API, so the root can be any cluster
file system Spark can write (HDFS, object stores, a shared mount).
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LAYERS = ("stg", "cln", "dm")
_COMMITTED = "_SUCCESS"
# Most of the stored bytes are hexadecimal ids, which take half the space with zstd.
COMPRESSION = "zstd"


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, found = hadoop_fs(spark, path)
    return fs.getFileStatus(found).isDirectory()


def _new_version_name() -> str:
    # Sortable by commit time; the suffix keeps concurrent writers apart.
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class WriteResult:
    layer: str
    table_name: str
    row_count: int
    path: str


class LayerStore:
    """Tables grouped in layers (stg, cln, dm) under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, list[str]] = {}
        self._counted: dict[str, tuple[int, int]] = {}  # by version folder: its bytes and rows when it was written

    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def versions(self, layer: str, table: str) -> list[str]:
        """Committed version folders of a table, oldest first."""
        fs, base = hadoop_fs(self.spark, self.table_dir(layer, table))
        if not fs.exists(base):
            return []
        names = []
        for status in fs.listStatus(base):
            p = status.getPath()
            if status.isDirectory() and p.getName().startswith("v") and fs.exists(p.suffix("/" + _COMMITTED)):
                names.append(p.getName())
        return sorted(names)

    def current_path(self, layer: str, table: str) -> str | None:
        versions = self.versions(layer, table)
        return f"{self.table_dir(layer, table)}/{versions[-1]}" if versions else None

    def exists(self, layer: str, table: str) -> bool:
        return self.current_path(layer, table) is not None

    def read(self, layer: str, table: str) -> DataFrame:
        path = self.current_path(layer, table)
        if path is None:
            raise FileNotFoundError(f"table {layer}.{table} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def _stored_bytes(self, path: str) -> int:
        fs, folder = hadoop_fs(self.spark, path)
        return fs.getContentSummary(folder).getLength()

    def row_count(self, layer: str, table: str) -> int:
        """The number of rows of a table.

        It is known if this store object wrote the table and no rows were appended
        since, which shows in the size of its files; else the rows are counted.
        """
        path = self.current_path(layer, table)
        size, rows = self._counted.get(path, (None, 0))
        return rows if path and size == self._stored_bytes(path) else self.read(layer, table).count()

    def tables(self) -> list[tuple[str, str]]:
        """(layer, table) of every table with a committed version."""
        found = []
        for layer in LAYERS:
            fs, base = hadoop_fs(self.spark, f"{self.root}/{layer}")
            if not fs.exists(base):
                continue
            for status in fs.listStatus(base):
                name = status.getPath().getName()
                if status.isDirectory() and self.exists(layer, name):
                    found.append((layer, name))
        return sorted(found)

    def register_views(self) -> list[str]:
        """Expose each table's current version as a temporary view named after it.

        Table names are unique across layers (``stg_*``, ``t_*``, ``dim_*``,
        ``fact_*``), so SQL can name them directly. Call again after a
        refresh to point the views at the new versions.
        """
        names = []
        for layer, table in self.tables():
            self.read(layer, table).createOrReplaceTempView(table)
            names.append(table)
        return names

    def replace(self, df: DataFrame, layer: str, table: str, publish: bool = True) -> WriteResult:
        """Write ``df`` as the table's new contents and schema; return its row count.

        Without ``publish`` readers keep seeing the old version until
        :meth:`publish` is called, so that tables which depend on each other
        can be written one after another and shown together.

        Rows are counted while they are written (no second pass). Of the
        versions that this store object wrote, the last two are kept, so a
        reader of the one before is not cut off.
        """
        path = f"{self.table_dir(layer, table)}/{_new_version_name()}"
        obs = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:6]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").option("compression", COMPRESSION)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", str(publish).lower()).parquet(path)
        self._written.setdefault(f"{layer}.{table}", []).append(path)
        self._counted[path] = self._stored_bytes(path), int(obs.get["n"])
        if publish:
            self._keep_two(layer, table)
        return WriteResult(layer, table, int(obs.get["n"]), path)

    def _keep_two(self, layer: str, table: str) -> None:
        own = self._written.get(f"{layer}.{table}", [])
        while len(own) > 2:
            fs, old = hadoop_fs(self.spark, own.pop(0))
            fs.delete(old, True)

    def publish(self, *written: WriteResult) -> None:
        """Make versions that were written without it visible to readers."""
        for result in written:
            fs, marker = hadoop_fs(self.spark, f"{result.path}/{_COMMITTED}")
            fs.create(marker).close()
            self._keep_two(result.layer, result.table_name)

    def drop_old_versions(self) -> None:
        """Delete every version but the current one of each table, unfinished ones included.

        Only versions that this store object wrote are deleted. If other runs left
        some, nothing is deleted and the error names them.
        """
        old, foreign = [], []
        for layer, table in self.tables():
            fs, base = hadoop_fs(self.spark, self.table_dir(layer, table))
            current, own = self.current_path(layer, table), self._written.get(f"{layer}.{table}", [])
            paths = [f"{self.table_dir(layer, table)}/{status.getPath().getName()}" for status in fs.listStatus(base)]
            old += [(own, path) for path in paths if path != current]
            foreign += [path for path in paths if path != current and path not in own]
        if foreign:
            raise RuntimeError(f"versions that other runs wrote are left: {', '.join(foreign)}")
        for own, path in old:
            fs, folder = hadoop_fs(self.spark, path)
            fs.delete(folder, True)
            own.remove(path)

    def append(self, df: DataFrame, layer: str, table: str) -> WriteResult:
        """Append rows, matching columns by name; create the table if needed.

        The batch is aligned to the table's columns: a column the table lacks
        is rejected before anything is written, a missing column gets null,
        and values are cast to the table's types. Repeated rows are kept.
        """
        current = self.current_path(layer, table)
        if current is None:
            return self.replace(df, layer, table)
        target = self.spark.read.parquet(current).schema
        known = {f.name for f in target.fields}
        unknown = [c for c in df.columns if c not in known]
        if unknown:
            raise ValueError(f"cannot append to {layer}.{table}: unknown columns {unknown}")
        present = set(df.columns)
        aligned = df.select(
            *[
                (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in target.fields
            ]
        )
        obs = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:6]}")
        aligned.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append").option("compression", COMPRESSION).parquet(current)
        return WriteResult(layer, table, int(obs.get["n"]), current)
