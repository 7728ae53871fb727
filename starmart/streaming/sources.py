"""Streaming reads of raw exports landing in a folder.

Streams always read with a fixed schema (inference needs the whole data,
which a stream never has). Progress lives in a checkpoint folder, so a
stopped query restarts where it left off and every file is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    fmt: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the files that land in ``landing_dir``, in arrival order.

    ``file_glob`` restricts the stream to matching file names (for a folder
    that holds several datasets); ``max_files_per_trigger`` or
    ``max_bytes_per_trigger`` bounds the size of each
    micro-batch. Many small files are best bounded by bytes, as every batch
    has a fixed cost.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(header="true", quote='"', escape='"', multiLine="true")
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.load(landing_dir)


def write_batch_partials(
    df: DataFrame, path: str, batch_id: int, partition_cols: list[str] | tuple[str, ...] = ()
) -> None:
    """Write one micro-batch's partial results so that replaying it is harmless.

    Rows go to partitions keyed by ``batch_id`` (and ``partition_cols``)
    with dynamic partition overwrite: if the batch runs again after a
    failure, it replaces its own earlier output instead of adding to it.
    """
    (
        df.selectExpr("*", f"CAST({int(batch_id)} AS BIGINT) AS batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols, "batch_id")
        .parquet(path)
    )
