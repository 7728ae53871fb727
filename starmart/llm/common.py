"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir


def whole_text(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def as_variable(value: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, zero: Column, kind: str, add: Callable[[Column, Column], Column], chunk: int = 64) -> Column:
    """What each value of an array makes with all before it, like a running sum.

    ``add`` must be associative, with ``zero`` as its neutral value of type
    ``kind``. Growing an array copies it, so chunks are added up first, and then
    the values within each. Without that, time would grow with the square of the array's size.
    """

    def grown(part: Column, start: Column) -> Column:
        """The start and what each value makes of it."""
        return F.aggregate(part, F.array(start).cast(f"array<{kind}>"), lambda seen, value: F.concat(seen, F.array(add(F.element_at(seen, -1), value))))

    def in_chunks(values: Column) -> Column:
        last = F.floor((F.size(values) - 1) / chunk).cast("int")
        chunks = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(values, i * chunk + 1, F.lit(chunk)))
        return F.when(F.size(values) > 0, as_variable(chunks, within)).otherwise(F.array().cast(f"array<{kind}>"))

    def within(chunks: Column) -> Column:
        starts = grown(F.transform(chunks, lambda part: F.aggregate(part, zero, add)), zero)
        rest = lambda part, start: F.slice(grown(part, start), F.lit(2), F.size(part))
        return as_variable(starts, lambda starts: F.flatten(F.transform(chunks, lambda part, i: rest(part, starts[i]))))

    return as_variable(values, in_chunks)


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Write the frame to the session's shared checkpoint folder and read it from there."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def cut_at_keys(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Cut a stream that is sorted on an integer key into pieces of one key each; a key can have several."""
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            yield int(keys[start]), batch.slice(start, end - start)


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut a stream that is sorted on an integer key into one table per key."""
    for _, pieces in groupby(cut_at_keys(batches, key), lambda piece: piece[0]):
        yield pa.Table.from_batches([piece for _, piece in pieces])


def text_slices(texts: list[str], most_chars: int = 2_000_000) -> Iterator[slice]:
    """Slices of a list of texts with about this many characters each; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most_chars:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
