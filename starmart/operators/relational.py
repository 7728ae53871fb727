"""Reusable table operators, parameterised by column names.

Each is a thin composition of DataFrame calls so Catalyst can optimise across
them: filters and projections push into the scans, and joins pick their
strategy from sizes Spark measures (adaptive execution re-plans a join as a
broadcast at run time when one side turns out small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop every row with a null (or NaN) in any column; empty strings stay."""
    return df.na.drop(how="any")


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | list[str]) -> DataFrame:
    """Inner-join a lookup table; rows without a match are dropped.

    Spark decides how: a lookup whose size is under
    ``spark.sql.autoBroadcastJoinThreshold`` is broadcast, and adaptive
    execution re-checks the measured size at run time; a larger one is a
    shuffle join, with hot keys split by skew-join handling.
    """
    return df.join(lookup, on, "inner")


def join_existence(df: DataFrame, other: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` that have at least one match in ``other`` (a semi join)."""
    return df.join(other, on, "left_semi")


def union_distinct(first: DataFrame, second: DataFrame) -> DataFrame:
    """Rows of both inputs, by column name, without duplicates."""
    return first.unionByName(second).distinct()


def collation_order(col: Column | str) -> list[Column]:
    """Sort keys for text in Unicode root collation, then code points, nulls last."""
    c = F.col(col) if isinstance(col, str) else col
    return [F.collate(c, "UNICODE").asc_nulls_last(), c.asc_nulls_last()]


def surrogate_key(df: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """Number the distinct values of a column 1, 2, ... in collation order.

    Null, when present, gets the last number. The window is global, so it
    runs after ``distinct()``, over the (small) set of distinct values only.
    """
    values = df.select(value_col).distinct()
    numbered = values.withColumn(
        key_col, F.row_number().over(Window.orderBy(*collation_order(value_col))).cast("long")
    )
    return numbered.select(key_col, value_col)


def sort_desc(df: DataFrame, col: str) -> DataFrame:
    """Sort newest (largest) first; null keys come first."""
    return df.orderBy(F.col(col).desc_nulls_first())


def join_on_day(df: DataFrame, ts_col: str, dim_date: DataFrame, date_col: str = "date") -> DataFrame:
    """Join each row to the date dimension row of its timestamp's calendar day."""
    return df.join(dim_date, F.to_date(df[ts_col]) == F.to_date(dim_date[date_col]), "inner")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt out by ``keys`` over all of the session's shuffle partitions.

    Adaptive execution combines partitions by their compressed size. Ids and
    prices that compress well then fill one task with millions of groups. Use
    this before a join whose rows are grouped in the same task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
