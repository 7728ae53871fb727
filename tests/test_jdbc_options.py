"""JDBC reader and writer argument handling (no database is contacted)."""

from __future__ import annotations

import pytest

from starmart.sources.jdbc import read_jdbc, write_jdbc


def test_read_needs_exactly_one_of_table_and_query(spark):
    with pytest.raises(ValueError, match="exactly one"):
        read_jdbc(spark, "jdbc:none://", table="t", query="select 1")
    with pytest.raises(ValueError, match="exactly one"):
        read_jdbc(spark, "jdbc:none://")


def test_partitioned_read_needs_a_table(spark):
    with pytest.raises(ValueError, match="need a table"):
        read_jdbc(spark, "jdbc:none://", query="select 1", partition_column="id", lower_bound=0, upper_bound=9)


def test_write_accepts_only_replace_or_append(spark):
    df = spark.createDataFrame([(1,)], "id long")
    with pytest.raises(ValueError, match="unsupported JDBC write mode"):
        write_jdbc(df, "jdbc:none://", "t", mode="ignore")
