"""Relational databases over JDBC.

Connection settings are passed per call as options (user, password, driver,
...) and never stored. Reads can be split into parallel range partitions on a
numeric or date column, so a large table is not pulled through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    options: dict[str, str] | None = None,
) -> None:
    """Write a DataFrame to a database table.

    ``overwrite`` drops and recreates the table with the DataFrame's schema;
    ``append`` keeps existing rows. Each task writes its partition in batches.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported JDBC write mode: {mode}")
    df.write.format("jdbc").options(**(options or {})).option("url", url).option("dbtable", table).mode(mode).save()


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table or the result of a query.

    Give exactly one of ``table`` and ``query``. With ``partition_column``
    and bounds, the read is split into ``num_partitions`` range queries.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table and query")
    reader = spark.read.format("jdbc").options(**(options or {})).option("url", url)
    reader = reader.option("dbtable", table) if table is not None else reader.option("query", query)
    if partition_column is not None:
        if table is None:
            raise ValueError("partitioned reads need a table, not a query")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    return reader.load()


def jdbc_roundtrip(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    options: dict[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Export ``df`` to ``table`` and read it back whole, by table and by query."""
    write_jdbc(df, url, table, mode, options)
    spark = df.sparkSession
    by_table = read_jdbc(spark, url, table=table, options=options)
    cols = ", ".join(df.columns)
    by_query = read_jdbc(spark, url, query=f"SELECT {cols} FROM {table}", options=options)
    return by_table, by_query
