"""Headered CSV files: the form raw exports are delivered in.

Dialect: comma separated, UTF-8, quotes doubled inside quoted fields, line
breaks allowed inside quotes. A short row is padded with nulls; a row with
more fields than the header fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.missing import quote_name
from starmart.sources.staging import stage

# Column in which the parser keeps records that have more or fewer fields than the header.
_MISFIT = "__record_of_other_length"


def _csv_options(multi_line: bool) -> dict[str, str]:
    return {
        "header": "true",
        "sep": ",",
        "encoding": "UTF-8",
        "quote": '"',
        "escape": '"',
        "multiLine": "true" if multi_line else "false",
        "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def fields_in(record: Column) -> Column:
    """Fields of a CSV record. Only a quote at a field's start opens a quoted field; others are text like any."""
    return F.regexp_count(F.concat(F.lit(","), record), F.lit(',(?:"(?:[^"]|"")*+(?:"|$))?[^,]*+'))


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a headered CSV file or folder with every column as text.

    Multi-line quoted fields are read as one value, which keeps a file in a
    single task; pass ``multi_line=False`` for large files known to have none,
    so they split across tasks.
    """
    options = _csv_options(multi_line)
    header = spark.read.options(**options).csv(path).columns
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*header, _MISFIT]])
    # The parser marks records of any other length. It only does so reliably
    # when it parses all columns, whichever a caller keeps.
    raw = spark.read.options(**options).options(columnNameOfCorruptRecord=_MISFIT, columnPruning="false").schema(schema).csv(path)
    too_long = F.col(_MISFIT).isNotNull() & (fields_in(F.col(_MISFIT)) > len(header))
    row = F.coalesce(F.col(quote_name(header[0])), F.lit(""))
    failure = F.raise_error(F.concat(F.lit(f"CSV row has more fields than the header: {path}, row of "), row)).cast("boolean")
    return raw.filter(F.when(too_long, failure).otherwise(F.lit(True))).select(*map(quote_name, header))


def read_csv(
    spark: SparkSession,
    path: str,
    types: dict[str, str] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a headered CSV file or folder and stage it (tokens to null, typed)."""
    return stage(read_csv_text(spark, path, multi_line), types)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headered CSV folder that :func:`read_csv` reads back unchanged.

    Quotes inside fields are doubled, fields holding separators or line
    breaks are quoted, and surrounding spaces are kept.
    """
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("sep", ",")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
