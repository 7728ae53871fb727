"""Staging: raw exports as they are, with missing tokens as null and typed text.

Raw exports carry every value as it came out of a headered CSV. Staging maps
the missing-value tokens to null and gives each text column the narrowest type
all its remaining values fit: bigint, else double, else boolean, else string.
Inference is one distributed aggregate over the dataset; only one row of
per-column results reaches the driver. It leaves out columns whose first rows
already show that they are text.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.missing import TOKENS_SQL, null_if_missing, quote_name, sql_literal

# Whole-value patterns for the inferred types. As $ also matches before a last
# line break, nothing may follow it.
_INTEGER_TEXT = r"^[+-]?[0-9]+$(?![^0-9])"
_DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$(?![^0-9])"


def _is_text(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.StringType)


# Per-value type code: bit 1 = fits bigint, bit 2 = fits double, bit 4 = fits
# boolean. A missing value gets all bits (it fits anything), so a column's
# type is read off the bitwise AND of its codes.
_FITS_BIGINT, _FITS_DOUBLE, _FITS_BOOLEAN, _FITS_ANY = 1, 2, 4, 7
# Ids, names and times show within so many rows that they are text.
_FIRST_ROWS = 1000


def _type_code(col_name: str) -> Column:
    q = quote_name(col_name)
    v = f"(CASE WHEN {q} IN ({TOKENS_SQL}) THEN NULL ELSE {q} END)"
    return F.expr(
        f"CASE WHEN {v} IS NULL THEN {_FITS_ANY} "
        f"WHEN {v} RLIKE '{_DECIMAL_TEXT}' THEN "
        f"(CASE WHEN {v} RLIKE '{_INTEGER_TEXT}' AND try_cast({v} AS BIGINT) IS NOT NULL "
        f"THEN {_FITS_BIGINT | _FITS_DOUBLE} ELSE {_FITS_DOUBLE} END) "
        f"WHEN lower({v}) IN ('true', 'false') THEN {_FITS_BOOLEAN} "
        f"ELSE 0 END"
    )


def _type_name_of(fits: Column, values: Column) -> Column:
    """SQL type from the AND of a column's codes and its count of values."""
    return (
        F.when(values == 0, F.lit("string"))
        .when((fits.bitwiseAND(F.lit(_FITS_BIGINT))) != 0, F.lit("bigint"))
        .when((fits.bitwiseAND(F.lit(_FITS_DOUBLE))) != 0, F.lit("double"))
        .when((fits.bitwiseAND(F.lit(_FITS_BOOLEAN))) != 0, F.lit("boolean"))
        .otherwise(F.lit("string"))
    )


def _text_type_results(df: DataFrame, text_cols: list[str]) -> DataFrame:
    """One row: for each text column, the AND of its codes and its value count.

    Codes are computed in a projection (one token test and at most two
    pattern matches per value); the aggregate then only combines integers.
    """
    codes = df.select(*[_type_code(c).alias(f"k{i}") for i, c in enumerate(text_cols)])
    aggs = []
    for i in range(len(text_cols)):
        aggs.append(F.bit_and(f"k{i}").alias(f"fits{i}"))
        aggs.append(F.count_if(F.col(f"k{i}") != _FITS_ANY).alias(f"n{i}"))
    return codes.agg(*aggs)


def _own_type_name(data_type: T.DataType) -> str:
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return "bigint"
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return "double"
    return data_type.simpleString()


def _type_name_sql(i: int) -> str:
    return (
        f"CASE WHEN n{i} = 0 THEN 'string' "
        f"WHEN fits{i} & {_FITS_BIGINT} <> 0 THEN 'bigint' "
        f"WHEN fits{i} & {_FITS_DOUBLE} <> 0 THEN 'double' "
        f"WHEN fits{i} & {_FITS_BOOLEAN} <> 0 THEN 'boolean' "
        f"ELSE 'string' END"
    )


def inferred_types_frame(df: DataFrame, table_name: str) -> DataFrame:
    """Lazy table definition: (table_name, ordinal, column_name, sql_type).

    Text columns get the inferred type; other columns keep their own.
    The result has one row per column and never leaves the executors until
    the caller acts on it.
    """
    text_cols = [f.name for f in df.schema.fields if _is_text(f)]
    results = _text_type_results(df, text_cols) if text_cols else df.agg(F.count(F.lit(1)).alias("__rows"))
    entries = []
    for ordinal, field in enumerate(df.schema.fields, start=1):
        if _is_text(field):
            sql_type = _type_name_sql(text_cols.index(field.name))
        else:
            sql_type = sql_literal(_own_type_name(field.dataType))
        entries.append(f"{ordinal}, {sql_literal(field.name)}, {sql_type}")
    unpivot = f"stack({len(entries)}, {', '.join(entries)}) AS (ordinal, column_name, sql_type)"
    return results.selectExpr(f"{sql_literal(table_name)} AS table_name", unpivot).select(
        "table_name", F.col("ordinal").cast("int").alias("ordinal"), "column_name", "sql_type"
    )


def _text_types_frame(df: DataFrame, table_name: str) -> DataFrame | None:
    text_cols = [f.name for f in df.schema.fields if _is_text(f)]
    if not text_cols:
        return None
    entries = [
        F.struct(
            F.lit(table_name).alias("t"),
            F.lit(c).alias("c"),
            _type_name_of(F.col(f"fits{i}"), F.col(f"n{i}")).alias("sql_type"),
        )
        for i, c in enumerate(text_cols)
    ]
    return _text_type_results(df, text_cols).select(F.inline(F.array(*entries)))


def _undecided(df: DataFrame) -> DataFrame:
    """The text columns that can still get another type than text, judging by the first rows.

    Values that no narrower type fits make a column text, whatever its other rows
    hold. A column without such values in its first rows must be read whole.
    """
    text_cols = [f.name for f in df.schema.fields if _is_text(f)]
    first = df.select(*[_type_code(c).alias(f"k{i}") for i, c in enumerate(text_cols)]).limit(_FIRST_ROWS).collect() if text_cols else []
    fits = [reduce(and_, codes) for codes in zip(*first)] if first else [_FITS_ANY] * len(text_cols)
    return df.select(*[quote_name(c) for c, code in zip(text_cols, fits) if code])


def infer_types_many(frames: dict[str, DataFrame]) -> dict[str, dict[str, str]]:
    """Inferred SQL types of the text columns of several datasets.

    Columns that are text by their first rows are settled at once. For the others
    each dataset is reduced to one row of results by its own aggregate; the
    aggregates run side by side as branches of a single union, and only the
    results (one per text column) reach the driver.
    """
    types = {name: {f.name: "string" for f in df.schema.fields if _is_text(f)} for name, df in frames.items()}
    with ThreadPoolExecutor(max_workers=8) as pool:
        undecided = dict(zip(frames, pool.map(_undecided, frames.values())))
    parts = [p for p in (_text_types_frame(df, name) for name, df in undecided.items()) if p is not None]
    if not parts:
        return types
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    for row in union.collect():
        types[row["t"]][row["c"]] = row["sql_type"]
    return types


def infer_types(df: DataFrame) -> dict[str, str]:
    """Inferred SQL type of every text column."""
    return infer_types_many({"dataset": df})["dataset"]


def _fitting(value: Column, sql_type: str, name: str) -> Column:
    fitted = value.try_cast(sql_type)
    failure = F.raise_error(F.concat(F.lit(f"column {name} holds a value that is no {sql_type}: "), value))
    return F.when(value.isNotNull() & fitted.isNull(), failure).otherwise(fitted)


def stage(df: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """Stage a raw dataset: missing tokens to null, text columns typed.

    ``types`` maps text columns to SQL types; when omitted they are inferred
    from the data. Column names and order are unchanged,
    non-text columns keep type and value, other text stays byte for byte. A
    value that doesn't fit its column's type fails the job; it never becomes null.
    """
    if types is None:
        types = infer_types(df)
    out = []
    for field in df.schema.fields:
        c = F.col(quote_name(field.name))
        if _is_text(field):
            target = types.get(field.name, "string")
            v = null_if_missing(field.name)
            out.append((v if target == "string" else _fitting(v, target, field.name)).alias(field.name))
        else:
            out.append(c)
    return df.select(*out)
