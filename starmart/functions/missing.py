"""Missing-value handling for raw exports.

Raw exports come out of headered CSV files, where a missing value can be written
in many ways. These helpers recognise them as column expressions, so they run
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text tokens that mean "missing" in a raw export. These are the default
# missing-value markers of the common CSV readers, matched exactly
# (case-sensitive, no trimming).
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def sql_literal(value: str) -> str:
    """A Python string as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


# The tokens as a SQL list, so a whole test is one expression.
TOKENS_SQL = ", ".join(sql_literal(t) for t in MISSING_TOKENS)


def quote_name(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def is_missing_token(col: Column | str) -> Column:
    """True where a text value is exactly one of the missing tokens."""
    if isinstance(col, str):
        return F.expr(f"{quote_name(col)} IN ({TOKENS_SQL})")
    return col.isin(*MISSING_TOKENS)


def null_if_missing(col: Column | str) -> Column:
    """Text value, or null where it is a missing token."""
    if isinstance(col, str):
        q = quote_name(col)
        return F.expr(f"CASE WHEN {q} IN ({TOKENS_SQL}) THEN NULL ELSE {q} END")
    return F.when(~col.isin(*MISSING_TOKENS), col)


def is_missing(col: Column | str, data_type: str) -> Column:
    """True where a value counts as missing for its type.

    Text: null or a missing token. Floating point: null or NaN. Other: null.
    """
    c = F.col(col) if isinstance(col, str) else col
    if data_type == "string":
        return c.isNull() | is_missing_token(c)
    if data_type in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()
