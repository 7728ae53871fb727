"""Exact money arithmetic.

Prices arrive as doubles. Summing doubles drifts (0.7 + 0.1 + 0.005 gives
0.80 after rounding instead of 0.81), so every money total is taken over exact
decimals and rounded once, half away from zero, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal used for money sums: 38 digits, 15 of them after the point.
MONEY_DECIMAL = "decimal(38,15)"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def exact(col: Column | str) -> Column:
    """A double as an exact decimal (its shortest decimal form)."""
    return _col(col).cast(MONEY_DECIMAL)


def exact_sum(col: Column | str) -> Column:
    """Aggregate: exact decimal sum of non-null values; null if all are null."""
    return F.sum(exact(col))


def round_money(col: Column | str) -> Column:
    """Round a decimal to two places, halves away from zero, as double."""
    return F.round(_col(col), 2).cast("double")


def money_total(col: Column | str) -> Column:
    """Aggregate: exact sum of a double column rounded once to cents, as double."""
    return round_money(exact_sum(col))
