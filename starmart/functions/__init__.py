"""Column expressions: built-in Spark functions only, so they stay in codegen."""

from starmart.functions.missing import MISSING_TOKENS, is_missing, is_missing_token, null_if_missing
from starmart.functions.money import MONEY_DECIMAL, exact, exact_sum, money_total, round_money
from starmart.functions.text import display_name, replace_literal, title_case
from starmart.functions.timefmt import (
    date_key,
    date_of_key,
    day_start,
    hour_start,
    month_start,
    padded_month_name,
    parse_timestamp,
    require_not_null,
    seconds_between,
    to_day,
    year_text,
)

__all__ = [
    "MISSING_TOKENS",
    "MONEY_DECIMAL",
    "date_key",
    "date_of_key",
    "day_start",
    "display_name",
    "hour_start",
    "exact",
    "exact_sum",
    "is_missing",
    "is_missing_token",
    "money_total",
    "month_start",
    "null_if_missing",
    "padded_month_name",
    "parse_timestamp",
    "replace_literal",
    "require_not_null",
    "round_money",
    "seconds_between",
    "title_case",
    "to_day",
    "year_text",
]
