"""Table operators built from DataFrame calls."""

from starmart.operators.relational import (
    collation_order,
    drop_incomplete_rows,
    join_existence,
    join_on_day,
    lookup_join,
    sort_desc,
    surrogate_key,
    union_distinct,
)

__all__ = [
    "collation_order",
    "drop_incomplete_rows",
    "join_existence",
    "join_on_day",
    "lookup_join",
    "sort_desc",
    "surrogate_key",
    "union_distinct",
]
