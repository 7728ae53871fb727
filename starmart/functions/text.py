"""Text expressions used to build display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of cased letters (upper, lower or title case), or a run of anything else.
_CASED_OR_NOT = r"([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)"


def replace_literal(col: Column | str, search: str, replacement: str) -> Column:
    """Replace every occurrence of a literal string (not a pattern)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit(search), F.lit(replacement))


def title_case(col: Column | str) -> Column:
    """Title-case text the way Python's ``str.title`` does.

    Every maximal run of cased letters gets an upper-case first letter and a
    lower-case rest; any character without case (digit, apostrophe, hyphen,
    space) ends a run. So ``kid's`` becomes ``Kid'S`` and ``3d`` becomes
    ``3D``, which ``initcap`` alone would not do. Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.regexp_extract_all(c, F.lit(_CASED_OR_NOT), 1)
    return F.when(c.isNotNull(), F.array_join(F.transform(pieces, F.initcap), ""))


def display_name(col: Column | str) -> Column:
    """Underscores to spaces, then title case: ``bed_bath`` gives ``Bed Bath``."""
    return title_case(replace_literal(col, "_", " "))
