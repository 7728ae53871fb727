"""Date and time expressions.

All timestamps in the mart are wall-clock values without a zone
(``timestamp_ntz``); nothing here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col: Column | str, name: str | None = None) -> Column:
    """Text to ``timestamp_ntz``, failing the job on text that is not a date-time.

    Null stays null. ISO forms such as ``2018-05-01 23:59:59`` and
    ``2018-05-01`` are accepted. A value that cannot be parsed raises instead
    of silently becoming null, whatever the session's ANSI setting.
    """
    c = _col(col)
    label = name or "timestamp"
    parsed = c.try_cast("timestamp_ntz")
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot parse {label} value: "), c.cast("string"))),
    ).otherwise(parsed)


def to_day(col: Column | str) -> Column:
    """Calendar day of a timestamp (drops the time of day)."""
    return F.to_date(_col(col))


def day_start(col: Column | str) -> Column:
    """A date as the ``timestamp_ntz`` of its midnight."""
    return _col(col).cast("date").cast("timestamp_ntz")


def date_key(col: Column | str) -> Column:
    """A date as the eight-digit number yyyymmdd, e.g. 20180501."""
    d = _col(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def date_of_key(col: Column | str) -> Column:
    """Inverse of :func:`date_key`: the number yyyymmdd back to a date."""
    k = _col(col)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def padded_month_name(col: Column | str) -> Column:
    """English month name right-padded to nine characters ('May' + 6 spaces)."""
    return F.rpad(F.date_format(_col(col).cast("date"), "MMMM"), 9, " ")


def year_text(col: Column | str) -> Column:
    """Four-digit year as text."""
    return F.lpad(F.year(_col(col)).cast("string"), 4, "0")


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_col(col).cast("date"), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def require_not_null(col: Column | str, message: str) -> Column:
    """The value itself, or a job failure with ``message`` when it is null."""
    c = _col(col)
    return F.when(c.isNull(), F.raise_error(F.lit(message))).otherwise(c)


def hour_start(col: Column | str) -> Column:
    """The start of a timestamp's hour, built from its wall-clock fields.

    Unlike ``date_trunc``, this never passes through the session time zone,
    so an hour that a daylight-saving change skips in that zone is kept.
    """
    t = _col(col)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
