"""Calendar parts of dates and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(ts: Column) -> Column:
    """The calendar date of ``ts`` as the integer yyyymmdd."""
    d = F.to_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(day: Column) -> dict[str, Column]:
    """The columns of the date dimension for a DATE column."""
    return {
        "date_key": date_key(day),
        "full_date": day,
        "year_number": F.year(day),
        "month_number": F.month(day),
        "month_name": F.date_format(day, "MMMM"),
        "quarter_number": F.quarter(day),
        "day_name": F.date_format(day, "EEEE"),
        "is_weekend": F.dayofweek(day).isin(1, 7),
    }


def midnight(day: Column) -> Column:
    """Midnight of a date as TIMESTAMP_NTZ."""
    return day.cast("timestamp_ntz")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ, whatever the session's time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    minutes = F.unix_date(F.to_date(ts)).cast("bigint") * 1440 + F.hour(ts) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
