"""Clock readings, calendar parts and date labels.

Observation times are the poller's local clock with no zone, so they are
kept as ``TIMESTAMP_NTZ`` and never shifted by the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact text form of a clock reading: yyyy-MM-dd HH:mm:ss.
CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

DATE_PARTS = ("month", "day", "hour")


def parse_clock(c: Column | str) -> Column:
    """Parses ``yyyy-MM-dd HH:mm:ss`` text into TIMESTAMP_NTZ; NULL when it does not parse."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(CLOCK_PATTERN), col.try_cast("timestamp_ntz"))


def calendar_date(c: Column | str) -> Column:
    """The calendar day of a clock reading."""
    col = F.col(c) if isinstance(c, str) else c
    return F.to_date(col)


def date_part_columns(c: Column | str, parts=DATE_PARTS) -> dict[str, Column]:
    col = F.col(c) if isinstance(c, str) else c
    exprs = {"month": F.month(col), "day": F.dayofmonth(col), "hour": F.hour(col)}
    unknown = set(parts) - set(exprs)
    if unknown:
        raise ValueError(f"unknown date parts: {sorted(unknown)}")
    return {p: exprs[p] for p in parts}


def with_date_parts(df: DataFrame, source: str = "created_at", parts=DATE_PARTS) -> DataFrame:
    """Adds month, day of month and hour (or the parts asked for) of ``source``."""
    return df.withColumns(date_part_columns(source, parts))


def whole_second(c: Column | str) -> Column:
    """Truncates a TIMESTAMP_NTZ to the whole second, staying zone-free."""
    col = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col), F.second(col)
    )


def utc_instant(c: Column | str) -> Column:
    """The instant at which a clock without a zone shows this time in UTC, whatever the session's zone."""
    col = F.col(c) if isinstance(c, str) else c
    second = F.extract(F.lit("SECOND"), col)
    return F.make_timestamp(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col), second, F.lit("UTC"))


def run_label(c: Column | str) -> Column:
    """Run date label used in file names, e.g. 20240308."""
    return F.date_format(c, "yyyyMMdd")


def report_label(c: Column | str) -> Column:
    """Report date label used in chart titles, e.g. 08/03/24."""
    return F.date_format(c, "dd/MM/yy")
