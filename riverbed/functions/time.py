"""Date and time expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of a local date followed directly by a 12-hour clock: "2025-04-26" + "01:00 PM".
DATE_CLOCK_PATTERN = "yyyy-MM-ddhh:mm a"
# Day, English month abbreviation and year at the start of a procedure date: "05 Mar 2023".
PROCEDURE_DATE_PATTERN = "dd MMM yyyy"
# Dashboard clock text: "02-07-2025 01:05:09 PM".
CLOCK_TEXT_PATTERN = "dd-MM-yyyy hh:mm:ss a"
TIMESTAMP_TEXT_PATTERN = "yyyy-MM-dd HH:mm:ss"
DATE_TEXT_PATTERN = "yyyy-MM-dd"


# A 12-hour clock as the pattern "hh:mm a" reads it: hour 01-12, minute 00-59, AM or PM
# in any case.
CLOCK_TEXT = r"^(0[1-9]|1[0-2]):([0-5][0-9]) ([AaPp][Mm])$"


def date_plus_clock(local_time: Column, clock: Column) -> Column:
    """First ten characters of a local date-time joined to a 12-hour clock
    (``DATE_CLOCK_PATTERN``), as a wall-clock ``timestamp_ntz``; null when either part is
    null or the text does not read.

    The date is read on its own and the clock by its fixed layout, then the time of day
    is added to the date: no session time zone, and none of its daylight-saving gaps,
    touches the result, and each value is parsed once.
    """
    day = F.try_to_date(F.substring(local_time, 1, 10), "yyyy-MM-dd")
    readable = F.regexp_like(clock, F.lit(CLOCK_TEXT))
    # Fixed layout once the pattern matched: "hh" at 1, "mm" at 4, the marker at 7.
    hour = F.substring(clock, 1, 2).try_cast("int") % 12
    minute = F.substring(clock, 4, 2).try_cast("int")
    pm = F.upper(F.substring(clock, 7, 2)) == "PM"
    hours = hour + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    return F.when(day.isNotNull() & readable,
                  day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hours, minute, F.lit(0)))


def prefix_date(c: Column, length: int = 11, pattern: str = PROCEDURE_DATE_PATTERN) -> Column:
    """The first ``length`` characters read as a date; null when unreadable."""
    return F.try_to_date(F.substring(c, 1, length), pattern)


def clock_text(c: Column) -> Column:
    """Render a timestamp as the dashboard clock, with no zone change."""
    return F.date_format(c, CLOCK_TEXT_PATTERN)


_OFFSET = re.compile(r"^\s*(?:UTC|GMT)?\s*([+-])\s*(\d{1,2})(?::?(\d{2}))?\s*$", re.IGNORECASE)


def offset_minutes(offset: str) -> int:
    """Minutes east of UTC for ``'UTC+5'``, ``'UTC-03:30'``, ``'+0545'`` or ``'UTC'``."""
    if offset.strip().upper() in ("UTC", "GMT", "Z", ""):
        return 0
    m = _OFFSET.match(offset)
    if not m:
        raise ValueError(f"unreadable zone offset: {offset!r}")
    minutes = int(m.group(2)) * 60 + int(m.group(3) or 0)
    return minutes if m.group(1) == "+" else -minutes


def shift_by_offset(c: Column, offset: str) -> Column:
    """A UTC timestamp moved to the wall clock of a fixed offset (``UTC+5`` adds five hours)."""
    minutes = offset_minutes(offset)
    return c + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes), F.lit(0))
