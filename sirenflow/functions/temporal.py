"""Mixed-format call-time parsing and calendar fields, as native Spark expressions.

Call logs carry the call time as text in one of two layouts, chosen by the
first marker the text contains:

* ``/`` - ``M/d/yyyy h:mm:ss AM|PM OFFSET`` (12-hour clock)
* ``-`` - ``yyyy-M-dTH:mm:ss OFFSET`` (24-hour clock)

Month, day and hour may have one or two digits; minutes and seconds have
two. ``OFFSET`` follows exactly one space and is ``+HHMM``, ``-HHMM``,
``+HH:MM``, ``-HH:MM`` or ``Z``. The whole text must match and name a real
date, otherwise the result is NULL. The marker decides the layout with no
fallback: a slash date whose offset is ``-0800`` is still a slash date.

Everything here is regex and date arithmetic inside the JVM, so it stays in
whole-stage code generation and never depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default zone in which calendar fields are read.
DEFAULT_ZONE = "Etc/UTC"

_OFFSET = r"(Z|[+-]\d{2}:?\d{2})"
# Slash layout: month, day, year, hour, minute, second, AM/PM, offset.
SLASH_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM) " + _OFFSET + r"\z"
# Dash layout: year, month, day, hour, minute, second, offset.
DASH_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{2}):(\d{2}) " + _OFFSET + r"\z"

# Output names of the seven calendar fields, in table order.
CALENDAR_FIELDS = ("Day", "Month", "Year", "WeekNum", "WeekDay", "Weekend", "HourOfDay")

_UTC_NAMES = {"UTC", "Etc/UTC", "Z", "GMT", "Etc/GMT", "+00:00"}


# Strict parse patterns for the two layouts, applied only to text that the
# full-match regex above accepted (that fixes digit counts and spacing).
SLASH_FORMAT = "M/d/yyyy h:mm:ss a [XXX][XX]"
DASH_FORMAT = "yyyy-M-d'T'H:mm:ss [XXX][XX]"

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


# Marker, strict parse pattern and full-match regex of the layouts of the call log.
CALL_LAYOUTS = (("/", SLASH_FORMAT, SLASH_PATTERN), ("-", DASH_FORMAT, DASH_PATTERN))


def parse_event_time(text: Column, layouts: Sequence[tuple[str, ...]] = CALL_LAYOUTS) -> Column:
    """The UTC instant (TIMESTAMP) a call-time text names, or NULL.

    The first of ``layouts`` whose marker occurs in the text decides, with no fallback. The text must
    match its pattern, and its regex where one is given; the strict parser rejects
    impossible dates such as 30 February and out-of-range fields or offsets.
    """
    instant = F.lit(None).cast("timestamp")
    for marker, pattern, *regex in reversed(layouts):
        parsed = F.try_to_timestamp(text, F.lit(pattern))
        if regex:
            parsed = F.when(text.rlike(regex[0]), parsed)
        instant = F.when(text.contains(marker), parsed).otherwise(instant)
    return instant


def utc_wall(instant: Column) -> Column:
    """UTC wall-clock time (TIMESTAMP_NTZ) of an instant, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_NTZ_EPOCH))


def to_zone(utc_wall_clock: Column, zone: str = DEFAULT_ZONE) -> Column:
    """A UTC wall-clock TIMESTAMP_NTZ moved to the wall clock of ``zone``."""
    if zone in _UTC_NAMES:
        return utc_wall_clock
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock)


def utc_wall_clock(text: Column) -> Column:
    """The UTC wall-clock time (TIMESTAMP_NTZ) a call-time text names, or NULL."""
    return utc_wall(parse_event_time(text))


def zoned_wall_clock(text: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Wall-clock time in ``zone`` (TIMESTAMP_NTZ) for a call-time text."""
    return to_zone(utc_wall_clock(text), zone)


def calendar_columns(wall: Column) -> dict[str, Column]:
    """The seven integer calendar fields of a wall-clock TIMESTAMP_NTZ.

    WeekNum is the ISO week and Year the calendar year (they are not
    reconciled), WeekDay runs Monday 1 to Sunday 7 and Weekend is 1 on
    Saturday and Sunday. All seven are NULL together when ``wall`` is NULL.
    """
    weekday = F.weekday(wall)
    return {
        "Day": F.dayofmonth(wall),
        "Month": F.month(wall),
        "Year": F.year(wall),
        "WeekNum": F.weekofyear(wall),
        "WeekDay": weekday + 1,
        "Weekend": (weekday >= 5).cast("int"),
        "HourOfDay": F.hour(wall),
    }


def datetime_class(text: Column, wall: Column | None = None) -> Column:
    """Class of a call-time text: 'null', 'slash', 'dash' or 'unreadable'."""
    readable = (utc_wall_clock(text) if wall is None else wall).isNotNull()
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(readable & text.contains("/"), F.lit("slash"))
        .when(readable, F.lit("dash"))
        .otherwise(F.lit("unreadable"))
    )
