"""Date and time rules for chart cells and HL7 timestamps.

Chart dates arrive in several layouts depending on the sending system. The rule is: trim the text,
then read it as month/day/year (one- or two-digit month and day, four-digit year), optionally followed
by a space and H:mm or H:mm:ss; else as yyyy-MM-dd; else as yyyyMMdd. The first layout that forms a
valid date or time wins; anything else is NULL. Results are TIMESTAMP_NTZ (no time zone).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ccdaspark.functions.columns import once
from ccdaspark.functions.text import strip_ws

_MDY = r"^\d{1,2}/\d{1,2}/\d{4}(?: \d{1,2}:\d{2}(?::\d{2})?)?$"
_ISO = r"^\d{4}-\d{2}-\d{2}$"
_COMPACT = r"^\d{8}$"
_SECONDS = r"^\d{14}$"


def _timestamp(year: Column, month: Column, day: Column, *time: Column) -> Column:
    """The time that digits name, NULL if there is none; missing hours, minutes and seconds are 0."""
    number = lambda c: c.try_cast("int")
    hour, minute, second = (F.coalesce(number(c), F.lit(0)) for c in (time or [F.lit("0")] * 3))
    ts = F.try_make_timestamp_ntz(number(year), number(month), number(day), hour, minute, second.cast("decimal(16,6)"))
    # Spark reads second 60 as the next minute.
    return F.when(second < 60, ts)


def _at(s: Column, *places: tuple[int, int]) -> list[Column]:
    return [F.substring(s, start, length) for start, length in places]


def _compact_day(s: Column) -> Column:
    return F.when(s.rlike(_COMPACT), _timestamp(*_at(s, (1, 4), (5, 2), (7, 2))))


def chart_ts(text: Column) -> Column:
    """Parse a chart date cell by the layout rule above; NULL when no layout forms a valid time."""
    def read(s: Column) -> Column:
        slashed = once(F.split(s, "[/ :]"), lambda p: _timestamp(*[F.get(p, F.lit(i)) for i in (2, 0, 1, 3, 4, 5)]))
        return F.coalesce(F.when(s.rlike(_MDY), slashed), F.when(s.rlike(_ISO), _timestamp(*_at(s, (1, 4), (6, 2), (9, 2)))), _compact_day(s))

    return once(strip_ws(text), read)


def hl7_ts(value: Column) -> Column:
    """HL7 TS value: first 14 characters as yyyyMMddHHmmss, else first 8 as yyyyMMdd; offsets ignored."""
    full = F.when(F.substring(value, 1, 14).rlike(_SECONDS), _timestamp(*_at(value, (1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))))
    return F.coalesce(full, _compact_day(F.substring(value, 1, 8)))


def hl7_date(value: Column) -> Column:
    """The first 8 characters of an HL7 TS value as yyyyMMdd; NULL when shorter or not a valid date."""
    return _compact_day(F.substring(value, 1, 8)).cast("date")


def whole_days(start: Column, end: Column) -> Column:
    """Whole days from start to end, rounded down, for end at or after start.

    Computed from calendar dates and times of day, so no session time zone is involved.
    """
    start_tod = F.date_format(start, "HH:mm:ss.SSSSSS")
    end_tod = F.date_format(end, "HH:mm:ss.SSSSSS")
    days = F.datediff(F.to_date(end), F.to_date(start))
    return days - F.when(end_tod < start_tod, 1).otherwise(0)
