"""Date columns: strict ``MMddyyyy`` reading and calendar buckets in a zone.

A shipment's date stands for midnight UTC of that day (the search index
reads dates that way). Histogram buckets are calendar days or months in the
search's own time zone; a bucket's key is its local start as epoch
milliseconds and its label is that local date as ``MMddyyyy``.

Every expression here gives the same answer whatever the session time zone
is, because zones are always named explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DATE_FORMAT = "MMddyyyy"
EIGHT_DIGITS = r"^[0-9]{8}$"


def strict_date(text: Column) -> Column:
    """A calendar-valid date from exactly eight digits ``MMddyyyy``, else NULL.

    Seven digits, 30 February or month 13 give NULL rather than an error.
    """
    return F.when(text.rlike(EIGHT_DIGITS), F.call_function("try_to_date", text, F.lit(DATE_FORMAT)))


def is_bad_date(text: Column) -> Column:
    """True when the text is present but is not a valid ``MMddyyyy`` date."""
    return text.isNotNull() & strict_date(text).isNull()


def month_label(date: Column) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(date, "yyyy-MM")


def utc_midnight(date: Column) -> Column:
    """The instant of midnight UTC on a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * F.lit(86400))


def local_date(date: Column, time_zone: Column) -> Column:
    """The calendar date, in ``time_zone``, of midnight UTC on ``date``."""
    return F.convert_timezone(F.lit("UTC"), time_zone, date.cast("timestamp_ntz")).cast("date")


def utc_wall(instant: Column) -> Column:
    """The UTC wall-clock time of an instant, to the second.

    It is computed from epoch seconds. A detour over the session zone's wall
    clock would merge the two hours that the end of summer time repeats.
    """
    date, second = utc_date(instant), F.pmod(F.unix_seconds(instant), F.lit(86400))
    parts = (second / 3600, second % 3600 / 60, second % 60)
    return F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), *[F.floor(p).cast("int") for p in parts])


def local_date_of_instant(instant: Column, time_zone: Column) -> Column:
    """The calendar date in ``time_zone`` of a timestamp instant."""
    return F.convert_timezone(F.lit("UTC"), time_zone, utc_wall(instant)).cast("date")


def bucket_start(day: Column, unit: Column | str) -> Column:
    """First day of the calendar day or month holding a local date."""
    if isinstance(unit, str):
        if unit == "day":
            return day
        if unit == "month":
            return F.trunc(day, "month")
        raise ValueError(f"unknown bucket unit {unit!r}")
    return F.when(unit == "month", F.trunc(day, "month")).otherwise(day)


def bucket_key(start: Column, time_zone: Column) -> Column:
    """Epoch milliseconds of local midnight on ``start`` in ``time_zone``."""
    return F.unix_millis(
        F.make_timestamp(F.year(start), F.month(start), F.dayofmonth(start), F.lit(0), F.lit(0), F.lit(0), time_zone)
    )


def bucket_label(start: Column) -> Column:
    return F.date_format(start, DATE_FORMAT)


def as_utc(value: str | dt.datetime) -> dt.datetime:
    """An ISO instant (``2006-12-31T23:00:00Z``) or datetime as aware UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def date_bounds(gte: str | dt.datetime, lte: str | dt.datetime) -> tuple[dt.date, dt.date]:
    """Dates whose UTC midnight lies in [gte, lte], both inclusive.

    The lower instant rounds up to a whole UTC day and the upper one down,
    so the range test becomes a plain date comparison that Spark can push
    into the scan.
    """
    lo, hi = as_utc(gte), as_utc(lte)
    first = lo.date() if lo.time() == dt.time(0) else lo.date() + dt.timedelta(days=1)
    return first, hi.date()


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of a timestamp instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def month_index(date: Column) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1
