"""Date and time helpers for ``timestamp_ntz`` values, which are always interpreted as UTC.

These functions avoid ``date_trunc``, ``timestampdiff`` and ``date_format``, which convert through the session
time zone and return incorrect results around offset changes such as DST transitions.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = "January February March April May June July August September October November December".split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

_EPOCH = datetime(1970, 1, 1)
_MINUTES_BEFORE_EPOCH = (_EPOCH - datetime.min) // timedelta(minutes=1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def date_literal(day: date) -> Column:
    """Return a date literal."""
    return F.expr(f"DATE '{day.isoformat()}'")


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per day in an inclusive date range."""
    if end_date < start_date:
        raise ValueError(f"the range from {start_date} to {end_date} is empty")
    return F.explode(F.sequence(date_literal(start_date), date_literal(end_date)))


def in_date_range(day: str, start_date: date, end_date: date) -> Column:
    """Check whether a date column is within an inclusive range."""
    return F.col(day).between(date_literal(start_date), date_literal(end_date))


def in_dates(day: str, dates: Iterable[date]) -> Column:
    """Check whether a date column matches any of the given dates."""
    literals = ", ".join(f"DATE '{value.isoformat()}'" for value in dates)
    return F.expr(f"`{day}` IN ({literals})") if literals else F.lit(False)


def timestamp_literal(ts: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Naive datetimes are assumed to be UTC."""
    if ts.tzinfo:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{ts.isoformat(' ')}'")


def to_utc_ntz(ts_col: str) -> Column:
    """Convert a time-zone-aware ``timestamp`` column to ``timestamp_ntz`` in UTC."""
    elapsed = F.unix_micros(ts_col) * F.expr("INTERVAL '0.000001' SECOND")
    return timestamp_literal(_EPOCH) + elapsed


def interval_since_year_one(ts: Column | str) -> Column:
    """Return the interval since 0001-01-01. It is never negative, so truncating it always rounds down."""
    return (F.col(ts) if isinstance(ts, str) else ts) - timestamp_literal(datetime.min)


def minute_index(ts: Column | str) -> Column:
    """Return the number of whole minutes from 0001-01-01 to the timestamp.

    ``unix_timestamp`` is a simple division and much cheaper than interval arithmetic, but it rounds up before 1970.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    by_division = F.floor(F.unix_timestamp(ts) / 60) + _MINUTES_BEFORE_EPOCH
    by_interval = interval_since_year_one(ts).cast("interval minute").cast("bigint")
    return F.when(ts >= timestamp_literal(_EPOCH), by_division).otherwise(by_interval)


def truncate_to_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_literal(datetime.min) + interval_since_year_one(ts).cast(
        "interval hour"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return ``end - start`` in seconds, including fractional seconds."""
    return (F.col(end) - F.col(start)).cast("decimal(20,6)").cast("double")


def month_key(day: Column | str) -> Column:
    """Return the year and month as a YYYYMM integer, such as 202301."""
    return F.year(day) * 100 + F.month(day)


def month_of(day: date) -> int:
    """Return the :func:`month_key` of a Python date."""
    return day.year * 100 + day.month


def day_of_week(day: Column | str) -> Column:
    """Return the ISO day of the week, where Monday is 1 and Sunday is 7."""
    return F.weekday(day) + 1


def month_name(day: Column | str) -> Column:
    """Return the full English month name."""
    return F.element_at(F.lit(MONTH_NAMES), F.month(day))


def day_name(day: Column | str) -> Column:
    """Return the full English weekday name."""
    return F.element_at(F.lit(DAY_NAMES), day_of_week(day))


def is_weekend(day: Column | str) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return day_of_week(day) >= 6
