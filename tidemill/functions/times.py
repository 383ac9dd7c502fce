"""Time ranges, time buckets and calendar fields. All use UTC regardless of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    concat,
    concat_ws,
    date_format,
    date_from_unix_date,
    datediff,
    dayofmonth,
    dayofweek,
    get_json_object,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    to_json,
    trunc,
    try_to_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from tidemill.functions.columns import ColumnOrName, resolve_option, column
from tidemill.functions.numbers import floor_divide

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Supported panel step sizes. Raw steps of up to six hours are rounded to the nearest one.
NEAREST_STEPS = (
    *(count * MILLISECOND for count in (10, 20, 50, 100, 200, 500)),
    *(count * SECOND for count in (1, 2, 5, 10, 15, 20, 30)),
    *(count * MINUTE for count in (1, 2, 5, 10, 15, 20, 30)),
    *(count * HOUR for count in (1, 2, 3, 6, 12)),
)
# Longer steps as (step, threshold) pairs. A step applies when the raw step exceeds its threshold.
LONG_STEPS = (
    (DAY, DAY),
    (7 * DAY, 7 * DAY),
    (30 * DAY, 21 * DAY),
    (365 * DAY, 42 * DAY - MICROSECOND),
)

_INCLUSIVE_BOUNDS = {
    "left": (True, False),
    "right": (False, True),
    "both": (True, True),
    "neither": (False, False),
}


def utc(
    year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0
) -> datetime:
    """Create a timezone-aware UTC datetime."""
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)


def micros(value: datetime | timedelta) -> int:
    """Convert a datetime to epoch microseconds, or a timedelta to microseconds."""
    return (value - EPOCH if isinstance(value, datetime) else value) // MICROSECOND


@dataclass(frozen=True)
class TimeRange:
    """A time interval. ``closed`` sets which bounds are inclusive: ``left``, ``right``, ``both`` or ``neither``."""

    start: datetime
    end: datetime
    closed: str = "left"

    def __post_init__(self) -> None:
        resolve_option(_INCLUSIVE_BOUNDS, self.closed, "kind of range")

    @property
    def first(self) -> datetime:
        """The earliest timestamp included in the range."""
        return (
            self.start
            if _INCLUSIVE_BOUNDS[self.closed][0]
            else self.start + MICROSECOND
        )

    @property
    def last(self) -> datetime:
        """The latest timestamp included in the range."""
        return self.end if _INCLUSIVE_BOUNDS[self.closed][1] else self.end - MICROSECOND

    def contains(self, ts: ColumnOrName, day: ColumnOrName | None = None) -> Column:
        """Build a range predicate for pushdown. Pass the date partition column as ``day`` for partition pruning."""
        in_range = column(ts).between(lit(self.first), lit(self.last))
        if day is None:
            return in_range
        first_day, last_day = (
            bound.astimezone(timezone.utc).date() for bound in (self.first, self.last)
        )
        return in_range & column(day).between(first_day, last_day)

    def contains_epoch(
        self, epoch: ColumnOrName, unit: timedelta = MILLISECOND
    ) -> Column:
        """Build the range predicate for an integer epoch column measured in ``unit``."""
        return column(epoch).between(
            -(-micros(self.first) // micros(unit)), micros(self.last) // micros(unit)
        )


def auto_step(
    period: TimeRange, max_points: int = 1500, min_step: timedelta = MILLISECOND
) -> timedelta:
    """Choose a standard step size that divides ``period`` into roughly ``max_points`` points."""
    raw_step = (period.end - period.start) / max_points
    if raw_step < min_step:
        return min_step
    long_steps = [step for step, threshold in LONG_STEPS if raw_step > threshold]
    return (
        long_steps[-1]
        if long_steps
        else min(NEAREST_STEPS, key=lambda step: abs(step - raw_step))
    )


def ceil_micros(ts_micros: Column, step: Column | int) -> Column:
    """Round an epoch timestamp up to a multiple of ``step``. All values are in microseconds."""
    return ts_micros + pmod(-ts_micros, lit(step))


def floor_time(ts: ColumnOrName, step: timedelta, origin: datetime = EPOCH) -> Column:
    """Round ``ts`` down to the start of its bucket, with buckets aligned to ``origin``."""
    ts_micros = unix_micros(ts)
    return timestamp_micros(
        ts_micros - pmod(ts_micros - micros(origin), lit(micros(step)))
    )


def ceil_time(ts: ColumnOrName, step: timedelta) -> Column:
    """Round ``ts`` up to an epoch-aligned multiple of ``step``."""
    return timestamp_micros(ceil_micros(unix_micros(ts), micros(step)))


def nearest_time(ts: ColumnOrName, step: timedelta) -> Column:
    """Round ``ts`` to the nearest epoch-aligned multiple of ``step``. Ties round up."""
    return floor_time(add_time(ts, step / 2), step)


def add_time(
    ts: ColumnOrName, duration: timedelta, multiplier: Column | int = 1
) -> Column:
    """Add ``multiplier`` times a fixed duration to ``ts``."""
    return timestamp_micros(
        unix_micros(ts) + lit(multiplier).cast("long") * micros(duration)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def epoch_millis(epoch: ColumnOrName) -> Column:
    """Convert epoch seconds, milliseconds or nanoseconds to integer milliseconds, inferring the unit by magnitude."""
    epoch = column(epoch)
    epoch_long = epoch.try_cast("long")
    return (
        when((epoch >= 10**9) & (epoch < 10**10), (epoch * 1000.0).cast("long"))
        .when(epoch >= 10**18, floor_divide(epoch_long, 10**6))
        .otherwise(epoch_long)
    )


def parse_time(text: ColumnOrName, regex: str, pattern: str) -> Column:
    """Parse text as a UTC timestamp. Return null unless it fully matches ``regex`` and is a valid timestamp."""
    text = column(text)
    parsed = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    return when(text.rlike(rf"\A(?:{regex})\z"), parsed)


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_divide(unix_micros(ts), micros(DAY)).cast("int"))


def start_of_date(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_micros(unix_date(day).cast("long") * micros(DAY))


def format_date(day: ColumnOrName, pattern: str = "yyyy-MM-dd") -> Column:
    """Format a date as a string, as used in partition names."""
    return date_format(day, pattern)


def format_iso_time(ts: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601, truncated to seconds, e.g. ``2018-01-19T07:05:00+00:00``."""
    time_parts = [
        lpad(calendar_field(ts, field).cast("string"), 2, "0")
        for field in ("hour", "minute", "second")
    ]
    return concat(
        utc_date(ts).cast("string"),
        lit("T"),
        concat_ws(":", *time_parts),
        lit("+00:00"),
    )


def time_text(ts: ColumnOrName, pattern: str | None = None) -> Column:
    """Format a timestamp in UTC using a Spark datetime pattern, or ``format_iso_time`` if none is given."""
    if pattern is None:
        return format_iso_time(ts)
    # Use ``to_json`` because, unlike ``date_format``, it accepts an explicit time zone.
    return get_json_object(
        to_json(array(ts), {"timestampFormat": pattern, "timeZone": "UTC"}), "$[0]"
    )


def _make_time_field_extractor(unit: timedelta, modulus: int):
    return lambda ts: pmod(
        floor_divide(unix_micros(ts), micros(unit)), lit(modulus)
    ).cast("int")


CALENDAR_FIELDS = {
    "year": lambda ts: F.year(utc_date(ts)),
    "month": lambda ts: F.month(utc_date(ts)),
    "day_of_month": lambda ts: dayofmonth(utc_date(ts)),
    "day_of_week": lambda ts: dayofweek(utc_date(ts)) - 1,
    "days_in_month": lambda ts: dayofmonth(F.last_day(utc_date(ts))),
    "hour": _make_time_field_extractor(HOUR, 24),
    "minute": _make_time_field_extractor(MINUTE, 60),
    "second": _make_time_field_extractor(SECOND, 60),
    "epoch_seconds": unix_seconds,
}
_FIXED_UNITS = {
    "second": SECOND,
    "minute": MINUTE,
    "hour": HOUR,
    "day": DAY,
    "week": 7 * DAY,
}
_MONTHS_PER_UNIT = {"month": 1, "year": 12}


def calendar_field(ts: ColumnOrName, field: str) -> Column:
    """Extract one of ``CALENDAR_FIELDS`` from a timestamp. ``day_of_week`` is 0 for Sunday."""
    return resolve_option(CALENDAR_FIELDS, field, "calendar field")(ts)


def shift_time(ts: ColumnOrName, amount: int, unit: str) -> Column:
    """Add calendar units, preserving the time of day. The day is clamped to the end of a shorter target month."""
    if unit not in _MONTHS_PER_UNIT:
        return add_time(ts, resolve_option(_FIXED_UNITS, unit, "unit"), amount)
    day = utc_date(ts)
    return add_time(
        ts, DAY, datediff(add_months(day, amount * _MONTHS_PER_UNIT[unit]), day)
    )


def snap_time(ts: ColumnOrName, unit: str, to_end: bool = False) -> Column:
    """Truncate ``ts`` to a calendar unit, or return the unit's last millisecond if ``to_end``. Weeks start Monday."""
    if unit == "week" or unit in _MONTHS_PER_UNIT:
        start = start_of_date(trunc(utc_date(ts), unit))
    else:
        start = floor_time(ts, resolve_option(_FIXED_UNITS, unit, "unit"))
    return add_time(shift_time(start, 1, unit), -MILLISECOND) if to_end else start
