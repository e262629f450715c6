"""SQL expressions for date parts, durations and speeds from wall-clock timestamps.

Meter timestamps have no time zone. These expressions never use the session time zone, so a timestamp
in a daylight-saving gap is preserved; ``date_trunc`` and ``timestampdiff`` would shift it.
"""

# Precedes every timestamp, so truncating fractional seconds always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def seconds_since_origin(time: str) -> str:
    """Return whole seconds since 0001-01-01."""
    return f"bigint({time} - {_ORIGIN})"


def micros_since_origin(time: str) -> str:
    """Return microseconds since 0001-01-01."""
    return f"(({time} - {_ORIGIN}) div INTERVAL '0.000001' SECOND)"


def time_bucket(time: str, bucket_seconds: int) -> str:
    """Return the index of the fixed-width bucket containing the timestamp."""
    return f"({seconds_since_origin(time)} div {bucket_seconds})"


def whole_seconds_between(start: str, end: str) -> str:
    """Return the seconds from start to end, after truncating both to whole seconds."""
    return f"({seconds_since_origin(end)} - {seconds_since_origin(start)})"


def interval_seconds(interval: str) -> str:
    """Convert a day-time interval to fractional seconds as a double."""
    return f"double(cast({interval} AS decimal(18,6)))"


def miles_per_hour(distance: str, start: str, end: str) -> str:
    """Return the unrounded speed, or null if the duration is zero seconds.

    Division order matters at the threshold: 1.75 miles in 63 seconds evaluates to just under
    100 here, but to exactly 100 if the distance is multiplied by 3600 first.
    """
    hours = f"{whole_seconds_between(start, end)} / {SECONDS_PER_HOUR}"
    return f"try_divide(double({distance}), {hours})"


def month_start(time: str) -> str:
    """Return midnight on the first day of the month."""
    return f"cast(trunc(date({time}), 'month') AS timestamp_ntz)"


def week_start(time: str) -> str:
    """Return the date of the Monday on or before the timestamp."""
    return f"trunc(date({time}), 'week')"


def iso_year_week(time: str) -> str:
    """Return the ISO week-year times 100 plus the ISO week, e.g. 202501 for 2024-12-30."""
    return f"bigint(extract(YEAROFWEEK FROM date({time})) * 100 + weekofyear(date({time})))"


def iso_week_monday(year_week: str) -> str:
    """Return the Monday of an ``iso_year_week``. Week 1 is the week containing 4 January."""
    first_monday = week_start(f"make_date(int({year_week} div 100), 1, 4)")
    return f"date_add({first_monday}, int({year_week} % 100 - 1) * 7)"


def iso_weekday(time: str) -> str:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return f"bigint(weekday(date({time})) + 1)"


def hour_of_day(time: str) -> str:
    """Return the wall-clock hour, from 0 to 23."""
    return f"bigint(hour({time}))"
