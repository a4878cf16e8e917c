"""Date and timestamp helpers.

Timestamps are timezone-naive. Nothing here depends on the session time zone, so results are the
same on every cluster.
"""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat,
    convert_timezone,
    date_format,
    datediff,
    dayofmonth,
    expr,
    get,
    hour,
    lit,
    lpad,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    rlike,
    trunc,
    weekday,
    when,
)

from ringfence.functions.text import as_column

LOCAL_ZONE = "America/Sao_Paulo"
DAY_FIRST_FORMAT = "dd/MM/yyyy"

# Portuguese weekday names, starting with Monday.
WEEKDAYS = ("Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo")

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Excel serial date of the Unix epoch.
_EPOCH_SERIAL = 25_569
_SERIAL_DATE_PATTERN = r"^(?!(?:19|20)\d\d\z)\d{4,5}(?:\.\d+)?\z"


def shift_months(day: date, months: int) -> date:
    """Add `months` to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def month_starts(start_date: date, end_date: date) -> list[date]:
    """Return every first-of-month date from `start_date` to `end_date`, inclusive."""
    months = (end_date.year - start_date.year) * 12 + end_date.month - start_date.month
    candidates = (
        shift_months(start_date.replace(day=1), offset) for offset in range(months + 1)
    )
    return [month_start for month_start in candidates if month_start >= start_date]


def span(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal for timestamp arithmetic."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("long")


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the epoch, preserving sort order."""
    seconds = (as_column(timestamp) - expr(_EPOCH)).cast("decimal(18, 6)")
    return (seconds * 1_000_000).cast("long")


def from_micros(micros: Column) -> Column:
    return expr(_EPOCH) + (micros.cast("decimal(19, 0)") / 1_000_000).cast(
        "interval second"
    )


def format_excel_serial_date(cell: Column | str) -> Column:
    """Format an Excel serial date as yyyy-MM-dd HH:mm:ss.

    Bare years and other text are returned unchanged.
    """
    serial = regexp_extract(cell, _SERIAL_DATE_PATTERN, 0).try_cast("double")
    seconds = F.round((serial - _EPOCH_SERIAL) * 86_400)
    return coalesce(from_micros(seconds * 1_000_000).cast("string"), cell)


def utc_to_local(timestamp: Column | str) -> Column:
    """Convert a UTC timestamp to the call centre's time zone, using the DST rules for that date."""
    return convert_timezone(lit("UTC"), lit(LOCAL_ZONE), timestamp)


def day_of(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day_of(timestamp), "month")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def hour_label(timestamp: Column | str) -> Column:
    """Format the hour as HH:00."""
    return concat(lpad(hour(timestamp).cast("string"), 2, "0"), lit(":00"))


def day_label(timestamp: Column | str) -> Column:
    """Format the date as dd/MM/yyyy."""
    return date_format(day_of(timestamp), DAY_FIRST_FORMAT)


def month_label(timestamp: Column | str) -> Column:
    """Format the month as MM/yyyy."""
    return date_format(day_of(timestamp), "MM/yyyy")


def weekday_week_label(day: Column | str) -> Column:
    """Format the weekday and week of the month, e.g. Quarta_W2. Days 1 to 7 are week 1."""
    week = ceil(dayofmonth(day) / 7).cast("string")
    return concat(get(lit(list(WEEKDAYS)), weekday(day)), lit("_W"), week)


def parse_sheet_date(text: Column | str) -> Column:
    """Parse a date strictly from yyyy-MM-dd HH:mm:ss or dd/MM/yyyy, returning null otherwise."""
    timestamp_pattern = r"^(\d{4}-\d\d-\d\d) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
    dmy_pattern = r"^(\d\d)/(\d\d)/(\d{4})\z"
    iso_date = when(
        rlike(text, lit(dmy_pattern)), regexp_replace(text, dmy_pattern, "$3-$2-$1")
    )
    parsed = iso_date.otherwise(regexp_extract(text, timestamp_pattern, 1)).try_cast(
        "date"
    )
    return when(F.year(parsed) > 0, parsed)


def days_since(day: Column | str, as_of: date) -> Column:
    """Return the number of days from `day` to `as_of`, or 0 if `day` is null."""
    return coalesce(datediff(lit(as_of), day), lit(0))
