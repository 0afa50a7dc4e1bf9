"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def in_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def to_instant(timestamp: datetime | str) -> Column:
    """Build a timestamp literal from a datetime or an ISO 8601 string."""
    return F.lit(
        in_utc(
            datetime.fromisoformat(timestamp)
            if isinstance(timestamp, str)
            else timestamp
        )
    )


def as_of_date(as_of: date | None = None) -> Column:
    """Return the report date as a column, defaulting to the current date."""
    return F.current_date() if as_of is None else F.lit(as_of)


def load_timestamp(run_ts: datetime | None = None) -> Column:
    """Return the load timestamp for a run's rows, defaulting to the current timestamp."""
    return F.current_timestamp() if run_ts is None else to_instant(run_ts)


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def days_between(end: Column | str, start: Column | str) -> Column:
    """Return the signed number of days from ``start`` to ``end``."""
    return F.datediff(end, start).cast("long")


def micros_between(end: Column | str, start: Column | str) -> Column:
    """Return the signed number of microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def month_cohort(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month, which is cheaper to group by than a formatted string."""
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Convert a date to a month index that increases by one each month, across years."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_end(month_index: Column) -> Column:
    """Return the last day of the month with the given :func:`month_number`."""
    return F.last_day(F.add_months(F.lit(EPOCH.date()), month_index - EPOCH.year * 12))


def last_closed_month(as_of: date | None) -> Column:
    """Return the :func:`month_number` of the latest month that is complete by the end of ``as_of``."""
    return month_number(F.date_add(as_of_date(as_of), 1)) - 1


def ascending_sequence(start: Column, end: Column) -> Column:
    """Return the inclusive array ``start..end``, or null rather than a descending array if ``start > end``."""
    return F.when(start <= end, F.sequence(start, end))
