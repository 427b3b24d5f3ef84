"""Date arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Nothing here converts to an instant, as `timestampdiff` and `unix_timestamp` would, so results do
not depend on the session's time zone or on daylight saving.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def start_of_day(day: date) -> Column:
    """Return midnight at the start of `day` as a TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def day_interval(n_days: int) -> Column:
    """Return an interval of `n_days` 24-hour days."""
    return F.expr(f"INTERVAL {n_days:d} DAYS")


def whole_days_until(timestamp: Column, day: date) -> Column:
    """Return the days from `timestamp` to the start of `day`, rounded towards negative infinity."""
    start_date = timestamp.cast("date")
    is_after_midnight = timestamp > start_date.cast("timestamp_ntz")
    return F.datediff(start_of_day(day), start_date) - is_after_midnight.cast("int")


def interval_to_days(interval: Column) -> Column:
    """Convert an interval to fractional days."""
    return interval.cast("decimal(18,6)").cast("double") / SECONDS_PER_DAY


def month_starts(end_date: date, n_months: int) -> list[date]:
    """Return the last `n_months` month start dates on or before `end_date`, oldest first."""
    end_month = end_date.year * 12 + end_date.month - 1
    return [
        date(month // 12, month % 12 + 1, 1)
        for month in range(end_month - n_months + 1, end_month + 1)
    ]
