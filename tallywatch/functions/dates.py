"""Date-only calendar arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def calendar_month_diff(end_date: Column | str, start_date: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return month_index(end_date) - month_index(start_date)


def day_in_month(month_start: Column, day: Column) -> Column:
    """Return the date for the given day of the month, clamped to the month's last day."""
    return F.least(F.date_add(month_start, day - 1), F.last_day(month_start))


def is_valid_period() -> Column:
    """Check that the service period's start is not after its end; null if either date is null."""
    return F.col("period_start_date") <= F.col("period_end_date")


def enclosing_periods(date_col: Column | str) -> Column:
    """Explode a date into (`grain`, `period_start`) rows for month, quarter, year and all time."""
    period_starts = {
        grain: F.trunc(date_col, grain) for grain in ("month", "quarter", "year")
    }
    period_starts["all"] = F.lit(None).cast("date")
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return F.inline(F.array(*periods))
