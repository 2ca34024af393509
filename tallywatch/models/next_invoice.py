"""Forecast each vendor's next invoice date for any billing cadence.

Several forecasting methods are backtested on earlier quarters to select the one with the lowest
error per vendor segment. Segments are defined by cycle length, regularity and missed cycles.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.dates import day_in_month, calendar_month_diff
from tallywatch.functions.frames import join_on
from tallywatch.models.history import (
    take_latest,
    upper_median,
    split_histories,
    adjacent_differences,
)
from tallywatch.operators.spend import filter_dated_invoices
from tallywatch.schemas import VENDOR

MIN_BILLING_DAYS = 3

_RECENT_DAYS = 13
_DAYS_PER_MONTH = 30.44
# Lower bounds, in days, for monthly, quarterly, semiannual and annual cycles.
_CYCLE_BANDS = (25, 45, 135, 300)
# Absolute forecast errors are capped at this many days.
_MAX_ERROR_DAYS = 90
_SEGMENT_COLUMNS = ["cycle_band", "cycles_missed", "is_steady"]


def _array_mode(values: Column) -> Column:
    def build_sort_key(value: Column) -> Column:
        return F.struct(
            F.size(F.array_remove(values, value)).alias("others"), value.alias("value")
        )

    return F.array_min(F.transform(values, build_sort_key))["value"]


def _candidate_dates() -> Column:
    """Return candidate dates on or after the origin. The first is the default for unseen segments."""
    origin, last_date, cycle, usual_day = map(
        F.col, ("origin", "last", "cycle", "usual_day")
    )
    next_by_days = F.date_add(origin, F.pmod(F.datediff(last_date, origin), cycle))

    cycle_months = F.greatest(F.round(cycle / _DAYS_PER_MONTH).cast("int"), F.lit(1))
    # Assign an invoice that arrived a few days early or late to its scheduled month.
    last_due = F.date_add(last_date, 15 - usual_day)
    first_month = F.add_months(
        F.trunc(origin, "month"), (F.day(origin) > usual_day).cast("int")
    )
    due_month = F.add_months(
        first_month, F.pmod(calendar_month_diff(last_due, first_month), cycle_months)
    )
    next_by_months = day_in_month(due_month, usual_day)
    return F.array(
        F.when(cycle < _CYCLE_BANDS[0], next_by_days).otherwise(next_by_months),
        next_by_days,
        next_by_months,
        day_in_month(first_month, usual_day),
        day_in_month(F.add_months(due_month, cycle_months), usual_day),
        F.date_add(origin, F.shiftright(cycle, 1)),
        F.date_add(origin, cycle),
    )


def _build_examples(billing_days: DataFrame, cutoff: date) -> DataFrame:
    gaps, cycle = F.col("gaps"), F.col("cycle")
    regular_gaps = F.filter(
        gaps, lambda gap: F.abs(gap - cycle) <= F.greatest(cycle / 8, F.lit(2))
    )
    return (
        split_histories(billing_days, F.lit(cutoff))
        .where(F.size("past") >= MIN_BILLING_DAYS)
        .withColumn("recent", take_latest(F.col("past.day"), _RECENT_DAYS))
        .withColumns(
            {
                "last": F.get("recent", 0),
                "numbers": F.transform("recent", F.unix_date),
                "days_of_month": F.transform("recent", F.dayofmonth),
            }
        )
        .withColumn("gaps", adjacent_differences(F.col("numbers")))
        .withColumns(
            {
                "cycle": upper_median(gaps),
                "usual_day": _array_mode(F.col("days_of_month")),
            }
        )
        .select(
            VENDOR,
            "origin",
            sum((cycle >= bound).cast("int") for bound in _CYCLE_BANDS).alias(
                "cycle_band"
            ),
            F.least(
                F.floor((F.datediff("origin", "last") - 1) / cycle), F.lit(2)
            ).alias("cycles_missed"),
            (F.size(regular_gaps) * 2 >= F.size(gaps)).alias("is_steady"),
            F.col("last").alias("last_invoice_date"),
            _candidate_dates().alias("guesses"),
            F.get("future.day", 0).alias("actual_date"),
        )
    )


def predict_next_invoice_date(invoices: DataFrame, cutoff: date) -> DataFrame:
    """Predict each vendor's first invoice date on or after `cutoff`.

    Vendors with fewer than `MIN_BILLING_DAYS` distinct invoice dates before `cutoff` are excluded.
    """
    billing_days = (
        filter_dated_invoices(invoices)
        .select(VENDOR, F.col("invoice_date").alias("day"))
        .distinct()
    )
    error_days = F.least(
        F.abs(F.datediff("guess", "actual_date")), F.lit(_MAX_ERROR_DAYS)
    )
    examples = _build_examples(billing_days, cutoff)
    best_methods = (
        examples.where(F.col("actual_date") < F.lit(cutoff))
        .select(
            *_SEGMENT_COLUMNS,
            "actual_date",
            F.posexplode_outer("guesses").alias("method", "guess")
        )
        .groupBy(*_SEGMENT_COLUMNS, "method")
        .agg(F.sum(error_days).alias("missed_days"))
        .groupBy(*_SEGMENT_COLUMNS)
        .agg(F.min(F.struct("missed_days", "method"))["method"].alias("method"))
    )
    # There are at most 5 x 3 x 2 segments, so `best_methods` is safe to broadcast.
    current = examples.where(F.col("origin") == F.lit(cutoff))
    current = join_on(current, F.broadcast(best_methods), _SEGMENT_COLUMNS, "left")
    predicted_date = F.get("guesses", F.zeroifnull("method")).alias("predicted_date")
    return current.select(VENDOR, "last_invoice_date", predicted_date, "actual_date")
