"""Billing cadence: runs of consecutive billed months or quarters, gaps, and the usual billing day.

Every `monthly` argument is a roll-up from `tallywatch.operators.spend.billed_months`. A month
counts as billed if any invoice is dated in it, regardless of amount.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.dates import month_index
from tallywatch.operators.spend import billing_period_window
from tallywatch.schemas import VENDOR

# A vendor is regular after billing in this many consecutive periods.
REGULAR_MONTHS = 4
REGULAR_QUARTERS = 3

Adjacency = Literal["calendar", "month_of_year"]


def billing_history(monthly: DataFrame) -> DataFrame:
    """Return parallel arrays of billed months, quarters and last invoice dates for each vendor.

    If `monthly` includes the null month, vendors with only undated invoices get empty arrays.
    """
    dates = F.sort_array(F.collect_list("last_invoice_date")).alias(
        "last_invoice_dates"
    )
    return (
        monthly.groupBy(VENDOR)
        .agg(dates)
        .select(
            VENDOR,
            F.transform("last_invoice_dates", lambda d: F.trunc(d, "month")).alias(
                "billed_months"
            ),
            F.transform("last_invoice_dates", lambda d: F.trunc(d, "quarter")).alias(
                "billed_quarters"
            ),
            "last_invoice_dates",
        )
    )


def most_common_day() -> Column:
    """Return the most common day of month of `last_invoice_date`, using the earliest on ties."""
    return F.mode(F.dayofmonth("last_invoice_date"), deterministic=True)


def with_usual_day(monthly: DataFrame) -> DataFrame:
    """Add the vendor's `usual_day`, computed over its full history."""
    window = billing_period_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return monthly.withColumn("usual_day", most_common_day().over(window))


def usual_billing_day(monthly: DataFrame) -> DataFrame:
    """Return each vendor's usual billing day and the number of billed months that match it."""
    is_usual_day = F.dayofmonth("last_invoice_date") == F.col("usual_day")
    return (
        with_usual_day(monthly)
        .groupBy(VENDOR, "usual_day")
        .agg(
            F.count_if(is_usual_day).cast("int").alias("months_on_day"),
            F.count("*").cast("int").alias("billed_months"),
        )
    )


def with_runs(
    periods: DataFrame,
    start_col: str = "month_start",
    months_per_period: int = 1,
    adjacency: Adjacency = "calendar",
) -> DataFrame:
    """Add the cumulative `run_length`, the `next_billed` period and an `ends_run` flag.

    With "month_of_year" adjacency, years are ignored, so April 2020 follows March 2019.
    """
    if adjacency not in ("calendar", "month_of_year"):
        raise ValueError(
            f"adjacency must be 'calendar' or 'month_of_year', not {adjacency!r}"
        )

    def is_gap(months: Column) -> Column:
        return ~(months if adjacency == "calendar" else months % 12).eqNullSafe(
            months_per_period
        )

    window = billing_period_window()
    current_month = month_index(start_col)
    position = F.col("_position")
    with_neighbors = periods.withColumns(
        {
            "_position": F.row_number().over(window),
            "_previous": F.lag(start_col).over(window),
            "next_billed": F.lead(start_col).over(window),
        }
    )
    is_run_start = is_gap(current_month - month_index("_previous"))
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return with_neighbors.select(
        *periods.columns,
        (
            position - F.max(F.when(is_run_start, position)).over(running_window) + 1
        ).alias("run_length"),
        "next_billed",
        is_gap(month_index("next_billed") - current_month).alias("ends_run"),
    )


def is_break(min_run: int) -> Column:
    """Return whether a period ends a run of at least `min_run` and billing later resumes."""
    return (
        F.col("ends_run")
        & (F.col("run_length") >= min_run)
        & F.col("next_billed").isNotNull()
    )


def monthly_billing_runs(
    monthly: DataFrame, min_run: int = REGULAR_MONTHS
) -> DataFrame:
    """Return one row per run of consecutive billed months."""
    return (
        with_runs(monthly)
        .where("ends_run")
        .select(
            VENDOR,
            F.add_months("month_start", 1 - F.col("run_length")).alias("run_start"),
            F.col("month_start").alias("run_end"),
            F.col("run_length").alias("run_months"),
            F.col("next_billed").alias("next_billed_month"),
            is_break(min_run).alias("is_break"),
        )
    )


def monthly_run_breaks(
    monthly: DataFrame, min_run: int = REGULAR_MONTHS, adjacency: Adjacency = "calendar"
) -> DataFrame:
    """Return the last month of each regular run that is followed by a gap and a later invoice."""
    return (
        with_runs(monthly, adjacency=adjacency)
        .where(is_break(min_run))
        .drop("ends_run")
    )


def quarterly_run_breaks(
    monthly: DataFrame, min_run: int = REGULAR_QUARTERS
) -> DataFrame:
    """Return the last quarter of each regular run that is followed by a gap and a later invoice.

    Each quarter is represented by its last billed month, with `quarter_start` added.
    """
    quarter = F.trunc("month_start", "quarter")
    next_quarter = F.lead(quarter).over(billing_period_window())
    quarters = (
        monthly.withColumns(
            {"quarter_start": quarter, "_closes": ~next_quarter.eqNullSafe(quarter)}
        )
        .where("_closes")
        .drop("_closes")
    )
    return (
        with_runs(quarters, "quarter_start", 3)
        .where(is_break(min_run))
        .drop("ends_run")
    )


def missed_months(breaks: DataFrame) -> DataFrame:
    """Add `missed_month`, the first month of each gap, regardless of the gap's length."""
    return breaks.withColumn("missed_month", F.add_months("month_start", 1))


def missed_quarters(breaks: DataFrame) -> DataFrame:
    """Add `missed_quarter` and rename the run columns to `run_quarters` and `resumed_quarter`."""
    return breaks.withColumn(
        "missed_quarter", F.add_months("quarter_start", 3)
    ).withColumnsRenamed(
        {"run_length": "run_quarters", "next_billed": "resumed_quarter"}
    )


def vendors_with_missed_months(breaks: DataFrame) -> DataFrame:
    """Return vendors that missed a month, with the count and the first and last occurrence."""
    return (
        missed_months(breaks)
        .groupBy(VENDOR)
        .agg(
            F.count("*").cast("int").alias("missed_months"),
            F.min("missed_month").alias("first_missed_month"),
            F.max("missed_month").alias("last_missed_month"),
        )
    )
