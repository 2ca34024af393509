"""Monthly spend per vendor, and the baselines that each month is compared against.

Every per-vendor window runs on this rollup. It is aggregated before the shuffle and has one row
per vendor and calendar month, so vendors with many invoices do not cause skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallywatch.functions.money import Cents
from tallywatch.functions.ordering import first_in_order
from tallywatch.operators.running import sort_and_number
from tallywatch.schemas import VENDOR

MONTH_KEY = (VENDOR, "month_start")
LOOKBACK_DAYS = 365


def filter_dated_invoices(
    invoices: DataFrame, end_date: date | None = None
) -> DataFrame:
    """Return invoices with a non-null date, optionally only those on or before `end_date`."""
    invoice_date = F.col("invoice_date")
    return invoices.where(
        invoice_date.isNotNull()
        if end_date is None
        else invoice_date <= F.lit(end_date)
    )


def calendar_buckets(df: DataFrame, date_column: str = "invoice_date") -> DataFrame:
    """Add the month start, quarter start, year, quarter and month of `date_column`."""
    return df.withColumns(
        {
            "month_start": F.trunc(date_column, "month"),
            "quarter_start": F.trunc(date_column, "quarter"),
            "invoice_year": F.year(date_column),
            "invoice_quarter": F.quarter(date_column),
            "invoice_month": F.month(date_column),
        }
    )


def first_and_last_invoice_aggs() -> list[Column]:
    """Return aggregates for the first and last dates and the first date's lowest `invoice_id`."""
    return [
        first_in_order("invoice_date", "invoice_id")["invoice_id"].alias("invoice_id"),
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
    ]


def daily_vendor_spend(invoices: DataFrame, by: Sequence[str] = (VENDOR,)) -> DataFrame:
    """Aggregate exact spend and the lowest invoice id per vendor and day.

    These are the only values that the vendor rules read.
    """
    return invoices.groupBy(*by, "invoice_date").agg(
        Cents.from_dollars().sum().alias("spend_cents"),
        F.min("invoice_id").alias("invoice_id"),
    )


def monthly_vendor_spend(
    invoices: DataFrame, by: Sequence[str] = (VENDOR,), amount: Cents | None = None
) -> DataFrame:
    """Aggregate invoice count, exact spend, first invoice and last date per vendor and month.

    Supports batch and streaming input. Undated invoices are grouped under a null month, and a month
    with no valid amount has null spend. `amount` defaults to each row's `total_amount`.
    """
    return invoices.groupBy(
        *by, F.trunc("invoice_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("invoice_count"),
        (amount or Cents.from_dollars()).sum().alias("spend_cents"),
        *first_and_last_invoice_aggs(),
    )


def billed_months(invoices: DataFrame, end_date: date | None = None) -> DataFrame:
    """Return `monthly_vendor_spend` for invoices with a non-null date."""
    return monthly_vendor_spend(filter_dated_invoices(invoices, end_date))


def filter_months_with_spend(monthly_spend: DataFrame) -> DataFrame:
    """Return the months that have at least one valid amount."""
    return monthly_spend.where(Cents.of("spend_cents").is_known())


def convert_spend_to_dollars(monthly_spend: DataFrame) -> DataFrame:
    """Select the monthly rollup's reporting columns, with spend converted to dollars."""
    spend = Cents.of("spend_cents").dollars().alias("spend")
    return monthly_spend.select(*MONTH_KEY, "invoice_count", spend, "last_invoice_date")


def ordered_monthly_spend(monthly_spend: DataFrame) -> DataFrame:
    """Sort and number the rollup by vendor and month, nulls first, and add calendar columns."""
    numbered_df = sort_and_number(
        convert_spend_to_dollars(monthly_spend), MONTH_KEY, "report_position"
    )
    return calendar_buckets(numbered_df, "month_start").select(
        *MONTH_KEY,
        "quarter_start",
        "invoice_year",
        "invoice_quarter",
        "invoice_month",
        "invoice_count",
        "spend",
        "last_invoice_date",
        "report_position",
    )


def billing_period_window() -> WindowSpec:
    """Return a window over each vendor's billing periods, oldest first.

    All windows use this ordering so that they share one sort.
    """
    return Window.partitionBy(VENDOR).orderBy("last_invoice_date")


def _with_baseline(
    monthly_spend: DataFrame, name: str, cents: Cents, month_count: Column
) -> DataFrame:
    """Store a mean as a sum (`<name>_cents`) and count (`<name>_months`) for exact comparisons."""
    columns = {
        f"{name}_cents": cents.packed(),
        f"{name}_months": month_count.cast("int"),
    }
    return monthly_spend.withColumns(columns)


def baseline_dollars(name: str = "baseline") -> Column:
    """Return the mean, in dollars, of the baseline called `name`.

    The baseline must have been added by `with_trailing_baseline` or `with_all_history_baseline`.
    """
    return Cents.of(f"{name}_cents").dollars(F.col(f"{name}_months"))


def with_trailing_baseline(
    monthly_spend: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    by: Sequence[str] = (VENDOR,),
    name: str = "baseline",
) -> DataFrame:
    """Add total spend and month count over a trailing window.

    The window covers months last billed 0 to `lookback_days` days before the current row's
    `last_invoice_date`, so it includes the current month.
    """

    def aggregate_over_range(
        aggregate: str, field: str, start: int | str, end: int
    ) -> Column:
        # A range frame in days over a date column can only be expressed in SQL.
        window = (
            f"PARTITION BY {', '.join(by)} ORDER BY last_invoice_date "
            f"RANGE BETWEEN {start} PRECEDING AND {end:d} PRECEDING"
        )
        return F.zeroifnull(F.expr(f"{aggregate}(spend_cents.{field}) OVER ({window})"))

    # Spark recomputes a sliding frame for every row but updates a running frame incrementally.
    # Subtracting running totals is safe only for exact values.
    exact_cents, month_count = (
        aggregate_over_range(agg, "exact", "UNBOUNDED", 0)
        - aggregate_over_range(agg, "exact", "UNBOUNDED", lookback_days + 1)
        for agg in ("sum", "count")
    )
    return _with_baseline(
        monthly_spend,
        name,
        Cents(exact_cents, aggregate_over_range("sum", "vast", lookback_days, 0)),
        month_count,
    )


def with_all_history_baseline(
    monthly_spend: DataFrame, name: str = "baseline"
) -> DataFrame:
    """Add each vendor's all-time total spend and month count, including later and undated months."""
    vendor_window = Window.partitionBy(VENDOR)
    cents = Cents.of("spend_cents")
    return _with_baseline(
        monthly_spend,
        name,
        cents.sum(vendor_window),
        F.count(cents.exact).over(vendor_window),
    )


def spend_baselines(
    monthly_spend: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return every dated vendor-month with its trailing and all-history mean spend."""
    baselines = with_all_history_baseline(
        with_trailing_baseline(monthly_spend, lookback_days, name="trailing"),
        name="history",
    )
    return baselines.where(F.col("month_start").isNotNull()).select(
        *MONTH_KEY,
        Cents.of("spend_cents").dollars().alias("spend"),
        "last_invoice_date",
        baseline_dollars("trailing").alias("trailing_mean"),
        "trailing_months",
        baseline_dollars("history").alias("history_mean"),
        "history_months",
    )
