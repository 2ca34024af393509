"""The missing-invoice rule and related checks: a regular vendor's unbilled cost is still owed."""

from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.dates import day_in_month, calendar_month_diff
from tallywatch.functions.money import Cents
from tallywatch.operators import cadence
from tallywatch.operators.alerts import MISSING, to_alerts
from tallywatch.operators.cadence import REGULAR_MONTHS, REGULAR_QUARTERS, Adjacency
from tallywatch.operators.skew import repartition_by_keys
from tallywatch.operators.spend import billed_months, billing_period_window
from tallywatch.schemas import VENDOR

Span = Literal["month", "overrun"]


def alert_span_end(missed: DataFrame, span: Span = "month") -> DataFrame:
    """Add `span_end`, the last alert date for a `missed_month`.

    "month" ends on the last day of that month. "overrun" extends to the 1st of the next month or,
    if that month is shorter than the missed one, the 1st of the month after.
    """
    month_end = F.last_day("missed_month")
    if span == "month":
        return missed.withColumn("span_end", month_end)
    if span != "overrun":
        raise ValueError(f"span must be 'month' or 'overrun', not {span!r}")
    next_month_end = F.last_day(F.add_months("missed_month", 1))
    month_offset = F.when(
        F.dayofmonth(next_month_end) < F.dayofmonth(month_end), 2
    ).otherwise(1)
    return missed.withColumn("span_end", F.add_months("missed_month", month_offset))


def expand_days(
    df: DataFrame, start: Column, end: Column, column="alert_date"
) -> DataFrame:
    """Explode each row into one per day from `start` through `end`, or none if `start` > `end`."""
    return df.withColumn(
        column, F.explode(F.when(start <= end, F.sequence(start, end)))
    )


def missing_alerts_from_months(
    monthly: DataFrame,
    min_run: int = REGULAR_MONTHS,
    adjacency: Adjacency = "calendar",
    span: Span = "month",
) -> DataFrame:
    """Compute `missing_invoice_alerts` from the output of `billed_months`."""
    months = cadence.with_usual_day(repartition_by_keys(monthly, VENDOR))
    run_breaks = cadence.monthly_run_breaks(months, min_run, adjacency)
    alert_spans = alert_span_end(cadence.missed_months(run_breaks), span)
    alert_days = expand_days(alert_spans, F.col("missed_month"), F.col("span_end"))
    return to_alerts(alert_days, MISSING, "alert_date", "usual_day")


def missing_invoice_alerts(
    invoices: DataFrame,
    min_run: int = REGULAR_MONTHS,
    adjacency: Adjacency = "calendar",
    span: Span = "month",
) -> DataFrame:
    """Alert on each day of a month missed after at least `min_run` consecutive billed months.

    Only the first month of a gap is reported, and only if billing resumed. Vendors that never
    resume are handled by `lapsed_regular_vendors`. The alert text includes the vendor's usual
    billing day, computed over its full history.
    """
    return missing_alerts_from_months(billed_months(invoices), min_run, adjacency, span)


def missing_quarterly_invoice_alerts(
    invoices: DataFrame,
    min_quarters: int = REGULAR_QUARTERS,
    min_months: int = REGULAR_MONTHS,
) -> DataFrame:
    """Alert on each day of a missed quarter, excluding days reported by the monthly rule."""
    months = cadence.with_runs(
        repartition_by_keys(billed_months(invoices), VENDOR)
    ).select(
        VENDOR,
        "month_start",
        "last_invoice_date",
        F.col("run_length").alias("run_months"),
    )
    missed = cadence.missed_quarters(cadence.quarterly_run_breaks(months, min_quarters))
    after_monthly_alerts = F.when(
        F.col("run_months") >= min_months, F.add_months("month_start", 2)
    )
    start_date = F.greatest("missed_quarter", after_monthly_alerts)
    return expand_days(
        missed, start_date, F.last_day(F.add_months("missed_quarter", 2))
    ).select(
        VENDOR,
        "alert_date",
        "missed_quarter",
        "last_invoice_date",
        F.datediff("alert_date", "last_invoice_date").alias("silent_days"),
    )


def overdue_invoice_alerts(
    invoices: DataFrame, as_of: date, min_run: int = REGULAR_MONTHS
) -> DataFrame:
    """Alert when a regular vendor's usual billing day passes without an invoice.

    Alerts are point-in-time correct: the usual day comes from the preceding `min_run` months, and
    the vendor does not have to resume billing.
    """
    window = billing_period_window()
    next_month = F.add_months("month_start", 1)
    usual_day = cadence.most_common_day().over(window.rowsBetween(1 - min_run, 0))
    expected_invoices = cadence.with_runs(billed_months(invoices, as_of)).withColumns(
        {
            "expected_date": day_in_month(next_month, usual_day),
            "arrived_on": F.when(
                ~F.col("ends_run"), F.lead("first_invoice_date").over(window)
            ),
        }
    )
    cutoff = F.least(
        "arrived_on", F.add_months(next_month, 1), F.lit(as_of + timedelta(days=1))
    )
    return (
        expected_invoices.withColumn(
            "days_overdue", F.datediff(cutoff, "expected_date")
        )
        .where((F.col("run_length") >= min_run) & (F.col("days_overdue") > 0))
        .select(VENDOR, "expected_date", "arrived_on", "days_overdue")
    )


def lapsed_regular_vendors(
    invoices: DataFrame, as_of: date, min_run: int = REGULAR_MONTHS
) -> DataFrame:
    """Return regular vendors that stopped billing before the month of `as_of`.

    No other rule reports these vendors. `run_months` and `run_spend` describe the final run of
    consecutive billed months. Invoices after `as_of` are ignored.
    """
    latest_first = Window.partitionBy(VENDOR).orderBy(F.desc("month_start"))
    month_offset = calendar_month_diff(
        F.first("month_start").over(latest_first), "month_start"
    )
    final_runs = (
        billed_months(invoices, as_of)
        .withColumn(
            "in_final_run", month_offset == F.row_number().over(latest_first) - 1
        )
        .where("in_final_run")
        .groupBy(VENDOR)
        .agg(
            F.count("*").cast("int").alias("run_months"),
            F.max("last_invoice_date").alias("last_invoice_date"),
            F.datediff(F.lit(as_of), F.max("last_invoice_date")).alias("silent_days"),
            Cents.of("spend_cents").sum().dollars().alias("run_spend"),
        )
    )
    is_lapsed = F.col("last_invoice_date") < F.lit(as_of.replace(day=1))
    return final_runs.where(is_lapsed & (F.col("run_months") >= min_run))


def missed_month_accruals(
    invoices: DataFrame, min_run: int = REGULAR_MONTHS
) -> DataFrame:
    """Estimate the accrual for each missed month from the preceding `min_run` months.

    `estimate` is their mean spend and `gap_estimate` extrapolates it over the whole gap. Compare
    that with `resumed_spend`, the next billed month's spend, to detect catch-up billing.
    """
    window = billing_period_window()
    cents = Cents.of("spend_cents")
    trailing_window = window.rowsBetween(1 - min_run, 0)
    monthly = billed_months(invoices).withColumns(
        {
            "recent_cents": cents.sum(trailing_window).packed(),
            "recent_months": F.count(cents.exact).over(trailing_window),
            "resumed_spend": F.lead(cents.dollars()).over(window),
        }
    )
    gap_months = calendar_month_diff("next_billed", "missed_month")
    trailing_total = Cents.of("recent_cents")
    month_count = F.col("recent_months")
    return cadence.missed_months(cadence.monthly_run_breaks(monthly, min_run)).select(
        VENDOR,
        "missed_month",
        trailing_total.dollars(month_count).alias("estimate"),
        gap_months.alias("gap_months"),
        (trailing_total * gap_months).dollars(month_count).alias("gap_estimate"),
        "resumed_spend",
    )
