"""The accrual rule: an invoice that pays far ahead belongs on the balance sheet as prepaid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.dates import calendar_month_diff
from tallywatch.functions.money import Cents, is_finite
from tallywatch.operators.alerts import (
    ACCRUAL,
    DAY_LIMIT,
    filter_over_day_limit,
    to_alerts,
)
from tallywatch.operators.lines import drop_null_invoice_ids
from tallywatch.operators.skew import HotKeys, repartition_by_keys
from tallywatch.schemas import INVOICES, VENDOR

# Headers that agree in these columns are one candidate for an alert.
CANDIDATE_KEY = ("invoice_id", VENDOR, "invoice_date", "period_end_date")


def latest_line_end(line_items: DataFrame) -> DataFrame:
    """Per invoice id, the number of lines and the latest end of their service periods."""
    return (
        drop_null_invoice_ids(line_items)
        .groupBy("invoice_id")
        .agg(
            F.count("*").alias("line_count"),
            F.max("period_end_date").alias("latest_line_end"),
        )
    )


def with_coverage(
    headers: DataFrame, line_items: DataFrame, hot_ids: HotKeys | None = None
) -> DataFrame:
    """Add `coverage_end`, the last day a header or its lines pay for, and `days_ahead` to it."""
    if hot_ids is None:
        hot_ids = HotKeys.of(headers, ["invoice_id"])
    coverage_end = F.greatest("period_end_date", "latest_line_end")
    return hot_ids.join(headers, latest_line_end(line_items), "left").withColumns(
        {
            "line_count": F.zeroifnull("line_count"),
            "coverage_end": coverage_end,
            "days_ahead": F.datediff(coverage_end, "invoice_date"),
        }
    )


def coverage_horizon(invoices: DataFrame, line_items: DataFrame) -> DataFrame:
    """Show how far ahead every invoice reaches, whether or not it alerts."""
    return with_coverage(invoices.select(*CANDIDATE_KEY), line_items).distinct()


def _select_prepaid_headers(
    headers: DataFrame,
    line_items: DataFrame,
    horizon_days: int,
    hot_ids: HotKeys | None = None,
) -> DataFrame:
    """The distinct headers that reach beyond the horizon. Repeats go last, when few rows remain."""
    ending = line_items.where(F.col("period_end_date").isNotNull())
    covered = with_coverage(headers, ending, hot_ids).drop(
        "line_count", "latest_line_end"
    )
    return filter_over_day_limit(covered, "days_ahead", horizon_days).distinct()


def keyed_accrual_alerts(
    invoices: DataFrame,
    line_items: DataFrame,
    horizon_days: int = DAY_LIMIT,
    hot_ids: HotKeys | None = None,
) -> DataFrame:
    """`accrual_alerts` with the header's own `period_end_date`, which tells equal alerts apart."""
    prepaid = _select_prepaid_headers(
        invoices.select(*CANDIDATE_KEY), line_items, horizon_days, hot_ids
    )
    return to_alerts(
        prepaid,
        ACCRUAL,
        "invoice_date",
        "coverage_end",
        "days_ahead",
        "period_end_date",
    )


def accrual_alerts(
    invoices: DataFrame,
    line_items: DataFrame,
    horizon_days: int = DAY_LIMIT,
    hot_ids: HotKeys | None = None,
) -> DataFrame:
    """Alert on invoices whose header or lines end more than `horizon_days` after the invoice.

    Headers that agree in id, vendor, date and period end raise one alert. Lines are not required.
    Unless the `hot_ids` of the invoices are given, a small job finds them now.
    """
    return keyed_accrual_alerts(invoices, line_items, horizon_days, hot_ids).drop(
        "period_end_date"
    )


def prepaid_amortization(
    invoices: DataFrame, line_items: DataFrame, horizon_days: int = DAY_LIMIT
) -> DataFrame:
    """Spread each prepaid invoice over its months of service, in proportion to their days.

    The running total is rounded, not each month, so the expenses add up to the amount exactly.
    """
    priced = invoices.select(*INVOICES.names).where(is_finite("total_amount"))
    start = F.col("service_start")
    end = F.col("coverage_end")
    month = F.col("month_start")
    stated_start = F.when(F.col("period_start_date") <= end, F.col("period_start_date"))
    months = (
        repartition_by_keys(
            _select_prepaid_headers(priced, line_items, horizon_days), *INVOICES.names
        )
        .withColumn("service_start", F.coalesce(stated_start, "invoice_date"))
        .withColumn("cents", Cents.from_dollars().packed())
        .withColumn(
            "elapsed", F.explode(F.sequence(F.lit(0), calendar_month_diff(end, start)))
        )
        .withColumn("month_start", F.add_months(F.trunc(start, "month"), "elapsed"))
    )

    def used_after(days: Column) -> Cents:
        return Cents.of("cents").share(days, F.datediff(end, start) + 1)

    days_before = F.datediff(F.greatest(month, start), start)
    days_through = F.datediff(F.least(F.last_day(month), end), start) + 1
    return months.withColumn("used", used_after(days_through).packed()).select(
        "invoice_id",
        VENDOR,
        "invoice_date",
        "month_start",
        (days_through - days_before).alias("service_days"),
        (Cents.of("used") - used_after(days_before)).dollars().alias("expense"),
        (Cents.of("cents") - Cents.of("used")).dollars().alias("remaining"),
    )
