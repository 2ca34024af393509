"""The vendor-gap rule: billing after long inactivity may mean a lapsed contract or fake vendor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.frames import append
from tallywatch.operators.alerts import DAY_LIMIT, GAP, filter_over_day_limit, to_alerts
from tallywatch.operators.running import with_preceding_aggregate
from tallywatch.operators.skew import HotKeys
from tallywatch.operators.spend import (
    billing_period_window,
    filter_dated_invoices,
    first_and_last_invoice_aggs,
)
from tallywatch.schemas import VENDOR

DATE_BUCKET_KEY = (VENDOR, "stretch")


def gap_months(gaps: DataFrame) -> DataFrame:
    """Add `gap_months`: `gap_days` converted to 30-day months, rounded half up."""
    return gaps.withColumn(
        "gap_months", F.floor((F.col("gap_days") + 15) / 30).cast("int")
    )


def invoice_gaps(invoices: DataFrame) -> DataFrame:
    """Compute the days and months between each invoice and the vendor's previous one.

    Among invoices on the same date, the lowest id gets the gap and the others get 0. The gap is
    null for a vendor's first invoice and for invoices with a null date.
    """
    df = invoices.select("invoice_id", VENDOR, "invoice_date")
    order = ["invoice_date", F.asc_nulls_last("invoice_id")]
    hot_vendors = HotKeys.of(filter_dated_invoices(df), [VENDOR])
    with_previous = with_preceding_aggregate(
        filter_dated_invoices(df),
        hot_vendors,
        order,
        "previous_date",
        F.max,
        F.col("invoice_date"),
    )
    all_rows = append(with_previous, df.where(F.col("invoice_date").isNull()))
    return gap_months(
        all_rows.withColumn("gap_days", F.datediff("invoice_date", "previous_date"))
    )


def aggregate_date_buckets(
    invoices: DataFrame, min_gap_days: int = DAY_LIMIT
) -> DataFrame:
    """Return each vendor's first invoice and last date per fixed bucket of `min_gap_days + 1` days.

    A gap above the threshold cannot fall within one bucket, so these aggregates are sufficient for
    the rule. They reduce even the largest vendor to a few rows a year before any window function.
    """
    bucket = F.floor(F.unix_date("invoice_date") / (min_gap_days + 1))
    return (
        filter_dated_invoices(invoices)
        .groupBy(VENDOR, bucket.alias("stretch"))
        .agg(*first_and_last_invoice_aggs())
    )


def with_gap_days(periods: DataFrame) -> DataFrame:
    """Add `gap_days`, from the last invoice of a vendor's previous period to this one's first."""
    previous_date = F.lag("last_invoice_date").over(billing_period_window())
    return periods.withColumn(
        "gap_days", F.datediff("first_invoice_date", previous_date)
    )


def billing_gaps(invoices: DataFrame, min_gap_days: int = 0) -> DataFrame:
    """Return each billing date more than `min_gap_days` after the vendor's previous one."""
    gaps = with_gap_days(aggregate_date_buckets(invoices, min_gap_days))
    return filter_over_day_limit(gaps, "gap_days", min_gap_days).select(
        VENDOR, F.col("first_invoice_date").alias("invoice_date"), "gap_days"
    )


def gap_alerts_from_buckets(
    buckets: DataFrame, min_gap_days: int = DAY_LIMIT
) -> DataFrame:
    """Compute `vendor_gap_alerts` from the output of `aggregate_date_buckets`."""
    gaps = gap_months(
        filter_over_day_limit(with_gap_days(buckets), "gap_days", min_gap_days)
    )
    return to_alerts(gaps, GAP, "first_invoice_date", "gap_days", "gap_months")


def vendor_gap_alerts(invoices: DataFrame, min_gap_days: int = DAY_LIMIT) -> DataFrame:
    """Alert on a vendor's first invoice after a gap of more than `min_gap_days` days.

    A vendor's earliest invoice never raises an alert. Same-day ties go to the lowest invoice id.
    """
    return gap_alerts_from_buckets(
        aggregate_date_buckets(invoices, min_gap_days), min_gap_days
    )
