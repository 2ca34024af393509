"""The four alert rules, the alert feed, and reports on the feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import (
    accruals,
    feed,
    feed_reports,
    gaps,
    lifetimes,
    missing,
    spikes,
    tuning,
)
from tallywatch.operators.spend import billed_months
from tallywatch.plans import feeds
from tallywatch.sources.tables import read_invoices_and_lines, invoices_in, read_table

# The cutoff date of the `invoices` extract, and the first month-end after it.
EXTRACTED_ON = date(2024, 12, 31)
FIRST_CLOSE_DATE = date(2025, 1, 31)


def _build_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.alert_feed(*read_invoices_and_lines(spark, data_dir))


def vendor_gap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for vendors that bill again after more than 90 days without an invoice."""
    return gaps.vendor_gap_alerts(invoices_in(spark, data_dir))


def accrual_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for service periods that end more than 90 days after the invoice date."""
    return accruals.accrual_alerts(*read_invoices_and_lines(spark, data_dir))


def spend_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for monthly spend spikes against the vendor's trailing 365-day average."""
    return spikes.spend_spike_alerts(invoices_in(spark, data_dir))


def spend_spike_alerts_all_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spike alerts against the vendor's average over all months, including later ones."""
    return spikes.spend_spike_alerts(
        invoices_in(spark, data_dir), baseline="all_history"
    )


def missing_invoice_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each day of a month that a monthly vendor skipped."""
    return missing.missing_invoice_alerts(invoices_in(spark, data_dir))


def missing_invoice_alerts_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy missing-invoice alerts, which ignore the year and extend past month-end."""
    invoices = invoices_in(spark, data_dir)
    return missing.missing_invoice_alerts(
        invoices, adjacency="month_of_year", span="overrun"
    )


def alert_feed_by_firm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alert feed with linked vendor IDs treated as one firm."""
    links = read_table(spark, data_dir, "vendor_links")
    return feeds.alert_feed_by_firm(*read_invoices_and_lines(spark, data_dir), links)


def alerts_as_of(
    spark: SparkSession, data_dir: str, as_of: date = FIRST_CLOSE_DATE
) -> DataFrame:
    """Build a point-in-time feed from the extract and subsequent changes up to `as_of`."""
    changes = read_table(spark, data_dir, "invoice_changes")
    return feeds.alerts_as_of(
        *read_invoices_and_lines(spark, data_dir), changes, as_of, EXTRACTED_ON
    )


def alert_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when the nightly feed raised and retracted each alert, and its detection delay."""
    changes = read_table(spark, data_dir, "invoice_changes")
    return lifetimes.alert_lifetimes(*read_invoices_and_lines(spark, data_dir), changes)


def rule_variant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that differ between the as-written and intended rules."""
    return feed.rule_variant_diff(invoices_in(spark, data_dir))


def preview_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest alerts for each rule."""
    return feed_reports.preview_alerts(_build_alert_feed(spark, data_dir))


def vendor_alert_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize invoices, spend and alerts in one row per vendor."""
    return feed_reports.vendor_alert_scorecard(
        invoices_in(spark, data_dir), _build_alert_feed(spark, data_dir)
    )


def alert_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and alerted vendors by rule and calendar period."""
    return feed_reports.alert_volume_rollup(_build_alert_feed(spark, data_dir))


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle the feed to one notification a week per vendor and rule."""
    return feed_reports.alert_notifications(_build_alert_feed(spark, data_dir))


def alert_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 25 alerts per rule and year for auditing."""
    return feed_reports.alert_review_sample(_build_alert_feed(spark, data_dir))


def day_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the gap and accrual rules at thresholds from 15 to 390 days."""
    return tuning.day_limit_sweep(*read_invoices_and_lines(spark, data_dir))


def spike_tier_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the spike rule per tier with alternative lookback windows and multipliers."""
    return tuning.spike_tier_sweep(billed_months(invoices_in(spark, data_dir)))


def alert_dispute_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the dispute rate of invoices flagged by each rule with the overall rate."""
    reviews = read_table(spark, data_dir, "invoice_reviews")
    return tuning.alert_dispute_lift(
        _build_alert_feed(spark, data_dir), invoices_in(spark, data_dir), reviews
    )
