"""Vendor spend analyses by month and by product."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import (
    accruals,
    items,
    sketches,
    spend,
    spend_reports,
    spike_reports,
    spikes,
)
from tallywatch.sources.tables import read_invoices_and_lines, invoices_in, read_table


def _load_billed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.billed_months(invoices_in(spark, data_dir))


def ordered_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per vendor and month, sorted and with row numbers."""
    return spend.ordered_monthly_spend(
        spend.monthly_vendor_spend(invoices_in(spark, data_dir))
    )


def monthly_spend_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly spend changes by new, returning, inactive and continuing vendors."""
    return spend_reports.monthly_spend_bridge(_load_billed_months(spark, data_dir))


def vendor_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each vendor's monthly spend."""
    return spend_reports.vendor_spend_trend(_load_billed_months(spark, data_dir))


def month_to_date_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for the first day that month-to-date spend qualified as a spike."""
    return spikes.month_to_date_spike_alerts(invoices_in(spark, data_dir))


def top_spikes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest spikes in each month."""
    return spike_reports.top_spikes_per_month(_load_billed_months(spark, data_dir))


def catch_up_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spikes that follow unbilled months and may be due to late billing."""
    return spike_reports.catch_up_spikes(_load_billed_months(spark, data_dir))


def spikes_from_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spikes that exist only because of duplicate invoice records."""
    return spike_reports.spikes_from_repeats(invoices_in(spark, data_dir))


def spike_free_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's baseline monthly spend, excluding all spikes."""
    return spike_reports.spike_free_baseline(_load_billed_months(spark, data_dir))


def line_item_spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product-level spikes, which vendor totals can mask."""
    return items.line_item_spend_spikes(*read_invoices_and_lines(spark, data_dir))


def spike_line_item_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three products with the largest spend increase in each spike."""
    return items.spike_line_item_drivers(*read_invoices_and_lines(spark, data_dir))


def new_line_item_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for an established vendor's first charge for a product."""
    return items.new_line_item_alerts(*read_invoices_and_lines(spark, data_dir))


def price_increase_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for fixed-price increases that persist for at least two billed months."""
    return items.price_increase_alerts(*read_invoices_and_lines(spark, data_dir))


def prepaid_amortization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly expense and remaining balance of each prepaid invoice."""
    return accruals.prepaid_amortization(*read_invoices_and_lines(spark, data_dir))


def approx_line_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of line item amounts for each product."""
    return sketches.approx_line_amount_quantiles(
        read_table(spark, data_dir, "line_items")
    )


def approx_frequent_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that appear on at least 0.5% of line items, with approximate counts."""
    return sketches.approx_frequent_line_items(
        read_table(spark, data_dir, "line_items")
    )
