"""Intermediate results of the alert rules, for explaining why an alert did or did not fire."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.functions.money import Cents
from tallywatch.functions.tiers import DEFAULT_TIERS, tier_field
from tallywatch.operators import (
    accruals,
    alerts,
    audits,
    cadence,
    gaps,
    lines,
    missing,
    spend,
    spikes,
)
from tallywatch.operators.spend import MONTH_KEY
from tallywatch.schemas import VENDOR
from tallywatch.sources.tables import read_invoices_and_lines, invoices_in, read_table


def _load_billed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.billed_months(invoices_in(spark, data_dir))


def _load_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.monthly_vendor_spend(invoices_in(spark, data_dir))


def invoice_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice with the time since the vendor's previous invoice."""
    return gaps.invoice_gaps(invoices_in(spark, data_dir))


def gap_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps between each vendor's billing dates, in days and in 30-day months."""
    return gaps.gap_months(gaps.billing_gaps(invoices_in(spark, data_dir)))


def join_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join invoices to their line items."""
    return lines.join_line_items(*read_invoices_and_lines(spark, data_dir))


def latest_line_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line item count and latest period end date for each invoice ID."""
    return accruals.latest_line_end(read_table(spark, data_dir, "line_items"))


def coverage_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far header and line item service periods extend past each invoice date."""
    return accruals.coverage_horizon(*read_invoices_and_lines(spark, data_dir))


def over_day_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage rows that trigger accrual alerts, with the cause (header or line items)."""
    return alerts.filter_over_day_limit(coverage_horizon(spark, data_dir), "days_ahead")


def calendar_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice with its calendar month, quarter and year."""
    invoices = invoices_in(spark, data_dir)
    return spend.calendar_buckets(invoices.select("invoice_id", VENDOR, "invoice_date"))


def monthly_vendor_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unsorted spend per vendor and month, with undated invoices as a separate group."""
    return spend.convert_spend_to_dollars(_load_all_months(spark, data_dir))


def trailing_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor-month with the trailing 365-day average used by the spike rule."""
    baselines = spend.with_trailing_baseline(_load_billed_months(spark, data_dir))
    return baselines.select(
        *MONTH_KEY, *spikes.spend_and_baseline_columns(), "baseline_months"
    )


def all_history_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor-month with the all-history average used by the as-written rule."""
    baselines = spend.with_all_history_baseline(_load_all_months(spark, data_dir))
    return baselines.select(
        *MONTH_KEY, *spikes.spend_and_baseline_columns(), "baseline_months"
    )


def spend_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor-month with both the trailing and all-history averages."""
    return spend.spend_baselines(_load_all_months(spark, data_dir))


def tiered_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spike months with the spend tier applied to each."""
    tier = tier_field(Cents.of("spend_cents"), "name", DEFAULT_TIERS).alias("tier")
    spike_months = spikes.find_spike_months(_load_billed_months(spark, data_dir))
    return spike_months.select(*MONTH_KEY, tier, *spikes.spend_and_baseline_columns())


def excess_over_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spike months with numeric columns for the dollar and percent excess over baseline."""
    spike_months = spikes.with_excess_over_baseline(
        spikes.find_spike_months(_load_billed_months(spark, data_dir))
    )
    excess = Cents.of("excess_cents").dollars().alias("excess")
    return spike_months.select(
        *MONTH_KEY, excess, F.col("excess_percent").cast("double")
    )


def billing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each vendor's billed months, quarters and last invoice dates into lists."""
    return cadence.billing_history(_load_all_months(spark, data_dir))


def usual_billing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's most frequent billing day of the month."""
    return cadence.usual_billing_day(_load_billed_months(spark, data_dir))


def monthly_billing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's runs of consecutive billed months."""
    return cadence.monthly_billing_runs(_load_billed_months(spark, data_dir))


def monthly_run_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last month of each run of 4+ billed months where billing later resumed."""
    breaks = cadence.monthly_run_breaks(_load_billed_months(spark, data_dir))
    return breaks.select(*MONTH_KEY, "run_length", "next_billed")


def quarterly_run_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last quarter of each run of 3+ billed quarters where billing later resumed."""
    breaks = cadence.quarterly_run_breaks(_load_billed_months(spark, data_dir))
    return breaks.select(VENDOR, "quarter_start", "run_length", "next_billed")


def missed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months that regular vendors skipped."""
    return cadence.missed_months(monthly_run_breaks(spark, data_dir)).select(
        VENDOR, "missed_month"
    )


def missed_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarters that regular vendors skipped."""
    missed = cadence.missed_quarters(quarterly_run_breaks(spark, data_dir))
    return missed.select(VENDOR, "missed_quarter", "run_quarters", "resumed_quarter")


def vendors_with_missed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regular vendors that skipped at least one month."""
    return cadence.vendors_with_missed_months(monthly_run_breaks(spark, data_dir))


def alert_span_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each missed month's last alert date under the intended and as-written rules."""
    intended_spans = missing.alert_span_end(missed_months(spark, data_dir))
    both_spans = missing.alert_span_end(
        intended_spans.withColumnRenamed("span_end", "month_end"), "overrun"
    )
    return both_spans.withColumnRenamed("span_end", "overrun_end")


def expand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day from a missed month's start to the next billed month (exclusive)."""
    missed = cadence.missed_months(monthly_run_breaks(spark, data_dir))
    days = missing.expand_days(
        missed, F.col("missed_month"), F.date_sub("next_billed", 1), "day"
    )
    return days.select(VENDOR, "missed_month", "day")


def render_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render gap alerts with exact day counts, for channels that need a custom message."""
    template = "Vendor {vendor} billed on {alert_date} after {gap_days} days of silence"
    rendered_alerts = alerts.render_message(
        gaps.vendor_gap_alerts(invoices_in(spark, data_dir)), template
    )
    return rendered_alerts.select(VENDOR, "alert_date", "alert_text")


def to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert invoices with shortened payment terms to alert rows, ready to append to the feed."""
    shortened_terms = audits.shortened_payment_terms(invoices_in(spark, data_dir))
    return alerts.to_alerts(shortened_terms, audits.SHORT_TERMS, "invoice_date")
