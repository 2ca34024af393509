"""Model-based queries: forecasting, risk scoring and clustering."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywatch.models import (
    anomalies,
    dispute_risk,
    missing_vendors,
    next_invoice,
    segments,
    skipped_month,
    spend_forecast,
    vendor_links,
)
from tallywatch.sources.tables import read_invoices_and_lines, invoices_in, read_table

# Default cutoffs: models predict the last year or quarter before the year-end close.
LAST_YEAR_START = date(2024, 1, 1)
LAST_QUARTER_START = date(2024, 10, 1)


def forecast_vendor_spend(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER_START
) -> DataFrame:
    """Forecast each vendor's spend for the next three months, with a mean baseline and actuals."""
    return spend_forecast.forecast_vendor_spend(invoices_in(spark, data_dir), cutoff)


def predict_next_invoice_date(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_YEAR_START
) -> DataFrame:
    """Return the predicted and actual next invoice date for each vendor."""
    return next_invoice.predict_next_invoice_date(invoices_in(spark, data_dir), cutoff)


def predict_skipped_month(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_YEAR_START
) -> DataFrame:
    """Predict the probability that a regular vendor skips each month of a year, with actuals."""
    return skipped_month.predict_skipped_month(invoices_in(spark, data_dir), cutoff)


def invoice_dispute_risk(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_YEAR_START
) -> DataFrame:
    """Return the predicted dispute probability and actual outcome for each review."""
    reviews = read_table(spark, data_dir, "invoice_reviews")
    invoices, line_items = read_invoices_and_lines(spark, data_dir)
    return dispute_risk.invoice_dispute_risk(reviews, invoices, line_items, cutoff)


def vendor_billing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vendors into five segments by billing behaviour."""
    return segments.vendor_billing_segments(invoices_in(spark, data_dir))


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each invoice's amount, timing, terms and lines are for its vendor."""
    return anomalies.invoice_anomaly_scores(*read_invoices_and_lines(spark, data_dir))


def suggest_vendor_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest links for unlinked vendor ids that appear to continue another vendor's billing."""
    links = read_table(spark, data_dir, "vendor_links")
    return vendor_links.suggest_vendor_links(
        *read_invoices_and_lines(spark, data_dir), links
    )


def infer_missing_vendors(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER_START
) -> DataFrame:
    """Infer the vendor for invoices that lack one, and for the latest invoices as a test set."""
    return missing_vendors.infer_missing_vendors(
        *read_invoices_and_lines(spark, data_dir), cutoff
    )
