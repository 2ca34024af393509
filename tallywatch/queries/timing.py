"""Analyses of vendor billing cadence and service period coverage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import missing, periods, sketches
from tallywatch.sources.tables import read_invoices_and_lines, invoices_in

# Default accounting close date for reports.
YEAR_END = date(2024, 12, 31)


def overdue_invoice_alerts(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return alerts for regular vendors whose usual billing day passed without an invoice."""
    return missing.overdue_invoice_alerts(invoices_in(spark, data_dir), as_of)


def missing_quarterly_invoice_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each day of a quarterly vendor's skipped quarter not covered by the monthly rule."""
    return missing.missing_quarterly_invoice_alerts(invoices_in(spark, data_dir))


def lapsed_regular_vendors(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return monthly vendors that have stopped billing altogether."""
    return missing.lapsed_regular_vendors(invoices_in(spark, data_dir), as_of)


def missed_month_accruals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost to accrue for each month that a regular vendor skipped."""
    return missing.missed_month_accruals(invoices_in(spark, data_dir))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the days between invoices, per year."""
    return sketches.approx_gap_quantiles(invoices_in(spark, data_dir))


def overlapping_service_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices whose service period overlaps one already billed for the same product."""
    return periods.overlapping_service_periods(
        *read_invoices_and_lines(spark, data_dir)
    )


def service_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unbilled gaps between each vendor's service periods."""
    return periods.service_coverage_gaps(*read_invoices_and_lines(spark, data_dir))


def upcoming_renewals(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return prepaid products that expire within 90 days of `as_of`."""
    return periods.upcoming_renewals(*read_invoices_and_lines(spark, data_dir), as_of)


def renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each service period to the first period of its contract."""
    return periods.renewal_chains(invoices_in(spark, data_dir))
