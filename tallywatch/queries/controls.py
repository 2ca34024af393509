"""Data quality checks and invoice audits."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import audits, firms, quality
from tallywatch.sources.tables import read_invoices_and_lines, invoices_in, read_table


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, invalid values, duplicates and unmatched ids in invoices and line items."""
    return quality.input_quality_report(*read_invoices_and_lines(spark, data_dir))


def invoice_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each invoice's header total with the sum of its line items."""
    return quality.invoice_line_reconciliation(
        *read_invoices_and_lines(spark, data_dir)
    )


def duplicate_invoice_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices with the same vendor and amount but different ids within a week."""
    return audits.duplicate_invoice_suspects(invoices_in(spark, data_dir))


def decimal_slip_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-off amounts that are exactly 10 or 100 times a vendor's recurring amount."""
    return audits.decimal_slip_suspects(invoices_in(spark, data_dir))


def shortened_payment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices with shorter payment terms than usual for their vendor."""
    return audits.shortened_payment_terms(invoices_in(spark, data_dir))


def resolve_linked_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each linked vendor id to its firm."""
    return firms.resolve_linked_vendors(read_table(spark, data_dir, "vendor_links"))
