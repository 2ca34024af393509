"""Joins between line items and invoice headers. Either side may be skewed on invoice id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.ordering import first_in_order
from tallywatch.operators.skew import HotKeys, salted_join
from tallywatch.operators.spend import filter_dated_invoices
from tallywatch.schemas import VENDOR


def drop_null_invoice_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null `invoice_id`, which cannot match in a join."""
    return df.where(F.col("invoice_id").isNotNull())


def join_line_items(invoices: DataFrame, line_items: DataFrame) -> DataFrame:
    """Left join invoices to their line items.

    Line columns that share a name with an invoice column get the prefix `line_`.
    """
    shared_columns = set(invoices.columns) & set(line_items.columns) - {"invoice_id"}
    lines = drop_null_invoice_ids(line_items).withColumnsRenamed(
        {name: f"line_{name}" for name in shared_columns}
    )
    hot_ids = HotKeys.of(lines, ["invoice_id"])
    if not hot_ids:
        return salted_join(invoices, lines, ["invoice_id"], "left")

    # A left join cannot salt its right side, but hot ids always have lines, so an inner join works.
    hot_headers, other_headers = hot_ids.split(invoices)
    hot_lines, other_lines = hot_ids.split(lines)
    other_joined = salted_join(other_headers, other_lines, ["invoice_id"], "left")
    return other_joined.unionByName(hot_ids.join(hot_lines, hot_headers))


def first_headers(invoices: DataFrame) -> DataFrame:
    """Deduplicate dated headers by invoice id, keeping the earliest date, then lowest vendor id."""
    return (
        drop_null_invoice_ids(filter_dated_invoices(invoices))
        .groupBy("invoice_id")
        .agg(first_in_order("invoice_date", VENDOR).alias("first"))
        .select("invoice_id", "first.invoice_date", f"first.{VENDOR}")
    )


def billed_lines(invoices: DataFrame, line_items: DataFrame) -> DataFrame:
    """Add the date and vendor from `first_headers` to each line item, dropping unmatched lines.

    Headers are deduplicated first, so duplicate or conflicting headers cannot fan out the join.
    """
    return salted_join(
        drop_null_invoice_ids(line_items), first_headers(invoices), ["invoice_id"]
    )
