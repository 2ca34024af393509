"""Explicit table schemas. Schema inference is never used, and every field is nullable."""

from pyspark.sql.types import StructType

VENDOR = "canonical_vendor_id"
ITEM = "canonical_line_item_id"


def _build_schema(**column_types: str) -> StructType:
    schema = StructType()
    for name, type_name in column_types.items():
        schema.add(name, type_name)
    return schema


INVOICES = _build_schema(
    invoice_id="string",
    invoice_date="date",
    due_date="date",
    period_start_date="date",
    period_end_date="date",
    total_amount="double",
    canonical_vendor_id="string",
)

LINE_ITEMS = _build_schema(
    invoice_id="string",
    line_item_id="string",
    period_start_date="date",
    period_end_date="date",
    total_amount="double",
    canonical_line_item_id="string",
)

ALERTS = _build_schema(
    alert_date="date",
    alert_text="string",
    alert_type="string",
    alert_location="string",
    invoice_id="string",
    canonical_vendor_id="string",
)

STORED_ALERTS = StructType(_build_schema(alert_id="string").fields + ALERTS.fields)

# Each change record is a full after-image of the invoice, so null never means "unchanged".
INVOICE_CHANGES = StructType(
    _build_schema(
        change_id="long", changed_at="timestamp_ntz", is_void="boolean"
    ).fields
    + INVOICES.fields
)

CSV_LINES = _build_schema(file_name="string", line_no="long", raw_text="string")

VENDOR_LINKS = _build_schema(
    link_id="long", canonical_vendor_id="string", same_as_vendor_id="string"
)

INVOICE_REVIEWS = _build_schema(
    review_id="long", invoice_id="string", reviewed_on="date", disputed="boolean"
)
