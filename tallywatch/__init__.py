"""Vendor-spend alerts for accounts payable, on Apache Spark."""

from tallywatch.functions.tiers import DEFAULT_TIERS, Tier
from tallywatch.operators.accruals import accrual_alerts
from tallywatch.operators.alerts import with_alert_id
from tallywatch.operators.feed import AS_WRITTEN, INTENDED, Rules, alert_feed
from tallywatch.operators.feed_reports import preview_alerts
from tallywatch.operators.gaps import vendor_gap_alerts
from tallywatch.operators.missing import missing_invoice_alerts
from tallywatch.operators.skew import HotKeys
from tallywatch.operators.spikes import spend_spike_alerts
from tallywatch.session import build_session
from tallywatch.sources.csv_files import (
    read_alerts,
    read_invoices,
    read_line_items,
    write_alerts,
)
from tallywatch.sources.store import Store

__all__ = [
    "AS_WRITTEN",
    "DEFAULT_TIERS",
    "INTENDED",
    "HotKeys",
    "Rules",
    "Store",
    "Tier",
    "accrual_alerts",
    "alert_feed",
    "build_session",
    "missing_invoice_alerts",
    "preview_alerts",
    "read_alerts",
    "read_invoices",
    "read_line_items",
    "spend_spike_alerts",
    "vendor_gap_alerts",
    "with_alert_id",
    "write_alerts",
]
