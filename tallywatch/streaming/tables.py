"""Streaming jobs that each maintain one summary table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallywatch.operators.changes import daily_change_intake, latest_changes
from tallywatch.operators.spend import (
    MONTH_KEY,
    billed_months,
    convert_spend_to_dollars,
)
from tallywatch.streaming.sink import Sink

MONTHLY_SPEND = "monthly_spend"
LATEST_CHANGES = "latest_changes"
CHANGE_INTAKE = "change_intake"


def _start_upsert_stream(
    updates: DataFrame, sink: Sink, table: str, key: Sequence[str]
) -> StreamingQuery:
    return sink.maintain(
        updates, lambda store, batch_df: store.upsert(table, batch_df, key)
    )


def track_monthly_spend(invoices: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain each vendor's month-to-date spend."""
    return _start_upsert_stream(
        convert_spend_to_dollars(billed_months(invoices)),
        sink,
        MONTHLY_SPEND,
        MONTH_KEY,
    )


def track_latest_changes(changes: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain each invoice's latest change. Voids remain as tombstones to block older changes."""
    return _start_upsert_stream(
        latest_changes(changes), sink, LATEST_CHANGES, ["invoice_id"]
    )


def track_change_intake(changes: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain daily change counts, deduplicating redelivered changes."""
    return _start_upsert_stream(
        daily_change_intake(changes), sink, CHANGE_INTAKE, ["change_day"]
    )
