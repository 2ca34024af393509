"""Streaming versions of the four alert rules.

Each job maintains the summary table that the batch rule takes as input. After each micro-batch,
the batch rule is rerun for the vendors or invoices whose summary changed, and their stored alerts
are replaced. A late invoice can therefore raise, update or retract an alert, and the table always
matches a batch run over all data received. Summaries are bucketed by vendor or invoice, so a
micro-batch reads only the affected buckets.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywatch.functions.frames import append
from tallywatch.operators import accruals, gaps, missing, spikes
from tallywatch.operators.feed import INTENDED, Rules
from tallywatch.operators.skew import SaltedJoins
from tallywatch.operators.spend import (
    MONTH_KEY,
    billed_months,
    filter_dated_invoices,
    monthly_vendor_spend,
)
from tallywatch.schemas import VENDOR
from tallywatch.sources.scratch import Scratch
from tallywatch.sources.store import Store
from tallywatch.streaming.sink import Sink

ALERTS = "alerts"
SUMMARY = "summary"


def _start_alert_stream(
    updates: DataFrame,
    process_batch: Callable[[Store, DataFrame], None],
    sink: Sink,
    rules: Rules,
) -> StreamingQuery:
    """Start an alert query that fails if its store was built with different rules."""

    def validate_and_process(store: Store, batch_df: DataFrame) -> None:
        store.require("rules", repr(rules))
        process_batch(store, batch_df)

    return sink.maintain(updates, validate_and_process)


def _make_vendor_batch_handler(
    key: Sequence[str], compute_alerts: Callable[[DataFrame], DataFrame]
) -> Callable[[Store, DataFrame], None]:
    """Build a handler that upserts summary rows and recomputes all alerts for their vendors."""

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        vendors = (
            store.upsert(SUMMARY, batch_df, key, bucket_by=[VENDOR])
            .select(VENDOR)
            .distinct()
        )
        store.upsert(
            ALERTS,
            compute_alerts(store.read(SUMMARY, matching=vendors)),
            [VENDOR],
            clear=vendors,
        )

    return process_batch


def track_gap_alerts(
    invoices: DataFrame, sink: Sink, rules: Rules = INTENDED
) -> StreamingQuery:
    """Raise vendor-gap alerts, and retract or update one when an invoice falls within its gap."""

    def compute_alerts(date_buckets: DataFrame) -> DataFrame:
        return gaps.gap_alerts_from_buckets(date_buckets, rules.min_gap_days)

    date_buckets = gaps.aggregate_date_buckets(invoices, rules.min_gap_days)
    return _start_alert_stream(
        date_buckets,
        _make_vendor_batch_handler(gaps.DATE_BUCKET_KEY, compute_alerts),
        sink,
        rules,
    )


def track_spike_alerts(
    invoices: DataFrame, sink: Sink, rules: Rules = INTENDED
) -> StreamingQuery:
    """Maintain spike alerts, including for later months whose baseline a new invoice changes."""

    def compute_alerts(monthly_df: DataFrame) -> DataFrame:
        return spikes.spike_alerts_from_months(monthly_df, rules.baseline, rules.tiers)

    monthly_stream = monthly_vendor_spend(invoices).select(
        *MONTH_KEY, "spend_cents", "last_invoice_date"
    )
    return _start_alert_stream(
        monthly_stream,
        _make_vendor_batch_handler(MONTH_KEY, compute_alerts),
        sink,
        rules,
    )


def track_missing_alerts(
    invoices: DataFrame, sink: Sink, rules: Rules = INTENDED
) -> StreamingQuery:
    """Raise alerts for months with a missing invoice, and retract them when it arrives."""

    def compute_alerts(monthly_df: DataFrame) -> DataFrame:
        return missing.missing_alerts_from_months(
            monthly_df, rules.min_run, rules.adjacency, rules.span
        )

    monthly_stream = billed_months(invoices).select(*MONTH_KEY, "last_invoice_date")
    return _start_alert_stream(
        monthly_stream,
        _make_vendor_batch_handler(MONTH_KEY, compute_alerts),
        sink,
        rules,
    )


def track_accrual_alerts(
    invoices: DataFrame, line_items: DataFrame, sink: Sink, rules: Rules = INTENDED
) -> StreamingQuery:
    """Raise accrual alerts from separate header and line item streams, in any arrival order.

    The summary grows with the invoice count, so it is kept only in the store, not in streaming
    state. Each micro-batch appends its headers and latest line item end dates; duplicates from a
    replayed batch do not change any alert.
    """
    key = accruals.CANDIDATE_KEY
    line_ends = line_items.select(
        "invoice_id", F.col("period_end_date").alias("line_end")
    ).dropna()
    is_header = F.col("line_end").isNull()

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        summary = batch_df.groupBy(*key).agg(F.max("line_end").alias("line_end"))
        appended_df = store.append(SUMMARY, summary, bucket_by=["invoice_id"])
        history_df = store.read(
            SUMMARY, appended_df.select("invoice_id").dropna().distinct(), SaltedJoins()
        )
        with Scratch(store.spark) as scratch:
            affected_df = scratch.materialize(history_df)
            headers = append(
                affected_df.where(is_header),
                appended_df.where(F.col("invoice_id").isNull()),
            )
            lines = affected_df.select(
                "invoice_id", F.col("line_end").alias("period_end_date")
            )
            # The coverage period only grows, so an alert may be updated but is never retracted.
            alerts = accruals.keyed_accrual_alerts(headers, lines, rules.horizon_days)
            store.upsert(
                ALERTS, alerts, ["invoice_id", VENDOR, "alert_date", "period_end_date"]
            )

    return _start_alert_stream(
        append(filter_dated_invoices(invoices).select(*key), line_ends),
        process_batch,
        sink,
        rules,
    )
