"""Streaming jobs that replay stored tables in micro-batches and return the final output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywatch.schemas import ALERTS, INVOICES, VENDOR
from tallywatch.sources.scratch import Scratch
from tallywatch.sources.store import Store
from tallywatch.sources.tables import read_table
from tallywatch.streaming import alerts, tables
from tallywatch.streaming.landing import replay_csv, replay_table
from tallywatch.streaming.sink import Sink


def _replay_stream(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamingQuery], *inputs: str
) -> Store:
    sink = Sink(Scratch(spark).new_path())
    with Scratch(spark) as landing:
        input_dfs = [read_table(spark, data_dir, name) for name in inputs]
        job(
            *(replay_table(df, landing.new_path()) for df in input_dfs), sink
        ).awaitTermination()
    return Store(spark, sink.path)


def stream_invoice_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest invoice CSV files into a typed table as they arrive, exactly once per file."""
    sink = Sink(Scratch(spark).new_path())
    lines = read_table(spark, data_dir, "invoice_csv")
    with Scratch(spark) as landing:
        records = replay_csv(lines, landing.new_path(), INVOICES)
        sink.append(records).awaitTermination()
    return spark.read.schema(records.schema).parquet(sink.path)


def stream_monthly_vendor_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate spend per vendor and month from an invoice stream."""
    store = _replay_stream(spark, data_dir, tables.track_monthly_spend, "invoices")
    return store.read(tables.MONTHLY_SPEND)


def stream_invoice_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest change for each invoice from a change stream."""
    store = _replay_stream(
        spark, data_dir, tables.track_latest_changes, "invoice_changes"
    )
    return store.read(tables.LATEST_CHANGES)


def stream_daily_change_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count daily changes, voids and backdated invoices from a change stream."""
    store = _replay_stream(
        spark, data_dir, tables.track_change_intake, "invoice_changes"
    )
    return store.read(tables.CHANGE_INTAKE)


def stream_vendor_gap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap alerts still active after processing an invoice stream."""
    store = _replay_stream(spark, data_dir, alerts.track_gap_alerts, "invoices")
    return store.read(alerts.ALERTS).select(*ALERTS.names, "gap_days")


def stream_accrual_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active accrual alerts after processing separate header and line item streams."""
    store = _replay_stream(
        spark, data_dir, alerts.track_accrual_alerts, "invoices", "line_items"
    )
    return store.read(alerts.ALERTS).select(*ALERTS.names, "coverage_end")


def stream_spend_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months still flagged as spikes after processing an invoice stream."""
    store = _replay_stream(spark, data_dir, alerts.track_spike_alerts, "invoices")
    month_start = F.trunc("alert_date", "month").alias("month_start")
    return store.read(alerts.ALERTS).select(
        VENDOR, month_start, "alert_date", "spend", "baseline"
    )


def stream_missing_invoice_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily missing-invoice alerts still active after processing an invoice stream."""
    store = _replay_stream(spark, data_dir, alerts.track_missing_alerts, "invoices")
    return store.read(alerts.ALERTS).select(VENDOR, "alert_date", "usual_day")
