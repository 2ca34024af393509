"""Queries that run each batch job end to end in a scratch store and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import changes, feed, sketches
from tallywatch.plans import backfill, cleaning, feeds, ledger
from tallywatch.sources import csv_files
from tallywatch.sources.csv_lines import restore_files
from tallywatch.sources.scratch import Scratch
from tallywatch.sources.store import Store
from tallywatch.sources.tables import read_invoices_and_lines, invoices_in, read_table


def _create_scratch_store(spark: SparkSession) -> Store:
    return Store(spark, Scratch(spark).new_path())


def _restore_csv_folder(
    spark: SparkSession, data_dir: str, table: str, scratch: Scratch
) -> str:
    csv_dir = scratch.new_path()
    restore_files(read_table(spark, data_dir, table), csv_dir)
    return csv_dir


def _run_csv_feed(spark: SparkSession, data_dir: str, rules: feed.Rules) -> DataFrame:
    with Scratch(spark) as scratch:
        invoices_path = _restore_csv_folder(spark, data_dir, "invoice_csv", scratch)
        line_items_path = _restore_csv_folder(spark, data_dir, "line_item_csv", scratch)
        return feeds.publish_csv_feed(
            spark, invoices_path, line_items_path, Scratch(spark).new_path(), rules
        )


def read_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all invoice CSV records into a typed DataFrame."""
    csv_dir = _restore_csv_folder(spark, data_dir, "invoice_csv", Scratch(spark))
    return csv_files.read_invoices(spark, csv_dir)


def read_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all line item CSV records into a typed DataFrame."""
    csv_dir = _restore_csv_folder(spark, data_dir, "line_item_csv", Scratch(spark))
    return csv_files.read_line_items(spark, csv_dir)


def write_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed from the typed tables, export it as CSV and read it back."""
    feed_path = Scratch(spark).new_path()
    csv_files.write_alerts(
        feed.alert_feed(*read_invoices_and_lines(spark, data_dir)), feed_path
    )
    return csv_files.read_alerts(spark, feed_path)


def republish_alert_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV feed, apply the invoice changes and republish to the same path."""
    invoices, line_items = read_invoices_and_lines(spark, data_dir)
    feed_path = Scratch(spark).new_path()
    csv_files.write_alerts(feed.alert_feed(invoices, line_items), feed_path)
    with Scratch(spark) as scratch:
        updated = changes.apply_changes(
            invoices, read_table(spark, data_dir, "invoice_changes")
        )
        csv_files.write_alerts(
            feed.alert_feed(scratch.materialize(updated), line_items), feed_path
        )
    return csv_files.read_alerts(spark, feed_path)


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the alerts from all four rules to a single table with alert ids."""
    return feeds.publish_feed(
        _create_scratch_store(spark), *read_invoices_and_lines(spark, data_dir)
    )


def alert_feed_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: read the CSV inputs, apply the four rules and write the CSV feed."""
    return _run_csv_feed(spark, data_dir, feed.INTENDED)


def alert_feed_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline with the `AS_WRITTEN` rules to reproduce a legacy feed."""
    return _run_csv_feed(spark, data_dir, feed.AS_WRITTEN)


def alert_backfill_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the alert history into monthly partitions and return the manifest."""
    store = _create_scratch_store(spark)
    backfill.backfill_alerts(store, *read_invoices_and_lines(spark, data_dir))
    return backfill.build_backfill_manifest(store)


def csv_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines quarantined for an invalid field count, date or amount."""
    raw_tables = [
        read_table(spark, data_dir, table) for table in ("invoice_csv", "line_item_csv")
    ]
    return cleaning.quarantine_csv_lines(_create_scratch_store(spark), *raw_tables)


def deduplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one header per invoice, storing conflicting versions separately."""
    return cleaning.publish_deduplicated(
        _create_scratch_store(spark), invoices_in(spark, data_dir)
    )


def unify_id_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both tables with normalized ids and return the ids that were corrected."""
    return cleaning.publish_normalized(
        _create_scratch_store(spark), *read_invoices_and_lines(spark, data_dir)
    )


def merge_invoice_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all changes into the ledger and return the resulting invoices."""
    invoice_ledger = ledger.Ledger(_create_scratch_store(spark))
    invoice_ledger.load(invoices_in(spark, data_dir))
    invoice_ledger.merge(read_table(spark, data_dir, "invoice_changes"))
    return invoice_ledger.invoices()


def incremental_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the changes in monthly batches and return the stored monthly spend."""
    invoice_ledger = ledger.Ledger(_create_scratch_store(spark))
    invoice_ledger.load(invoices_in(spark, data_dir), monthly_spend=True)
    invoice_ledger.merge_by_month(read_table(spark, data_dir, "invoice_changes"))
    return invoice_ledger.store.read(ledger.MONTHLY_SPEND)


def incremental_alert_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the changes into the ledger and return the alerts raised or withdrawn as a result."""
    invoice_ledger = ledger.Ledger(_create_scratch_store(spark))
    invoice_ledger.load(*read_invoices_and_lines(spark, data_dir))
    invoice_ledger.merge(read_table(spark, data_dir, "invoice_changes"))
    return invoice_ledger.alert_changes().drop("version")


def invoice_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a history table with every invoice version and its validity interval."""
    history = changes.invoice_version_history(
        invoices_in(spark, data_dir), read_table(spark, data_dir, "invoice_changes")
    )
    return _create_scratch_store(spark).publish("invoice_history", history)


def approx_active_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vendor and invoice counts per period from stored monthly sketches."""
    monthly = sketches.monthly_activity_sketches(invoices_in(spark, data_dir))
    return sketches.approx_active_vendors(
        _create_scratch_store(spark).publish("monthly_activity", monthly)
    )
