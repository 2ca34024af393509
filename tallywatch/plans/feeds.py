"""End-to-end alert feed jobs: from CSV, into a table, per firm, or as of a past date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators.accruals import CANDIDATE_KEY
from tallywatch.operators.alerts import with_alert_id
from tallywatch.operators.changes import invoices_as_of
from tallywatch.operators.feed import INTENDED, Rules, alert_feed
from tallywatch.operators.firms import invoices_by_firm
from tallywatch.sources import csv_files
from tallywatch.sources.scratch import Scratch, materialize
from tallywatch.sources.store import Store

ALERTS = "alerts"

# The invoice columns that the four rules read.
RULE_COLUMNS = (*CANDIDATE_KEY, "total_amount")


def publish_csv_feed(
    spark: SparkSession,
    invoices_path: str,
    line_items_path: str,
    feed_path: str,
    rules: Rules = INTENDED,
) -> DataFrame:
    """Read both CSV inputs, apply the four rules, and publish the alerts as CSV to `feed_path`.

    The previous feed stays current until the new one is complete. Returns the published alerts,
    read back from the files.
    """
    invoices = csv_files.read_invoices(spark, invoices_path)
    line_items = csv_files.read_line_items(spark, line_items_path)
    with Scratch(spark) as scratch:
        # The feed scans the invoices more than once, so materialize them to avoid reparsing.
        parsed = scratch.materialize(invoices.select(*RULE_COLUMNS))
        csv_files.write_alerts(alert_feed(parsed, line_items, rules), feed_path)
    return csv_files.read_alerts(spark, feed_path)


def publish_feed(
    store: Store, invoices: DataFrame, line_items: DataFrame, rules: Rules = INTENDED
) -> DataFrame:
    """Overwrite the store's alert table with the feed and its alert ids, and return the table."""
    return store.publish(ALERTS, with_alert_id(alert_feed(invoices, line_items, rules)))


def alert_feed_by_firm(
    invoices: DataFrame,
    line_items: DataFrame,
    links: DataFrame,
    rules: Rules = INTENDED,
) -> DataFrame:
    """Compute the feed per firm, so vendor renames do not cause false or missed alerts."""
    firm_invoices = materialize(invoices_by_firm(invoices.select(*RULE_COLUMNS), links))
    return alert_feed(firm_invoices, line_items, rules)


def alerts_as_of(
    invoices: DataFrame,
    line_items: DataFrame,
    changes: DataFrame,
    as_of: date,
    extracted_on: date,
    rules: Rules = INTENDED,
) -> DataFrame:
    """Rebuild the point-in-time feed at the end of `as_of`, to audit what users saw.

    Raises `ValueError` if `as_of` is before `extracted_on`, because the extracted invoices have
    no arrival timestamps.
    """
    if as_of < extracted_on:
        raise ValueError(
            f"The feed cannot be rebuilt for a day before the extract, {extracted_on}"
        )
    snapshot = materialize(
        invoices_as_of(invoices.select(*RULE_COLUMNS), changes, as_of)
    )
    return alert_feed(snapshot, line_items, rules)
