"""Backfill the alert history, partitioned by month."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.alerts import with_alert_id
from tallywatch.operators.feed import INTENDED, Rules, alert_feed
from tallywatch.operators.feed_reports import alerts_by_month
from tallywatch.schemas import STORED_ALERTS, VENDOR
from tallywatch.sources.scratch import Scratch
from tallywatch.sources.store import Store

MONTHS_PER_STEP = 48

_PARTITION_PREFIX = "alert_month="
_PENDING_MONTHS_KEY = "pending_months"
# The `AS_WRITTEN` spike rule can emit null alert dates. Their partition sorts after every month.
_UNDATED_PARTITION = "undated"


def _list_stored_months(store: Store) -> set[str]:
    return {
        name.removeprefix(_PARTITION_PREFIX)
        for name in store.tables
        if name.startswith(_PARTITION_PREFIX)
    }


def _month_partition_column() -> Column:
    return F.coalesce(
        F.trunc("alert_date", "month").cast("string"), F.lit(_UNDATED_PARTITION)
    )


def _replace_months(store: Store, staged: DataFrame, months: list[str]) -> None:
    """Overwrite the given month partitions with staged alerts, dropping those with no alerts."""
    alerts = staged.where(_month_partition_column().isin(months))
    if _UNDATED_PARTITION not in months:
        date_range = F.to_date(F.lit(months[0])), F.last_day(F.lit(months[-1]))
        alerts = alerts.where(F.col("alert_date").between(*date_range))
    # Range partitioning writes a small month to one file and splits a large one across tasks.
    alerts = alerts.repartitionByRange("alert_date", VENDOR, "invoice_id")
    with store.transaction():
        for month in months:
            store.drop(_PARTITION_PREFIX + month)
        store.write_split(
            with_alert_id(alerts), "alert_month", _month_partition_column()
        )
        store.progress[_PENDING_MONTHS_KEY] = sorted(
            set(store.progress[_PENDING_MONTHS_KEY]).difference(months)
        )


def backfill_alerts(
    store: Store,
    invoices: DataFrame,
    line_items: DataFrame,
    first_month: date = date.min,
    last_month: date = date.max,
    *,
    resume: bool = False,
    rules: Rules = INTENDED,
    months_per_step: int = MONTHS_PER_STEP,
) -> None:
    """Overwrite the stored alerts for a range of months, leaving other partitions unchanged.

    Rules are evaluated on the full invoice history, so backfilling adjacent ranges is equivalent
    to one full run. Months are committed in batches; `resume` skips those already completed.
    """
    first, last = (
        month.replace(day=1).isoformat() for month in (first_month, last_month)
    )
    if last_month == date.max:
        last = _UNDATED_PARTITION
    stored = _list_stored_months(store)
    pending = set(store.progress.get(_PENDING_MONTHS_KEY, []))
    completed = stored - pending if resume else set()
    needs_backfill = _month_partition_column().between(
        first, last
    ) & ~_month_partition_column().isin(completed)
    feed = alert_feed(invoices, line_items, rules).where(needs_backfill)
    with Scratch(store.spark) as scratch:
        # Sort by date so each batch can skip data outside its own months.
        staged = scratch.materialize(feed.sortWithinPartitions("alert_date"))
        staged_months = {
            row[0]
            for row in staged.select(_month_partition_column()).distinct().collect()
        }
        stale_months = {
            month for month in (stored | pending) - completed if first <= month <= last
        }
        target_months = sorted(staged_months | stale_months)

        with store.transaction():
            store.progress[_PENDING_MONTHS_KEY] = sorted(pending.union(target_months))
        for start in range(0, len(target_months), months_per_step):
            _replace_months(
                store, staged, target_months[start : start + months_per_step]
            )


def read_stored_alerts(store: Store) -> DataFrame:
    """Read the alerts from all stored month partitions."""
    paths = [
        store.folder(_PARTITION_PREFIX + month)
        for month in sorted(_list_stored_months(store))
    ]
    return store.spark.read.schema(STORED_ALERTS).parquet(*paths)


def build_backfill_manifest(store: Store) -> DataFrame:
    """Return alert counts per month, computed from the stored files."""
    return alerts_by_month(read_stored_alerts(store))
