"""The ledger: an invoice table updated incrementally from change records, and its derived tables.

Each changed invoice stores the timestamp and id of its latest change, and voided invoices remain
as tombstones. Duplicate and stale changes are therefore no-ops. A merge commits the invoices and
all derived tables in a single transaction.

A merge reads and writes only the affected buckets, because each table is bucketed by its lookup
key: invoices and their line items by invoice id, each month's invoices by vendor and month, and
daily totals and stored alerts by vendor.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch import schemas
from tallywatch.functions.frames import append
from tallywatch.operators import spend
from tallywatch.operators.accruals import accrual_alerts, latest_line_end
from tallywatch.operators.alerts import ACCRUAL, is_kind, with_alert_id
from tallywatch.operators.changes import CHANGE_ORDER, latest_changes
from tallywatch.operators.feed import (
    INTENDED,
    Rules,
    alert_feed,
    vendor_alerts_from_days,
)
from tallywatch.operators.skew import HotKeys, SaltedJoins
from tallywatch.operators.spend import MONTH_KEY
from tallywatch.plans.feeds import ALERTS
from tallywatch.schemas import VENDOR
from tallywatch.sources.scratch import Scratch
from tallywatch.sources.store import Store

INVOICES = "invoices"
MONTHLY_SPEND = "monthly_spend"
ALERT_CHANGES = "alert_changes"

_MONTH_INVOICES = "month_invoices"
_VENDOR_DAYS = "vendor_days"
_LINE_ENDS = "line_ends"
_DERIVED = (
    MONTHLY_SPEND,
    ALERTS,
    ALERT_CHANGES,
    _MONTH_INVOICES,
    _VENDOR_DAYS,
    _LINE_ENDS,
)

_ID = ["invoice_id"]
_MONTH_INVOICE_KEY = [*MONTH_KEY, "invoice_id"]
_ALERT_KEY = ["alert_id", "alert_text", VENDOR]
_MERGED_BATCHES = "merged_batches"


def _get_active_invoices(entries: DataFrame) -> DataFrame:
    return entries.where(~F.col("is_void")).select(*schemas.INVOICES.names)


def _key_by_month(invoices: DataFrame) -> DataFrame:
    return spend.calendar_buckets(invoices).select(
        *_MONTH_INVOICE_KEY, "invoice_date", "total_amount"
    )


def _aggregate_monthly_spend(invoices: DataFrame) -> DataFrame:
    return spend.convert_spend_to_dollars(spend.billed_months(invoices))


def _line_ends(line_items: DataFrame) -> DataFrame:
    """Return the latest `period_end_date` per invoice, which is all the accrual rule needs."""
    line_ends = latest_line_end(line_items.dropna(subset="period_end_date"))
    return line_ends.select(
        "invoice_id", F.col("latest_line_end").alias("period_end_date")
    )


def _run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run steps concurrently to use idle cores, and return their results.

    Steps must write to different tables. Exceptions are raised only after all steps have finished,
    so that none writes after a rollback.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


class Ledger:
    """An invoice ledger backed by a `Store`. `rules` only applies if it maintains the alert feed."""

    def __init__(self, store: Store, rules: Rules = INTENDED):
        self.store = store
        self._rules = rules
        self._join = SaltedJoins()

    def invoices(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current non-voided invoices, optionally limited to those matching `keys`."""
        return _get_active_invoices(self.store.read(INVOICES, keys, self._join))

    def alert_changes(self, after_version: int = 0) -> DataFrame:
        """Return alerts raised or withdrawn after `after_version`, with each commit's `version`."""
        return self.store.read(ALERT_CHANGES).where(F.col("version") > after_version)

    def load(
        self,
        invoices: DataFrame,
        line_items: DataFrame | None = None,
        *,
        monthly_spend=False
    ) -> None:
        """Run a full load from an invoice extract. With `line_items`, also build the alert feed."""
        entries = invoices.select(
            F.lit(None).cast("long").alias("change_id"),
            F.lit(None).cast("timestamp_ntz").alias("changed_at"),
            F.lit(False).alias("is_void"),
            *schemas.INVOICES.names,
        )
        store = self.store
        month_invoices = _key_by_month(invoices)

        def write_invoices() -> None:
            store.upsert(INVOICES, entries, _ID)

        def write_month_invoices() -> None:
            store.upsert(
                _MONTH_INVOICES, month_invoices, _MONTH_INVOICE_KEY, bucket_by=MONTH_KEY
            )

        def write_monthly_spend() -> None:
            store.upsert(MONTHLY_SPEND, _aggregate_monthly_spend(invoices), MONTH_KEY)

        def write_daily_spend() -> None:
            daily_spend = spend.daily_vendor_spend(month_invoices, MONTH_KEY)
            store.upsert(_VENDOR_DAYS, daily_spend, MONTH_KEY, bucket_by=[VENDOR])

        def write_alert_feed() -> None:
            line_ends = store.append(_LINE_ENDS, _line_ends(line_items), _ID)
            feed = with_alert_id(alert_feed(invoices, line_ends, self._rules))
            store.upsert(ALERTS, feed, _ALERT_KEY, bucket_by=[VENDOR])

        steps = [write_invoices]
        if monthly_spend or line_items is not None:
            steps += [write_month_invoices]
        if monthly_spend:
            steps += [write_monthly_spend]
        if line_items is not None:
            steps += [write_alert_feed, write_daily_spend]
        with store.transaction():
            for table in (INVOICES, *_DERIVED):
                store.drop(table)
            store.progress |= {_MERGED_BATCHES: {}, "rules": repr(self._rules)}
            _run_concurrently(store.spark, *steps)

    def merge(self, changes: DataFrame) -> None:
        """Merge new, late, corrected and voided invoices, and refresh the derived tables."""
        with self.store.transaction():
            self._apply(changes)

    def merge_by_month(self, changes: DataFrame) -> None:
        """Merge one batch per calendar month of `changed_at`, skipping those already merged."""
        changed_at = F.col("changed_at")
        batches = (
            changes.select(
                F.trunc(changed_at.cast("date"), "month").alias("month"), "change_id"
            )
            .distinct()
            .groupBy("month")
            .agg(F.count("*"), F.bit_xor(F.xxhash64("change_id")))
        )
        for month, *fingerprint in sorted(batches.collect()):
            if (
                self.store.progress.get(_MERGED_BATCHES, {}).get(str(month))
                == fingerprint
            ):
                continue
            start, end = (
                F.add_months(F.lit(month), n).cast("timestamp_ntz") for n in (0, 1)
            )
            with self.store.transaction():
                self._apply(changes.where((changed_at >= start) & (changed_at < end)))
                self.store.progress[_MERGED_BATCHES][str(month)] = fingerprint

    def add_lines(self, line_items: DataFrame) -> None:
        """Ingest line items for existing or future invoices, and update their accrual alerts."""
        store = self.store
        with store.transaction(), Scratch(store.spark) as scratch:
            line_ends = scratch.materialize(_line_ends(line_items))
            headers = scratch.materialize(self.invoices(line_ends.select(_ID)))
            existing = store.read(_LINE_ENDS, line_ends.select(_ID))
            hot_ids = HotKeys.of(headers, _ID)
            added = store.append(_LINE_ENDS, line_ends.subtract(existing), _ID)
            old_alerts, new_alerts = (
                accrual_alerts(headers, lines, self._rules.horizon_days, hot_ids)
                for lines in (existing, append(existing, added))
            )
            self._replace_alerts(old_alerts, new_alerts, scratch)

    def _apply(self, changes: DataFrame) -> None:
        store = self.store
        with Scratch(store.spark) as scratch:
            removed, added = self._merge_invoices(changes, scratch)
            if _MONTH_INVOICES not in store.tables:
                return
            affected_keys = (
                _key_by_month(append(removed, added))
                .select(_MONTH_INVOICE_KEY)
                .distinct()
            )
            affected_keys = scratch.materialize(affected_keys)
            months = affected_keys.select(*MONTH_KEY).distinct()
            store.upsert(
                _MONTH_INVOICES,
                _key_by_month(added),
                _MONTH_INVOICE_KEY,
                clear=affected_keys,
            )
            invoices = store.read(_MONTH_INVOICES, months, self._join)
            if MONTHLY_SPEND in store.tables:
                store.upsert(
                    MONTHLY_SPEND,
                    _aggregate_monthly_spend(invoices),
                    MONTH_KEY,
                    clear=months,
                )
            if ALERTS in store.tables:
                self._refresh_alerts(removed, added, affected_keys, invoices, scratch)

    def _merge_invoices(
        self, changes: DataFrame, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        """Upsert changes newer than the stored rows, and return the removed and added invoices."""
        latest = scratch.materialize(latest_changes(changes))
        existing = scratch.materialize(
            self.store.read(INVOICES, latest.select(_ID), self._join)
        )
        row_version = F.struct(*CHANGE_ORDER)
        stored_versions = existing.dropna(subset="change_id").select(
            "invoice_id", row_version.alias("known")
        )
        is_newer = F.col("known").isNull() | (row_version > F.col("known"))
        added = self.store.upsert(
            INVOICES, latest.join(stored_versions, _ID, "left").where(is_newer), _ID
        )
        return _get_active_invoices(
            self._join(existing, added.select(_ID), _ID, "semi")
        ), _get_active_invoices(added)

    def _refresh_alerts(
        self,
        removed: DataFrame,
        added: DataFrame,
        affected_keys: DataFrame,
        month_invoices: DataFrame,
        scratch: Scratch,
    ) -> None:
        """Recompute and replace the alerts for the affected invoices and vendors."""
        store, rules = self.store, self._rules
        vendors = affected_keys.select(VENDOR).distinct()
        months = affected_keys.select(*MONTH_KEY).distinct()

        def compute_accrual_alerts() -> list[DataFrame]:
            line_ends = scratch.materialize(
                store.read(_LINE_ENDS, affected_keys.select(_ID).distinct())
            )
            hot_ids = HotKeys.of(removed, _ID)
            return [
                accrual_alerts(headers, line_ends, rules.horizon_days, hot_ids)
                for headers in (removed, added)
            ]

        def read_vendor_alerts() -> DataFrame:
            return store.read(ALERTS, vendors).where(~is_kind(ACCRUAL))

        def recompute_vendor_alerts() -> DataFrame:
            daily_spend = spend.daily_vendor_spend(month_invoices, MONTH_KEY)
            store.upsert(_VENDOR_DAYS, daily_spend, MONTH_KEY, clear=months)
            return vendor_alerts_from_days(store.read(_VENDOR_DAYS, vendors), rules)

        steps = compute_accrual_alerts, read_vendor_alerts, recompute_vendor_alerts
        (old_accruals, new_accruals), old_vendor_alerts, new_vendor_alerts = (
            _run_concurrently(store.spark, *steps)
        )
        self._replace_alerts(
            append(old_accruals, old_vendor_alerts),
            append(new_accruals, new_vendor_alerts),
            scratch,
        )

    def _replace_alerts(
        self, old_alerts: DataFrame, new_alerts: DataFrame, scratch: Scratch
    ) -> None:
        """Upsert or delete alerts whose row count changed, and log those raised or withdrawn."""
        self.store.require("rules", repr(self._rules))
        old_count, new_count = F.col("had"), F.col("has")
        alert_counts = (
            append(
                old_alerts.withColumn("had", F.lit(1)),
                new_alerts.withColumn("has", F.lit(1)),
            )
            .groupBy(*schemas.ALERTS.names)
            .agg(F.count(old_count).alias("had"), F.count(new_count).alias("has"))
        )
        changed = with_alert_id(
            scratch.materialize(alert_counts.where(old_count != new_count))
        )
        upserts = changed.withColumn(
            "copy", F.explode(F.array_repeat(new_count, new_count.cast("int")))
        )
        deletes = changed.where(new_count == 0)

        change_log = changed.where((old_count == 0) | (new_count == 0)).select(
            F.lit(self.store.version + 1).alias("version"),
            F.when(old_count == 0, "raised").otherwise("withdrawn").alias("status"),
            *schemas.ALERTS.names,
        )
        _run_concurrently(
            self.store.spark,
            lambda: self.store.upsert(
                ALERTS, upserts, _ALERT_KEY, clear=deletes, bucket_by=[VENDOR]
            ),
            lambda: self.store.append(
                ALERT_CHANGES, change_log, [VENDOR, "invoice_id"]
            ),
        )
