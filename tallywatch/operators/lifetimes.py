"""Reconstruct the history of a nightly feed: when each alert was raised and withdrawn.

The feed is not rerun for each night. Each invoice version has a validity interval, which its
accrual alert shares. A vendor's other alerts can change only on days when its invoices change, so
the rules are evaluated on a snapshot of its daily totals for each such day, all in one job. The
snapshots are many times larger than the input, so their rows are counted first to size the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.frames import append, join_on
from tallywatch.operators.accruals import CANDIDATE_KEY, with_coverage
from tallywatch.operators.alerts import ACCRUAL, filter_over_day_limit, to_alerts
from tallywatch.operators.changes import latest_changes
from tallywatch.operators.feed import INTENDED, Rules, vendor_alerts_from_days
from tallywatch.operators.skew import HotKeys, salted_join, repartition_by_keys
from tallywatch.operators.spend import daily_vendor_spend
from tallywatch.schemas import VENDOR
from tallywatch.sources.scratch import materialize

# Validity interval with an inclusive start and an exclusive end; null means unbounded.
_INTERVAL_COLUMNS = ["raised_on", "withdrawn_on"]
_ALERT_KEY = ["alert_type", VENDOR, "invoice_id", "alert_date"]


def _build_invoice_versions(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every invoice version visible to a nightly feed, with its validity interval."""
    next_change = F.lead("raised_on").over(
        Window.partitionBy("invoice_id").orderBy("raised_on")
    )
    dated_changes = changes.withColumn("raised_on", F.col("changed_at").cast("date"))
    updates = latest_changes(dated_changes, "raised_on").withColumn(
        "withdrawn_on", next_change
    )
    first_changes = dated_changes.groupBy("invoice_id").agg(
        F.min("raised_on").alias("withdrawn_on")
    )
    columns = [*CANDIDATE_KEY, "total_amount"]
    originals = salted_join(
        invoices.select(*columns), first_changes, ["invoice_id"], "left"
    )
    return append(originals, updates.where(~F.col("is_void"))).select(
        *columns, *_INTERVAL_COLUMNS
    )


def _build_snapshot_intervals(daily: DataFrame) -> DataFrame:
    """Return the intervals during which each vendor's invoices are unchanged."""
    return (
        daily.select(VENDOR, F.explode(F.array(*_INTERVAL_COLUMNS)).alias("since"))
        .distinct()
        .withColumn(
            "until", F.lead("since").over(Window.partitionBy(VENDOR).orderBy("since"))
        )
    )


def _count_snapshot_rows(daily: DataFrame, intervals: DataFrame) -> int:
    """Count the rows produced by joining each vendor's daily totals to all of its intervals."""
    day_counts = daily.groupBy(VENDOR).agg(F.count("*").alias("days"))
    vendor_counts = join_on(day_counts, intervals.groupBy(VENDOR).count(), [VENDOR])
    return vendor_counts.agg(F.sum(F.col("days") * F.col("count"))).first()[0] or 0


def _vendor_alert_intervals(
    daily: DataFrame, intervals: DataFrame, rules: Rules, expected_rows: int
) -> DataFrame:
    def is_on_or_before_snapshot(column: str, if_null: bool) -> Column:
        on_or_before = (F.col(column) <= F.col("since")).eqNullSafe(True)
        return F.when(F.col(column).isNull(), if_null).otherwise(on_or_before)

    # Encode the interval in the vendor key so the rules treat each snapshot as a separate vendor.
    snapshots = (
        HotKeys.of(daily, [VENDOR])
        .join(daily, intervals, nulls_match=True)
        .where(
            is_on_or_before_snapshot("raised_on", True)
            & ~is_on_or_before_snapshot("withdrawn_on", False)
        )
        .withColumn(VENDOR, F.to_json(F.struct(VENDOR, "since", "until")))
    )
    key = F.from_json(VENDOR, intervals.schema)
    return vendor_alerts_from_days(snapshots, rules, expected_rows).withColumns(
        {VENDOR: key[VENDOR], "raised_on": key["since"], "withdrawn_on": key["until"]}
    )


def _merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each alert's contiguous validity intervals (gaps and islands)."""
    window = Window.partitionBy(*_ALERT_KEY).orderBy("raised_on")
    is_contiguous = (
        F.lag("withdrawn_on").over(window) == F.col("raised_on")
    ).eqNullSafe(True)
    interval = F.struct(*_INTERVAL_COLUMNS)
    return (
        intervals.distinct()
        .withColumn("stretch", F.count_if(~is_contiguous).over(window))
        .groupBy(*_ALERT_KEY, "stretch")
        .agg(
            F.min(interval)["raised_on"].alias("raised_on"),
            F.max(interval)["withdrawn_on"].alias("withdrawn_on"),
        )
        .drop("stretch")
    )


def alert_lifetimes(
    invoices: DataFrame,
    line_items: DataFrame,
    changes: DataFrame,
    rules: Rules = INTENDED,
) -> DataFrame:
    """Return one row per contiguous interval in which an alert was active, ignoring text changes.

    `raised_on` is null for alerts already raised by the initial extract, and `withdrawn_on` is null
    for alerts that are still active. `delay_days` is the time from `alert_date` to `raised_on`.
    """
    versions = materialize(_build_invoice_versions(invoices, changes))
    prepaid = filter_over_day_limit(
        with_coverage(versions, line_items), "days_ahead", rules.horizon_days
    )
    daily = materialize(daily_vendor_spend(versions, [VENDOR, *_INTERVAL_COLUMNS]))
    snapshot_intervals = materialize(_build_snapshot_intervals(daily))
    expected_rows = _count_snapshot_rows(daily, snapshot_intervals)
    alert_intervals = append(
        to_alerts(prepaid, ACCRUAL, "invoice_date", *_INTERVAL_COLUMNS),
        _vendor_alert_intervals(daily, snapshot_intervals, rules, expected_rows),
    )
    lifetimes = _merge_adjacent_intervals(
        repartition_by_keys(
            alert_intervals.select(*_ALERT_KEY, *_INTERVAL_COLUMNS),
            *_ALERT_KEY,
            expected_rows=expected_rows
        )
    )
    return lifetimes.withColumn("delay_days", F.datediff("raised_on", "alert_date"))
