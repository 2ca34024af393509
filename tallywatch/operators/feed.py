"""The alert feed: the union of the alerts from all four rules, applied to the same invoices."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.frames import append
from tallywatch.functions.money import Cents
from tallywatch.functions.tiers import DEFAULT_TIERS, Tier
from tallywatch.operators import cadence, gaps, missing, spikes
from tallywatch.operators.accruals import accrual_alerts
from tallywatch.operators.alerts import (
    DAY_LIMIT,
    GAP,
    MISSING,
    SPIKE,
    AlertKind,
    to_mixed_alerts,
)
from tallywatch.operators.cadence import REGULAR_MONTHS, Adjacency
from tallywatch.operators.missing import Span
from tallywatch.operators.skew import HotKeys, repartition_by_keys
from tallywatch.operators.spend import monthly_vendor_spend
from tallywatch.operators.spikes import Baseline
from tallywatch.schemas import ALERTS, VENDOR

_MAX_INTRA_MONTH_GAP_DAYS = 30


@dataclass(frozen=True)
class Rules:
    """Thresholds and variants for the four alert rules.

    min_gap_days: a longer interval between invoices raises a gap alert.
    horizon_days: coverage extending further ahead raises an accrual alert.
    baseline, tiers: the baseline for monthly spend, and the thresholds for exceeding it.
    min_run, adjacency: how many consecutive billed months make a vendor regular, and whether the
        year is considered when comparing months.
    span: whether missing-invoice alerts stop at the end of the month.
    """

    min_gap_days: int = DAY_LIMIT
    horizon_days: int = DAY_LIMIT
    baseline: Baseline = "trailing"
    tiers: Sequence[Tier] = DEFAULT_TIERS
    min_run: int = REGULAR_MONTHS
    adjacency: Adjacency = "calendar"
    span: Span = "month"

    def __post_init__(self) -> None:
        if self.min_gap_days < 0 or self.min_run < 1 or not self.tiers:
            raise ValueError(
                "Rules need min_gap_days >= 0, min_run >= 1 and at least one tier"
            )
        # Stores compare rules as strings, so equivalent tiers must have the same representation.
        object.__setattr__(
            self, "tiers", tuple(sorted(self.tiers, key=lambda tier: tier.floor))
        )


INTENDED = Rules()

# For reproducing older feeds: a whole-history average, years ignored between billed months, and
# missing-invoice alerts that run past the end of the month.
AS_WRITTEN = Rules(baseline="all_history", adjacency="month_of_year", span="overrun")


def _monthly_alerts(
    monthly: DataFrame, rules: Rules, *kinds: AlertKind, expected_rows: int = 0
) -> DataFrame:
    """Evaluate the selected vendor rules with one shared scan, aggregation and shuffle."""
    months = repartition_by_keys(monthly, VENDOR, expected_rows=expected_rows)
    months = spikes.with_baseline(months, rules.baseline)
    months = gaps.with_gap_days(cadence.with_usual_day(months))
    months = cadence.with_runs(months, adjacency=rules.adjacency)
    conditions = {
        GAP: F.col("gap_days") > rules.min_gap_days,
        SPIKE: spikes.is_spike_month(rules.tiers),
        MISSING: cadence.is_break(rules.min_run),
    }
    flagged = months.where(reduce(or_, (conditions[kind] for kind in kinds)))
    flagged = spikes.with_excess_over_baseline(gaps.gap_months(flagged))
    flagged = missing.alert_span_end(cadence.missed_months(flagged), rules.span)
    dates = {
        GAP: F.array("first_invoice_date"),
        SPIKE: F.array("last_invoice_date"),
        MISSING: F.sequence("missed_month", "span_end"),
    }
    return to_mixed_alerts(
        flagged, {kind: F.when(conditions[kind], dates[kind]) for kind in kinds}
    )


def _vendor_alerts(
    invoices: DataFrame, monthly: DataFrame, rules: Rules, expected_rows: int = 0
) -> DataFrame:
    if rules.min_gap_days >= _MAX_INTRA_MONTH_GAP_DAYS:
        return _monthly_alerts(
            monthly, rules, GAP, SPIKE, MISSING, expected_rows=expected_rows
        )
    gap_alerts = gaps.vendor_gap_alerts(invoices, rules.min_gap_days).select(
        *ALERTS.names
    )
    monthly_alerts = _monthly_alerts(
        monthly, rules, SPIKE, MISSING, expected_rows=expected_rows
    )
    return append(monthly_alerts, gap_alerts)


def vendor_alerts_from_days(
    days: DataFrame, rules: Rules = INTENDED, expected_rows: int = 0
) -> DataFrame:
    """Return all alerts except accruals, from the output of `daily_vendor_spend`.

    Rows per vendor are bounded by the date range, so one shuffle serves both the monthly
    aggregation and the rules. It is sized for `expected_rows` as in `repartition_by_keys`.
    """
    days = repartition_by_keys(days, VENDOR, expected_rows=expected_rows)
    monthly = monthly_vendor_spend(days, amount=Cents.of("spend_cents"))
    return _vendor_alerts(days, monthly, rules, expected_rows)


def alert_feed(
    invoices: DataFrame,
    line_items: DataFrame,
    rules: Rules = INTENDED,
    hot_ids: HotKeys | None = None,
) -> DataFrame:
    """Return gap, accrual, spike and missing-invoice alerts in the `ALERTS` schema.

    Duplicate alerts are kept.
    """
    accruals = accrual_alerts(invoices, line_items, rules.horizon_days, hot_ids)
    vendor_alerts = _vendor_alerts(invoices, monthly_vendor_spend(invoices), rules)
    return append(accruals.select(*ALERTS.names), vendor_alerts)


def rule_variant_diff(invoices: DataFrame) -> DataFrame:
    """Return alerts that differ between `INTENDED` and `AS_WRITTEN`, to review before switching.

    Alerts are keyed by type, vendor and date. `difference` is "intended_only",
    "as_written_only" or "text_differs".
    """
    # Wrap the text in a struct to distinguish an alert with null text from an absent alert.
    text = F.struct("alert_text")
    monthly = monthly_vendor_spend(invoices)
    variant_alerts = append(
        _monthly_alerts(monthly, INTENDED, SPIKE, MISSING).withColumn("intended", text),
        _monthly_alerts(monthly, AS_WRITTEN, SPIKE, MISSING).withColumn(
            "as_written", text
        ),
    )
    intended = F.max("intended")
    as_written = F.max("as_written")
    difference = (
        F.when(as_written.isNull(), "intended_only")
        .when(intended.isNull(), "as_written_only")
        .when(intended != as_written, "text_differs")
    )
    return (
        variant_alerts.groupBy("alert_type", VENDOR, "alert_date")
        .agg(
            difference.alias("difference"),
            intended["alert_text"].alias("intended_text"),
            as_written["alert_text"].alias("as_written_text"),
        )
        .where(F.col("difference").isNotNull())
    )
