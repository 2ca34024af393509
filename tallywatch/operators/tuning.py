"""Rule tuning: parameter sweeps and dispute lift for the current settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.frames import aggregate_rows, append
from tallywatch.functions.money import Cents
from tallywatch.functions.tiers import DEFAULT_TIERS, Tier, tier_field
from tallywatch.operators.accruals import accrual_alerts
from tallywatch.operators.alerts import ACCRUAL, GAP, MISSING, SPIKE, AlertKind, is_kind
from tallywatch.operators.gaps import billing_gaps
from tallywatch.operators.lines import first_headers
from tallywatch.operators.skew import HotKeys, repartition_by_keys
from tallywatch.operators.spend import (
    MONTH_KEY,
    calendar_buckets,
    with_trailing_baseline,
    filter_months_with_spend,
)
from tallywatch.schemas import VENDOR
from tallywatch.sources.scratch import materialize

DAY_LIMITS = tuple(range(15, 391, 15))
LOOKBACKS = (90, 180, 365, 730)
MULTIPLE_PERCENTS = (125, 150, 200, 300, 400, 600)


def _count_cases_over_limits(
    rule: str, cases: DataFrame, days_col: str, limits: Sequence[int]
) -> DataFrame:
    vendor_counts = cases.groupBy(VENDOR).agg(
        *(
            F.count_if(F.col(days_col) > limit).alias(f"over_{limit}")
            for limit in limits
        )
    )
    totals = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(limit).alias("day_limit"),
            F.zeroifnull(F.sum(f"over_{limit}")).alias("alerts"),
            F.count_if(F.col(f"over_{limit}") > 0).alias("vendors"),
        )
        for limit in limits
    ]
    return aggregate_rows(vendor_counts, *totals)


def day_limit_sweep(
    invoices: DataFrame, line_items: DataFrame, limits: Sequence[int] = DAY_LIMITS
) -> DataFrame:
    """Count gap and accrual alerts, and the vendors affected, for each day limit."""
    gaps = billing_gaps(invoices, min(limits))
    accruals = accrual_alerts(invoices, line_items, min(limits))
    return append(
        _count_cases_over_limits("gap", gaps, "gap_days", limits),
        _count_cases_over_limits("accrual", accruals, "days_ahead", limits),
    )


def spike_tier_sweep(
    monthly: DataFrame,
    lookbacks: Sequence[int] = LOOKBACKS,
    multiple_percents: Sequence[int] = MULTIPLE_PERCENTS,
    tiers: Sequence[Tier] = DEFAULT_TIERS,
) -> DataFrame:
    """Count spike months per tier for each combination of lookback and multiple."""
    with_baselines = repartition_by_keys(filter_months_with_spend(monthly), VENDOR)
    for days in lookbacks:
        with_baselines = with_trailing_baseline(
            with_baselines, days, name=f"last_{days}"
        )
    spend_cents = Cents.of("spend_cents")
    baseline_structs = [
        F.struct(
            F.lit(days).alias("lookback_days"),
            (spend_cents * F.col(f"last_{days}_months") * 100).alias("scaled_spend"),
            F.col(f"last_{days}_cents").alias("baseline_cents"),
        )
        for days in lookbacks
    ]
    candidates = (
        with_baselines.withColumn("tier", tier_field(spend_cents, "name", tiers))
        .where(F.col("tier").isNotNull())
        .select("tier", F.inline(F.array(*baseline_structs)))
    )
    # Add a placeholder row per (lookback, tier) so empty groups still appear in the output.
    placeholders = (
        monthly.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(lookbacks))).alias("lookback_days"))
        .withColumn("tier", F.explode(F.lit([tier.name for tier in tiers])))
    )
    scaled_spend = Cents.of("scaled_spend")
    baseline = Cents.of("baseline_cents")
    counts = [
        F.struct(
            F.lit(percent).alias("multiple_percent"),
            F.count_if(scaled_spend.is_known()).alias("tier_months"),
            F.count_if((scaled_spend - baseline * percent).at_least(0)).alias("alerts"),
        )
        for percent in multiple_percents
    ]
    return (
        append(candidates, placeholders)
        .groupBy("lookback_days", "tier")
        .agg(F.array(*counts).alias("counts"))
        .select("lookback_days", "tier", F.inline("counts"))
    )


def alert_dispute_lift(
    alerts: DataFrame, invoices: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute each rule's lift: the dispute rate of flagged invoices divided by the overall rate.

    An invoice-level alert flags that invoice, a spike flags the vendor's invoices for that month,
    and a missing month flags those for the following month. Undecided reviews are excluded.
    """
    invoice_kinds = (GAP, ACCRUAL)
    month_kinds = (SPIKE, MISSING)
    target_month = F.add_months(
        F.trunc("alert_date", "month"), is_kind(MISSING).cast("int")
    )
    alert_keys = materialize(
        alerts.select(
            "alert_type", "invoice_id", VENDOR, target_month.alias("month_start")
        ).distinct()
    )

    def build_flags(kinds: Sequence[AlertKind], *key_cols: str) -> DataFrame:
        matching = alert_keys.where(
            F.col("alert_type").isin([kind.alert_type for kind in kinds])
        )
        return matching.groupBy(*key_cols).agg(
            *(F.bool_or(is_kind(k)).alias(k.alert_type) for k in kinds)
        )

    review_counts = (
        reviews.groupBy("invoice_id")
        .agg(
            F.count("disputed").alias("reviews"),
            F.count_if("disputed").alias("disputes"),
        )
        .join(first_headers(invoices), "invoice_id", "left")
        .join(build_flags(invoice_kinds, "invoice_id"), "invoice_id", "left")
    )
    with_flags = HotKeys.of(calendar_buckets(invoices), MONTH_KEY).join(
        calendar_buckets(review_counts),
        build_flags(month_kinds, *MONTH_KEY).dropna(subset="month_start"),
        "left",
        nulls_match=True,
    )

    def build_lift_metrics(kind: AlertKind) -> Column:
        num_reviews, num_disputes = (
            F.zeroifnull(F.sum(F.when(F.col(kind.alert_type), F.col(count_col))))
            for count_col in ("reviews", "disputes")
        )
        dispute_rate = F.try_divide(num_disputes, num_reviews)
        return F.struct(
            F.lit(kind.alert_type).alias("alert_type"),
            num_reviews.alias("reviews"),
            num_disputes.alias("disputes"),
            dispute_rate.alias("dispute_rate"),
            F.try_divide(dispute_rate * F.sum("reviews"), F.sum("disputes")).alias(
                "lift"
            ),
        )

    return aggregate_rows(
        with_flags, *map(build_lift_metrics, invoice_kinds + month_kinds)
    )
