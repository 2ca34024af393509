"""Spend spike reports: rankings, false positives, and baselines that exclude spikes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.dates import calendar_month_diff
from tallywatch.functions.frames import join_on
from tallywatch.functions.money import Cents, total_cents
from tallywatch.functions.tiers import DEFAULT_TIERS, Tier, is_spike
from tallywatch.operators.cadence import REGULAR_MONTHS
from tallywatch.operators.quality import deduplicate_invoices
from tallywatch.operators.skew import repartition_by_keys
from tallywatch.operators.spend import (
    MONTH_KEY,
    billed_months,
    billing_period_window,
    with_trailing_baseline,
    filter_months_with_spend,
)
from tallywatch.operators.spikes import (
    with_excess_over_baseline,
    is_spike_month,
    spend_and_baseline_columns,
    find_spike_months,
    filter_tiered_spikes,
)
from tallywatch.schemas import VENDOR


def top_spikes_per_month(
    monthly_spend: DataFrame, top_n: int = 10, tiers: Sequence[Tier] = DEFAULT_TIERS
) -> DataFrame:
    """Return the `top_n` spikes per calendar month, ranked by dollars above the baseline."""
    rank_window = Window.partitionBy("month_start").orderBy(
        *Cents.of("excess_cents").largest_first(), F.asc_nulls_last(VENDOR)
    )
    return (
        with_excess_over_baseline(find_spike_months(monthly_spend, tiers=tiers))
        .withColumn("spike_rank", F.row_number().over(rank_window))
        .where(F.col("spike_rank") <= top_n)
        .select(
            "month_start",
            "spike_rank",
            VENDOR,
            *spend_and_baseline_columns(),
            Cents.of("excess_cents").dollars().alias("excess"),
        )
    )


def catch_up_spikes(
    monthly_spend: DataFrame,
    min_streak: int = REGULAR_MONTHS,
    tiers: Sequence[Tier] = DEFAULT_TIERS,
) -> DataFrame:
    """Re-evaluate spikes that follow unbilled months, with their spend amortized over the gap.

    `still_spike` indicates whether the amortized `spread_spend` would also trigger an alert.
    `after_missed_month` indicates whether the gap raised missing-invoice alerts.
    """
    window = billing_period_window()
    previous_month = F.lag("month_start").over(window)
    was_regular = (
        calendar_month_diff(
            previous_month, F.lag("month_start", min_streak).over(window)
        )
        == min_streak - 1
    )
    history = repartition_by_keys(monthly_spend, VENDOR).withColumns(
        {
            "skipped_months": calendar_month_diff("month_start", previous_month) - 1,
            "after_missed_month": F.coalesce(was_regular, F.lit(False)),
        }
    )
    months_covered = F.col("skipped_months") + 1
    return (
        filter_tiered_spikes(with_trailing_baseline(history), tiers)
        .where(F.col("skipped_months") > 0)
        .select(
            VENDOR,
            F.col("last_invoice_date").alias("alert_date"),
            *spend_and_baseline_columns(),
            "skipped_months",
            Cents.of("spend_cents").dollars(months_covered).alias("spread_spend"),
            is_spike_month(tiers, spread_over=months_covered).alias("still_spike"),
            "after_missed_month",
        )
    )


def spikes_from_repeats(
    invoices: DataFrame, tiers: Sequence[Tier] = DEFAULT_TIERS
) -> DataFrame:
    """Find spikes that disappear after invoice deduplication and therefore need no follow-up."""
    deduplicated_months = with_trailing_baseline(
        billed_months(deduplicate_invoices(invoices))
    ).select(
        *MONTH_KEY,
        Cents.of("spend_cents").dollars().alias("spend_without_repeats"),
        is_spike_month(tiers).alias("is_real"),
    )
    return (
        join_on(
            find_spike_months(billed_months(invoices), tiers=tiers),
            deduplicated_months,
            MONTH_KEY,
            "left",
        )
        .where(~F.col("is_real").eqNullSafe(True))
        .select(*MONTH_KEY, *spend_and_baseline_columns(), "spend_without_repeats")
    )


def spike_free_baseline(
    monthly_spend: DataFrame, tiers: Sequence[Tier] = DEFAULT_TIERS
) -> DataFrame:
    """Compute each vendor's mean monthly spend after iteratively removing all spikes.

    Removing a large spike lowers the mean and can expose smaller ones. A vendor has one value per
    calendar month, so the loop runs on an array and needs no shuffle per iteration.
    """

    def remove_spikes(amounts: Column) -> Column:
        def filter_non_spikes(total: Cents) -> Column:
            return F.filter(
                amounts,
                lambda amount: ~is_spike(
                    Cents.of(amount), total, F.size(amounts), tiers
                ),
            )

        return total_cents(amounts, filter_non_spikes)

    def build_state(
        amounts: Column, previous_size: Column, iterations: Column
    ) -> Column:
        return F.struct(
            amounts.alias("kept"),
            previous_size.alias("before"),
            iterations.alias("passes"),
        )

    def run_iteration(state: Column, _: Column) -> Column:
        size = F.size(state["kept"])
        next_state = build_state(
            remove_spikes(state["kept"]), size, state["passes"] + 1
        )
        return F.when(size == state["before"], state).otherwise(next_state)

    # One iteration per month is enough: all but the last remove a month, and one always remains.
    final_state = F.aggregate(
        "months", build_state(F.col("months"), F.lit(0), F.lit(0)), run_iteration
    )
    retained_amounts = F.col("settled.kept")
    return (
        repartition_by_keys(filter_months_with_spend(monthly_spend), VENDOR)
        .groupBy(VENDOR)
        .agg(F.collect_list("spend_cents").alias("months"))
        .withColumn("settled", final_state)
        .select(
            VENDOR,
            total_cents(
                retained_amounts, lambda total: total.dollars(F.size(retained_amounts))
            ).alias("baseline"),
            F.size(retained_amounts).alias("months_kept"),
            (F.size("months") - F.size(retained_amounts)).alias("months_removed"),
            (F.col("settled.passes") - 1).alias("rounds"),
        )
    )
