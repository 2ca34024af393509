"""Spend spike rule: detect months where spend reaches a multiple of the vendor's baseline."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.dates import month_index
from tallywatch.functions.money import Cents
from tallywatch.functions.tiers import DEFAULT_TIERS, Tier, is_spike
from tallywatch.operators import spend
from tallywatch.operators.alerts import SPIKE, to_alerts
from tallywatch.operators.skew import repartition_by_keys
from tallywatch.schemas import VENDOR

Baseline = Literal["trailing", "all_history"]


def spend_and_baseline_columns() -> tuple[Column, Column]:
    """Return the `spend` and `baseline` columns in dollars, for rows that have a baseline."""
    return (
        Cents.of("spend_cents").dollars().alias("spend"),
        spend.baseline_dollars().alias("baseline"),
    )


def with_baseline(monthly: DataFrame, baseline: Baseline = "trailing") -> DataFrame:
    """Add the baseline: mean monthly spend, including the current month and ignoring null spend.

    "trailing" uses a 365-day lookback. "all_history" also includes later months and undated
    invoices, so new data can always change the result for a past month.
    """
    if baseline == "trailing":
        return spend.with_trailing_baseline(
            monthly.where(F.col("month_start").isNotNull())
        )
    if baseline == "all_history":
        return spend.with_all_history_baseline(monthly)
    raise ValueError(f"baseline must be 'trailing' or 'all_history', not {baseline!r}")


def is_spike_month(
    tiers: Sequence[Tier] = DEFAULT_TIERS, spread_over: Column | int = 1
) -> Column:
    """Build the `is_spike` predicate from a row's spend and baseline columns."""
    amounts = map(Cents.of, ("spend_cents", "baseline_cents"))
    return is_spike(*amounts, F.col("baseline_months"), tiers, spread_over)


def filter_tiered_spikes(
    df: DataFrame, tiers: Sequence[Tier] = DEFAULT_TIERS
) -> DataFrame:
    """Keep the months whose spend reaches their tier's multiple of the baseline."""
    return df.where(is_spike_month(tiers))


def with_excess_over_baseline(spikes: DataFrame) -> DataFrame:
    """Add `excess_cents` and the formatted string columns `excess` and `excess_percent`.

    `excess_percent` is null when the baseline is zero.
    """
    baseline_total = Cents.of("baseline_cents")
    num_months = F.col("baseline_months")
    scaled_excess = Cents.of("spend_cents") * num_months - baseline_total
    return spikes.withColumns(
        {
            "excess_cents": scaled_excess.share(1, num_months).packed(),
            "excess_percent": scaled_excess.percent_text(baseline_total),
        }
    ).withColumn("excess", Cents.of("excess_cents").text())


def find_spike_months(
    monthly: DataFrame,
    baseline: Baseline = "trailing",
    tiers: Sequence[Tier] = DEFAULT_TIERS,
) -> DataFrame:
    """Return the monthly spend rows that are spikes, with their baselines."""
    return filter_tiered_spikes(
        with_baseline(repartition_by_keys(monthly, VENDOR), baseline), tiers
    )


def spike_alerts_from_months(
    monthly: DataFrame,
    baseline: Baseline = "trailing",
    tiers: Sequence[Tier] = DEFAULT_TIERS,
) -> DataFrame:
    """Compute `spend_spike_alerts` from invoices already aggregated by `monthly_vendor_spend`."""
    spikes = with_excess_over_baseline(find_spike_months(monthly, baseline, tiers))
    return to_alerts(spikes, SPIKE, "last_invoice_date", *spend_and_baseline_columns())


def spend_spike_alerts(
    invoices: DataFrame,
    baseline: Baseline = "trailing",
    tiers: Sequence[Tier] = DEFAULT_TIERS,
) -> DataFrame:
    """Alert on each vendor-month whose spend reaches its tier's multiple of the `baseline`.

    The alert date is the month's last invoice date. Credit notes can make a baseline zero or
    negative, in which case any spend within a tier triggers an alert. The message is null when
    the baseline is zero.
    """
    return spike_alerts_from_months(
        spend.monthly_vendor_spend(invoices), baseline, tiers
    )


def month_to_date_spike_alerts(
    invoices: DataFrame,
    lookback_months: int = 12,
    tiers: Sequence[Tier] = DEFAULT_TIERS,
) -> DataFrame:
    """Alert on the first day that a vendor's month-to-date spend reaches the spike threshold.

    The baseline is the mean over the preceding `lookback_months`, ignoring months without spend.
    If none has spend, no alert is raised. Later credits do not withdraw an alert.
    """
    daily = spend.filter_months_with_spend(
        spend.filter_dated_invoices(invoices)
        .groupBy(VENDOR, F.col("invoice_date").alias("alert_date"))
        .agg(Cents.from_dollars().sum().alias("spend_cents"))
    ).withColumn("month", month_index("alert_date"))
    vendor_window = Window.partitionBy(VENDOR).orderBy("month", "alert_date")
    lookback_window = (
        Window.partitionBy(VENDOR).orderBy("month").rangeBetween(-lookback_months, -1)
    )
    month_window = Window.partitionBy(VENDOR, "month").orderBy("alert_date")
    is_first_in_month = ~F.lag("month").over(vendor_window).eqNullSafe(F.col("month"))
    daily = repartition_by_keys(daily, VENDOR).withColumn(
        "opens_month", is_first_in_month
    )
    month_to_date = daily.withColumns(
        {
            "baseline_cents": Cents.of("spend_cents").sum(lookback_window).packed(),
            "baseline_months": F.count_if("opens_month").over(lookback_window),
            "spend_cents": Cents.of("spend_cents").sum(month_window).packed(),
        }
    )
    spend_to_date, baseline = spend_and_baseline_columns()
    return (
        filter_tiered_spikes(month_to_date, tiers)
        .withColumn("crossing", F.row_number().over(month_window))
        .where(F.col("crossing") == 1)
        .select(
            VENDOR,
            F.trunc("alert_date", "month").alias("month_start"),
            "alert_date",
            spend_to_date.alias("spend_to_date"),
            baseline,
        )
    )
