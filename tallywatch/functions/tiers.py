"""Spend tiers for spike detection. Higher monthly spend has a lower relative spike threshold."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywatch.functions.money import Cents


@dataclass(frozen=True)
class Tier:
    """A spend range from `floor` dollars up to the next tier's floor.

    Spend in this range is a spike if it is at least `multiple_percent` percent of the baseline.
    """

    name: str
    floor: int
    multiple_percent: int


DEFAULT_TIERS = (
    Tier("low", floor=100, multiple_percent=600),
    Tier("mid", floor=1_000, multiple_percent=300),
    Tier("high", floor=10_000, multiple_percent=150),
)


def tier_field(
    spend_cents: Cents, field: str, tiers: Sequence[Tier], num_periods: Column | int = 1
) -> Column:
    """Return `field` of the tier for `spend_cents / num_periods`; null below the lowest floor."""
    cases = []
    for tier in sorted(tiers, key=lambda tier: tier.floor, reverse=True):
        floor_cents = F.lit(tier.floor * 100).cast("long") * num_periods
        cases.append(F.when(spend_cents.at_least(floor_cents), getattr(tier, field)))
    return F.coalesce(*cases)


def is_spike(
    spend_cents: Cents,
    baseline_cents: Cents,
    baseline_months: Column,
    tiers: Sequence[Tier] = DEFAULT_TIERS,
    num_periods: Column | int = 1,
) -> Column:
    """Check whether `spend_cents / num_periods` meets its tier's spike threshold.

    The threshold is a multiple of the mean monthly baseline spend. The comparison is
    cross-multiplied to keep it exact.
    """
    threshold_pct = tier_field(spend_cents, "multiple_percent", tiers, num_periods)
    excess = (
        spend_cents * baseline_months * 100
        - baseline_cents * threshold_pct * num_periods
    )
    return F.coalesce(excess.at_least(0), F.lit(False))
