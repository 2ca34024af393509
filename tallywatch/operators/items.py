"""Line-item rules that detect product-level changes hidden by invoice totals."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.money import Cents, round_to_cents
from tallywatch.functions.tiers import DEFAULT_TIERS, Tier
from tallywatch.operators import spend
from tallywatch.operators.alerts import DAY_LIMIT
from tallywatch.operators.lines import (
    billed_lines,
    first_headers,
    drop_null_invoice_ids,
)
from tallywatch.operators.skew import HotKeys, salted_join
from tallywatch.operators.spikes import spend_and_baseline_columns, filter_tiered_spikes
from tallywatch.schemas import ITEM, VENDOR


def line_item_spend_spikes(
    invoices: DataFrame, line_items: DataFrame, tiers: Sequence[Tier] = DEFAULT_TIERS
) -> DataFrame:
    """Apply the spend-spike rule per vendor and product."""
    keys = (VENDOR, ITEM)
    monthly = spend.monthly_vendor_spend(billed_lines(invoices, line_items), by=keys)
    with_baseline = spend.with_trailing_baseline(
        spend.filter_months_with_spend(monthly), by=keys
    )
    return filter_tiered_spikes(with_baseline, tiers).select(
        *keys,
        F.col("last_invoice_date").alias("alert_date"),
        *spend_and_baseline_columns()
    )


def new_line_item_alerts(
    invoices: DataFrame, line_items: DataFrame, established_days: int = DAY_LIMIT
) -> DataFrame:
    """Alert on a product first billed over `established_days` after its vendor's first invoice."""
    first_charges = (
        billed_lines(invoices, line_items.select("invoice_id", ITEM).dropna())
        .groupBy(VENDOR, ITEM)
        .agg(
            F.min(
                F.struct(F.col("invoice_date").alias("alert_date"), "invoice_id")
            ).alias("on")
        )
        .select(VENDOR, ITEM, "on.*")
    )
    vendor_start_dates = invoices.groupBy(VENDOR).agg(
        F.min("invoice_date").alias("vendor_since")
    )
    return (
        HotKeys.of(invoices, [VENDOR])
        .join(first_charges, vendor_start_dates, nulls_match=True)
        .where(F.datediff("alert_date", "vendor_since") > established_days)
    )


def price_increase_alerts(
    invoices: DataFrame,
    line_items: DataFrame,
    stable_months: int = 3,
    confirmation_months: int = 2,
) -> DataFrame:
    """Alert on a sustained increase in a fixed price, even one too small for the spike rule.

    A product's monthly price is its largest charge. It must be constant for `stable_months`
    consecutive billed months, then constant at a higher amount for the next `confirmation_months`.
    `latest_price`, from the product's last billed month, shows whether the increase persisted.
    """
    charges = line_items.select(
        "invoice_id", ITEM, round_to_cents().alias("charge")
    ).dropna()
    prices = (
        billed_lines(invoices, charges.where(F.col("charge") > 0))
        .groupBy(VENDOR, ITEM, F.trunc("invoice_date", "month").alias("month_start"))
        .agg(F.max("charge").alias("price"))
    )
    window = Window.partitionBy(VENDOR, ITEM).orderBy("month_start")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    old = F.lag("price").over(window)
    new = F.col("price")
    conditions = [
        new > old,
        *(F.lag("price", n).over(window) == old for n in range(2, stable_months + 1)),
        *(
            F.lead("price", n).over(window) == new
            for n in range(1, confirmation_months)
        ),
    ]
    return (
        prices.withColumns({"old": old, "steps_up": reduce(and_, conditions)})
        .withColumn("latest_price", F.last("price").over(unbounded_window))
        .where("steps_up")
        .select(
            VENDOR,
            ITEM,
            "month_start",
            F.col("old").alias("old_price"),
            new.alias("new_price"),
            (round_to_cents(new - F.col("old")) / F.col("old") * 100).alias(
                "increase_percent"
            ),
            "latest_price",
        )
    )


def _compared_months(invoices: DataFrame, tiers: Sequence[Tier]) -> DataFrame:
    """Return one row for each `spike_month` and one for the previous billed month."""
    previous_month = F.lag("month_start").over(spend.billing_period_window())
    monthly = spend.billed_months(invoices).withColumn("month_before", previous_month)
    return filter_tiered_spikes(spend.with_trailing_baseline(monthly), tiers).select(
        VENDOR,
        F.col("month_start").alias("spike_month"),
        F.explode(F.array_compact(F.array("month_start", "month_before"))).alias(
            "month_start"
        ),
    )


def spike_line_item_drivers(
    invoices: DataFrame,
    line_items: DataFrame,
    top_n: int = 3,
    tiers: Sequence[Tier] = DEFAULT_TIERS,
) -> DataFrame:
    """Return the `top_n` products with the largest spend increase for each spike.

    The increase is measured against the vendor's previous billed month. Products whose spend did
    not increase are excluded.
    """
    hot_months = HotKeys.of(spend.calendar_buckets(invoices), spend.MONTH_KEY)
    headers = hot_months.join(
        spend.calendar_buckets(first_headers(invoices)).select(
            "invoice_id", *spend.MONTH_KEY
        ),
        _compared_months(invoices, tiers),
        nulls_match=True,
    )
    lines = drop_null_invoice_ids(line_items).select("invoice_id", ITEM, "total_amount")
    is_spike_month = F.col("month_start") == F.col("spike_month")
    product_spend = (
        salted_join(lines, headers, ["invoice_id"])
        .groupBy(VENDOR, "spike_month", ITEM)
        .agg(
            Cents.from_dollars().where(is_spike_month).sum().or_zero().alias("now"),
            Cents.from_dollars().where(~is_spike_month).sum().or_zero().alias("before"),
        )
    )
    increase = Cents.of("now") - Cents.of("before")
    rank_window = Window.partitionBy(VENDOR, "spike_month").orderBy(
        *increase.largest_first(), F.asc_nulls_last(ITEM)
    )
    return (
        product_spend.where(increase.at_least(1))
        .withColumn("driver_rank", F.row_number().over(rank_window))
        .where(F.col("driver_rank") <= top_n)
        .select(
            VENDOR,
            F.col("spike_month").alias("month_start"),
            "driver_rank",
            ITEM,
            Cents.of("now").dollars().alias("item_spend"),
            Cents.of("before").dollars().alias("previous_spend"),
            increase.dollars().alias("increase"),
        )
    )
