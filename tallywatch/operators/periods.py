"""Service period analysis: billing overlaps, coverage gaps, and contract renewals and expirations."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.dates import is_valid_period
from tallywatch.functions.frames import append, join_on
from tallywatch.functions.money import is_finite
from tallywatch.operators.alerts import DAY_LIMIT
from tallywatch.operators.lines import billed_lines, drop_null_invoice_ids
from tallywatch.operators.running import with_preceding_aggregate
from tallywatch.operators.skew import HotKeys, repartition_by_keys
from tallywatch.operators.spend import filter_dated_invoices
from tallywatch.schemas import ITEM, VENDOR
from tallywatch.sources.scratch import materialize

START = "period_start_date"
END = "period_end_date"


def overlapping_service_periods(
    invoices: DataFrame, line_items: DataFrame
) -> DataFrame:
    """Find invoices that charge for days the vendor has already billed for the same product.

    An invoice's span for a product runs from the earliest start to the latest end of its positive
    lines. `overlap_days` counts the days covered by preceding spans, ordered by start, end and
    invoice id.
    """
    is_charge = is_finite("total_amount") & (F.col("total_amount") > 0)
    charges = line_items.where(is_charge & is_valid_period()).select(
        "invoice_id", ITEM, START, END
    )
    spans = materialize(
        billed_lines(invoices, charges)
        .dropna(subset=[VENDOR, ITEM])
        .groupBy(VENDOR, ITEM, "invoice_id")
        .agg(F.min(START).alias("span_start"), F.max(END).alias("span_end"))
    )
    # Preceding spans start no later than this one, so the overlap is contiguous up to their max end.
    order = ["span_start", "span_end", "invoice_id"]
    hot_keys = HotKeys.of(spans, [VENDOR, ITEM])
    coverage = with_preceding_aggregate(
        spans, hot_keys, order, "billed_through", F.max, F.col("span_end")
    )
    overlap_days = F.datediff(F.least("billed_through", "span_end"), "span_start") + 1
    return coverage.where(F.col("billed_through") >= F.col("span_start")).select(
        *spans.columns, overlap_days.alias("overlap_days")
    )


def _merge_overlapping_periods(periods: DataFrame, key: str) -> DataFrame:
    """Merge overlapping and adjacent periods per key, and add `previous_end` to each result.

    Only the longest period per start date is needed, so the window has at most one row per key
    and calendar day.
    """
    window = Window.partitionBy(key).orderBy(START)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    longest_periods = (
        periods.where(is_valid_period()).groupBy(key, START).agg(F.max(END).alias(END))
    )
    island_starts = longest_periods.withColumns(
        {
            "previous_end": F.max(END).over(preceding_window),
            "final_end": F.max(END).over(full_window),
        }
    ).where(F.col("previous_end").isNull() | (F.datediff(START, "previous_end") > 1))
    island_end = F.coalesce(F.lead("previous_end").over(window), "final_end")
    return island_starts.select(key, START, island_end.alias(END), "previous_end")


def service_coverage_gaps(invoices: DataFrame, line_items: DataFrame) -> DataFrame:
    """Find gaps between a vendor's service periods that no invoice header or line item covers."""
    invoice_vendors = drop_null_invoice_ids(invoices).select("invoice_id", VENDOR)
    line_periods = HotKeys.of(invoice_vendors, ["invoice_id"]).join(
        invoice_vendors.distinct(),
        _merge_overlapping_periods(drop_null_invoice_ids(line_items), "invoice_id"),
    )
    periods = append(
        *(df.select(VENDOR, START, END) for df in (invoices, line_periods))
    )
    return (
        _merge_overlapping_periods(periods, VENDOR)
        .where(F.col("previous_end").isNotNull())
        .select(
            VENDOR,
            F.date_add("previous_end", 1).alias("gap_start"),
            F.date_sub(START, 1).alias("gap_end"),
            (F.datediff(START, "previous_end") - 1).alias("gap_days"),
        )
    )


def upcoming_renewals(
    invoices: DataFrame,
    line_items: DataFrame,
    as_of: date,
    notice_days: int = DAY_LIMIT,
    horizon_days: int = DAY_LIMIT,
) -> DataFrame:
    """Find products prepaid for more than `horizon_days` that expire within `notice_days`.

    A renewal billed by `as_of` extends the expiration date, removing the product from the result.
    """
    unexpired_lines = line_items.where(
        F.col(ITEM).isNotNull() & (F.col(END) >= F.lit(as_of))
    )
    lines = billed_lines(
        filter_dated_invoices(invoices, as_of),
        unexpired_lines.select("invoice_id", ITEM, END),
    )
    end_date_desc = (-F.unix_date(END)).alias("order")
    expires_on = F.col(END).alias("expires_on")
    latest_period = F.min(
        F.struct(end_date_desc, "invoice_date", "invoice_id", expires_on)
    )
    days_left = F.datediff("expires_on", F.lit(as_of))
    return (
        lines.groupBy(VENDOR, ITEM)
        .agg(latest_period.alias("last"))
        .select(VENDOR, ITEM, "last.*")
        .where(days_left <= notice_days)
        .where(F.datediff("expires_on", "invoice_date") > horizon_days)
        .select(
            VENDOR,
            ITEM,
            "expires_on",
            days_left.alias("days_left"),
            "invoice_id",
            "invoice_date",
        )
    )


def _get_renewable_periods(periods: DataFrame) -> DataFrame:
    """Return the latest-starting period per vendor and end date, which a renewal would continue.

    `renews` is the 1-based index, in end date order, of the period's own predecessor.
    """
    latest_periods = repartition_by_keys(
        periods.groupBy(VENDOR, END).agg(F.max(START).alias(START)), VENDOR
    )
    # A period's start event sorts immediately after its predecessor's end event.
    events = latest_periods.withColumn(
        "is_start", F.explode(F.lit([False, True]))
    ).withColumn(
        "day", F.when(F.col("is_start"), F.col(START)).otherwise(F.date_add(END, 1))
    )
    event_window = Window.partitionBy(VENDOR).orderBy("day", "is_start")
    day_after_end = F.when(~F.col("is_start"), F.col("day"))
    is_renewal = F.max(day_after_end).over(event_window) == F.col("day")
    predecessor_index = F.when(
        is_renewal, F.count(day_after_end).over(event_window).cast("int")
    )
    return events.withColumn("renews", predecessor_index).where("is_start")


def _build_chain_struct(
    end_date: Column, predecessor_index: Column, length: Column, origin: Column
) -> Column:
    return F.struct(
        end_date.alias("ends_on"),
        predecessor_index.alias("renews"),
        length.alias("length"),
        origin.alias("origin"),
    )


def _extend_chains(chains: Column, _: Column) -> Column:
    """Run one pointer-doubling step, merging each chain with its predecessor chain."""

    def extend_chain(chain: Column) -> Column:
        predecessor = F.element_at(chains, chain["renews"])
        length = chain["length"] + predecessor["length"]
        extended = _build_chain_struct(
            chain["ends_on"], predecessor["renews"], length, predecessor["origin"]
        )
        return F.when(chain["renews"].isNull(), chain).otherwise(extended)

    return F.transform(chains, extend_chain)


def renewal_chains(invoices: DataFrame) -> DataFrame:
    """Trace each service period back through adjacent periods to the start of its contract.

    A period renews the one that ends the day before it starts, with ties going to the latest start.
    A vendor has at most one renewable period per calendar day, so its chains fit in one array and
    are resolved by pointer doubling, in a logarithmic number of steps that need no shuffle.
    """
    periods = invoices.where(is_valid_period()).select(VENDOR, START, END).distinct()
    initial_chain = _build_chain_struct(
        F.col(END), F.col("renews"), F.lit(1), F.struct(START, END)
    )
    steps = F.sequence(F.lit(0), F.floor(F.log2(F.size("chains"))))
    chains = (
        _get_renewable_periods(periods)
        .groupBy(VENDOR)
        .agg(F.sort_array(F.collect_list(initial_chain)).alias("chains"))
        .select(VENDOR, F.inline(F.aggregate(steps, F.col("chains"), _extend_chains)))
        .select(VENDOR, F.date_add("ends_on", 1).alias(START), "length", "origin")
    )
    return join_on(periods, chains, [VENDOR, START], "left").select(
        *periods.columns,
        F.coalesce(f"origin.{START}", START).alias("origin_start"),
        F.coalesce(f"origin.{END}", END).alias("origin_end"),
        F.zeroifnull("length").alias("renewals"),
    )
