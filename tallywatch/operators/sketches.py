"""Approximate aggregates that use bounded-size, mergeable sketches to avoid a full shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.dates import enclosing_periods
from tallywatch.functions.money import is_finite
from tallywatch.operators.alerts import DAY_LIMIT
from tallywatch.operators.gaps import billing_gaps
from tallywatch.operators.spend import filter_dated_invoices
from tallywatch.schemas import ITEM, VENDOR
from tallywatch.sources.scratch import materialize

# 2^14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
_DISTINCT_COUNT_BITS = 14
# The relative rank error of a quantile is about 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The error in frequent-item counts is less than 3.5 / 16,384 (0.022%) of the total row count.
_MAX_TRACKED_ITEMS = 10_000
# Maximum number of frequent-item sketches combined in one merge.
MERGE_FAN_IN = 32


def _quantile_columns(column: str) -> list[Column]:
    quantiles = F.percentile_approx(
        column, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)]


def monthly_activity_sketches(invoices: DataFrame) -> DataFrame:
    """Build monthly HyperLogLog sketches that `approx_active_vendors` can roll up to any period."""
    return (
        filter_dated_invoices(invoices)
        .groupBy(F.trunc("invoice_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("invoice_rows"),
            F.hll_sketch_agg(VENDOR, _DISTINCT_COUNT_BITS).alias("vendors"),
            F.hll_sketch_agg("invoice_id", _DISTINCT_COUNT_BITS).alias("invoices"),
        )
    )


def approx_active_vendors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vendor and invoice counts per month, quarter and year, and overall."""
    return (
        sketches.select("*", enclosing_periods("month_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("invoice_rows").alias("invoice_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("vendors")).alias("approx_vendors"),
            F.hll_sketch_estimate(F.hll_union_agg("invoices")).alias("approx_invoices"),
        )
    )


def approx_line_amount_quantiles(line_items: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 line amounts for each product."""
    return (
        line_items.where(is_finite("total_amount"))
        .groupBy(ITEM)
        .agg(F.count("*").alias("line_count"), *_quantile_columns("total_amount"))
    )


def approx_gap_quantiles(invoices: DataFrame, day_limit: int = DAY_LIMIT) -> DataFrame:
    """Estimate quantiles of the days between a vendor's billing dates, by the year the gap ended."""
    return (
        billing_gaps(invoices)
        .groupBy(F.year("invoice_date").alias("invoice_year"))
        .agg(
            F.count("*").alias("gaps"),
            F.count_if(F.col("gap_days") > day_limit).alias(f"over_{day_limit}"),
            *_quantile_columns("gap_days"),
        )
    )


def approx_frequent_line_items(
    line_items: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find every product that appears on at least `min_share` of the line items.

    The result may include false positives just below the threshold. One sketch is built per input
    partition, and the sketches are merged by tree aggregation with a fixed fan-in.
    """
    cutoff = min_share - 3.5 / _MAX_TRACKED_ITEMS
    if cutoff * _MAX_TRACKED_ITEMS < 1:
        raise ValueError(
            f"a share of {min_share} is too small for the summary to resolve"
        )
    sketches = materialize(
        line_items.where(F.col(ITEM).isNotNull())
        .groupBy(F.spark_partition_id().alias("lane"))
        .agg(
            F.count("*").alias("lines"),
            F.expr(f"approx_top_k_accumulate({ITEM}, {_MAX_TRACKED_ITEMS})").alias(
                "summary"
            ),
        )
    )
    merge_sql = f"approx_top_k_combine(summary, {_MAX_TRACKED_ITEMS})"
    max_sketch_id = sketches.agg(F.max("lane")).first()[0] or 0
    while max_sketch_id >= MERGE_FAN_IN:
        max_sketch_id //= MERGE_FAN_IN
        sketches = sketches.groupBy(
            F.floor(F.col("lane") / MERGE_FAN_IN).alias("lane")
        ).agg(F.sum("lines").alias("lines"), F.expr(merge_sql).alias("summary"))
    top_items = F.expr(f"approx_top_k_estimate({merge_sql}, {math.ceil(1 / cutoff)})")
    # The merge fails on empty input. Grouping by a constant skips it when there are no sketches.
    return (
        sketches.groupBy(F.lit("all"))
        .agg(F.sum("lines").alias("total_lines"), top_items.alias("leaders"))
        .select(F.inline("leaders").alias(ITEM, "approx_lines"), "total_lines")
        .where(F.col("approx_lines") >= F.col("total_lines") * cutoff)
    )
