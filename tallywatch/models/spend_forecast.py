"""Forecast next quarter's spend per vendor.

An average is a poor forecast for a vendor that bills quarterly or has just stopped billing. The
model instead predicts whether a month will be billed and, if so, uses the vendor's recent median.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.dates import month_index
from tallywatch.functions.money import Cents, total_cents
from tallywatch.models.history import (
    take_latest,
    upper_median,
    split_histories,
    adjacent_differences,
)
from tallywatch.models.logistic import fit_logistic_regression
from tallywatch.operators.spend import billed_months
from tallywatch.schemas import VENDOR
from tallywatch.sources.scratch import materialize


def _build_examples(invoices: DataFrame, cutoff: date) -> DataFrame:
    """Build one row per forecast origin, vendor and target month in the following quarter.

    Only vendors that billed in the year before the origin are included.
    """
    monthly_spend = billed_months(invoices).select(
        VENDOR,
        F.col("month_start").alias("day"),
        month_index("month_start").alias("month"),
        Cents.of("spend_cents").or_zero().alias("cents"),
        Cents.of("spend_cents").dollars().alias("spend"),
    )
    origin = month_index("origin")
    intervals = F.col("steps")
    target = F.col("target")
    last_year = F.filter("past", lambda month: month["month"] >= origin - 12)
    positive_spend = F.filter("past.spend", lambda spend: spend > 0)
    vendor_stats = (
        split_histories(monthly_spend, F.lit(cutoff))
        .withColumn("last_billed", F.array_max("past.month"))
        .where(F.col("last_billed") >= origin - 12)
        .withColumns(
            {
                "year": last_year,
                "steps": adjacent_differences(take_latest(F.col("past.month"), 7)),
            }
        )
        .withColumn("cycle", upper_median(intervals))
        .withColumns(
            {
                "steadiness": F.size(F.filter(intervals, lambda x: x == F.col("cycle")))
                / (F.size(intervals) + 1),
                "usual_spend": F.zeroifnull(
                    upper_median(take_latest(positive_spend, 5))
                ),
                "naive_spend": total_cents(
                    F.col("year.cents"), lambda total: total.dollars(12)
                ),
            }
        )
    )
    target_actuals = F.filter("future", lambda month: month["month"] == target)
    return vendor_stats.withColumn(
        "target", F.explode(F.sequence(origin, origin + 2))
    ).select(
        VENDOR,
        F.add_months("origin", target - origin).alias("month_start"),
        "cycle",
        "steadiness",
        (origin - 1 - F.col("last_billed")).alias("silent_months"),
        (target - F.col("last_billed")).alias("months_after_last"),
        F.size("year").alias("billed_last_year"),
        F.array_contains("year.month", target - 3).alias("billed_a_quarter_before"),
        F.array_contains("year.month", target - 12).alias("billed_a_year_before"),
        "usual_spend",
        "naive_spend",
        F.zeroifnull(F.get(target_actuals["spend"], 0)).alias("actual_spend"),
    )


def _features() -> dict[str, Column]:
    cycle = F.col("cycle")
    inactive_months = F.col("silent_months")
    is_due = F.col("months_after_last") % cycle == 0
    return {
        "is_due": is_due,
        "due_and_steady": F.when(is_due, F.col("steadiness")),
        "due_but_cycles_missed": F.when(
            is_due, F.least(F.floor(inactive_months / cycle), F.lit(3))
        ),
        "billed_last_month": inactive_months == 0,
        "billed_only_last_month": cycle.isNull() & (inactive_months == 0),
        "billed_last_year": F.col("billed_last_year") / 12,
        "billed_a_quarter_before": F.col("billed_a_quarter_before"),
        "billed_a_year_before": F.col("billed_a_year_before"),
    }


def forecast_vendor_spend(invoices: DataFrame, cutoff: date) -> DataFrame:
    """Forecast three months of spend per vendor, starting with the month of `cutoff`.

    Covers vendors that billed in the previous twelve months. `naive_spend`, the mean of those
    twelve months, is included as a baseline.
    """
    cutoff = cutoff.replace(day=1)
    examples = materialize(_build_examples(invoices, cutoff))
    is_training = F.col("month_start") < F.lit(cutoff)
    billing_prob = fit_logistic_regression(
        examples.where(is_training), _features(), F.col("actual_spend") > 0
    )
    return examples.where(~is_training).select(
        VENDOR,
        "month_start",
        F.when(billing_prob > 0.5, F.col("usual_spend"))
        .otherwise(0.0)
        .alias("forecast_spend"),
        "naive_spend",
        "actual_spend",
    )
