"""Predict whether a regular vendor skips a month, to separate unexpected gaps from routine ones."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.models.logistic import fit_logistic_regression
from tallywatch.operators.cadence import REGULAR_MONTHS, with_runs
from tallywatch.operators.spend import billed_months, billing_period_window
from tallywatch.schemas import VENDOR
from tallywatch.sources.scratch import materialize


def _build_examples(invoices: DataFrame, min_run: int) -> DataFrame:
    """Build one example per vendor and month following at least `min_run` consecutive billed months.

    Features use only the preceding months.
    """
    history_window = billing_period_window()
    recent_window = history_window.rowsBetween(1 - min_run, 0)
    monthly_stats = with_runs(billed_months(invoices)).withColumns(
        {
            "months_billed": F.row_number().over(history_window),
            "breaks": F.count_if(F.col("run_length") == 1).over(history_window) - 1,
            "invoices_per_month": F.avg("invoice_count").over(recent_window),
        }
    )
    return monthly_stats.where(F.col("run_length") >= min_run).select(
        VENDOR,
        F.add_months("month_start", 1).alias("month_start"),
        "months_billed",
        "breaks",
        "invoices_per_month",
        F.dayofmonth("first_invoice_date").alias("first_day"),
        F.dayofmonth("last_invoice_date").alias("last_day"),
        F.col("ends_run").alias("skipped"),
    )


def _features() -> dict[str, Column]:
    bills_often = F.col("invoices_per_month") >= 2
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    return {
        "habit": F.log((F.col("breaks") + 0.7) / (F.col("months_billed") + 8)),
        "tenure": F.log("months_billed"),
        "bills_often": bills_often,
        "fell_silent_mid_month": bills_often & (last_day <= 16),
        "next_bill_came_early": ~bills_often & (first_day <= 2) & (last_day >= 28),
        "bills_at_month_end": first_day >= 28,
    }


def predict_skipped_month(
    invoices: DataFrame, cutoff: date, months: int = 12, min_run: int = REGULAR_MONTHS
) -> DataFrame:
    """Train on months before the `cutoff` month, then score `months` months starting with it.

    Each score is a one-month-ahead prediction.
    """
    cutoff_month = F.lit(cutoff.replace(day=1))
    month = F.col("month_start")
    examples = materialize(
        _build_examples(invoices, min_run).where(
            month < F.add_months(cutoff_month, months)
        )
    )
    skip_probability = fit_logistic_regression(
        examples.where(month < cutoff_month), _features(), F.col("skipped")
    )
    return examples.where(month >= cutoff_month).select(
        VENDOR, month, skip_probability.alias("skip_probability"), "skipped"
    )
