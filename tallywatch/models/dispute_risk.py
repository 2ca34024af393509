"""Invoice dispute probability model, trained on historical review outcomes."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.money import is_finite
from tallywatch.models.logistic import fit_logistic_regression
from tallywatch.operators.accruals import latest_line_end
from tallywatch.operators.alerts import DAY_LIMIT
from tallywatch.operators.lines import drop_null_invoice_ids
from tallywatch.operators.running import with_preceding_aggregate
from tallywatch.operators.skew import HotKeys, salted_join
from tallywatch.schemas import VENDOR
from tallywatch.sources.scratch import materialize

_SHORT_TERMS_DAYS = 10
_REPEAT_DAYS = 10
# Vendor dispute rates are smoothed with a prior of one dispute in this many reviews.
_PRIOR_VERDICTS = 10


def _log_amount() -> Column:
    """Return the log-scaled amount, or 0 for a credit note."""
    return F.when(
        is_finite("total_amount"), F.log1p(F.greatest("total_amount", F.lit(0.0)))
    )


def _extract_invoice_attributes(
    invoices: DataFrame, line_items: DataFrame
) -> DataFrame:
    """Return one row of attributes per invoice ID, based on its latest header."""
    header = F.struct(
        "invoice_date", VENDOR, "total_amount", "due_date", "period_end_date"
    )
    headers = (
        drop_null_invoice_ids(invoices)
        .groupBy("invoice_id")
        .agg(F.max(header).alias("header"))
    )
    headers = with_preceding_aggregate(
        headers.select("invoice_id", "header.*"),
        groups=HotKeys.of(invoices, [VENDOR, "total_amount"]),
        order=["invoice_date", "invoice_id"],
        name="same_amount_on",
        aggregate=F.max,
        value=F.col("invoice_date"),
    )
    coverage_end = F.greatest("period_end_date", "latest_line_end")
    return headers.join(latest_line_end(line_items), "invoice_id", "left").select(
        "invoice_id",
        VENDOR,
        _log_amount().alias("size"),
        F.datediff("due_date", "invoice_date").alias("terms_days"),
        F.datediff(coverage_end, "invoice_date").alias("days_ahead"),
        F.datediff("invoice_date", "same_amount_on").alias("days_since_same_amount"),
    )


def _enrich_reviews(
    reviews: DataFrame, invoices: DataFrame, line_items: DataFrame
) -> DataFrame:
    """Left-join reviews to invoice attributes and the vendor's mean log amount and invoice count."""
    enriched = salted_join(
        reviews,
        _extract_invoice_attributes(invoices, line_items),
        ["invoice_id"],
        "left",
    )
    # Average decimals rather than doubles so the result does not depend on row order.
    mean_log_amount = F.avg(_log_amount().cast("decimal(9,3)")).cast("double")
    vendor_stats = (
        invoices.where(_log_amount() > 0)
        .groupBy(VENDOR)
        .agg(mean_log_amount.alias("usual_size"), F.count("*").alias("vendor_invoices"))
    )
    return HotKeys.of(invoices, [VENDOR]).join(enriched, vendor_stats, "left")


def _with_dispute_history(reviews: DataFrame, is_training: Column) -> DataFrame:
    """Add the vendor's `verdicts` and `disputes` counts over training rows from earlier months."""
    join_keys = [VENDOR, "review_month"]
    reviews = reviews.withColumn("review_month", F.trunc("reviewed_on", "month"))
    prior_months = Window.partitionBy(VENDOR).orderBy("review_month")
    prior_months = prior_months.rowsBetween(Window.unboundedPreceding, -1)
    history = reviews.groupBy(*join_keys).agg(
        F.sum(F.count_if(is_training)).over(prior_months).alias("verdicts"),
        F.sum(F.count_if(is_training & F.col("disputed")))
        .over(prior_months)
        .alias("disputes"),
    )
    return salted_join(reviews, history, join_keys, "left")


def _features() -> dict[str, Column]:
    log_amount = F.coalesce("size", "usual_size")
    deviation = F.col("size") - F.col("usual_size")
    dispute_rate = (F.zeroifnull("disputes") + 1) / (
        F.zeroifnull("verdicts") + _PRIOR_VERDICTS
    )
    return {
        "size": log_amount,
        "size_unknown": log_amount.isNull(),
        "above_usual_size": F.least(F.greatest(deviation, F.lit(0.0)), F.lit(3.0)),
        "short_terms": F.col("terms_days") <= _SHORT_TERMS_DAYS,
        "prepaid": F.col("days_ahead") > DAY_LIMIT,
        "repeats_recent_amount": F.col("days_since_same_amount") <= _REPEAT_DAYS,
        "vendor_invoices": F.log("vendor_invoices"),
        "vendor_dispute_rate": F.log(dispute_rate * _PRIOR_VERDICTS),
    }


def invoice_dispute_risk(
    reviews: DataFrame, invoices: DataFrame, line_items: DataFrame, cutoff: date
) -> DataFrame:
    """Train on labeled reviews before `cutoff` and predict `risk` for reviews on or after it."""
    is_before_cutoff = F.col("reviewed_on") < F.lit(cutoff)
    is_training = is_before_cutoff & F.col("disputed").isNotNull()
    enriched = materialize(_enrich_reviews(reviews, invoices, line_items))
    examples = _with_dispute_history(enriched, is_training)
    risk = fit_logistic_regression(
        examples.where(is_training), _features(), F.col("disputed")
    )
    scored = examples.where(~is_before_cutoff).withColumn("risk", risk)
    return scored.select("review_id", "invoice_id", "risk", "disputed")
