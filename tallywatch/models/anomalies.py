"""Invoice anomaly scoring against per-vendor baselines, for patterns the fixed rules miss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.money import Cents, is_finite
from tallywatch.operators.lines import drop_null_invoice_ids
from tallywatch.operators.running import with_preceding_aggregate
from tallywatch.operators.skew import HotKeys
from tallywatch.schemas import VENDOR
from tallywatch.sources.scratch import materialize

# Invoices scoring at or above this threshold are considered anomalous.
ANOMALY_THRESHOLD = 6.0

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# A vendor with this many invoices gets a confidence weight of 0.5.
_HALF_CONFIDENCE_INVOICES = 3
# Feature scores grow logarithmically past this, so several outliers outrank one extreme value.
_MAX_LINEAR_DEVIATIONS = 10.0

# Minimum spread per feature, applied even if a vendor's values have zero variance.
_MIN_SPREADS = {
    "amount": 0.15,
    "timing": 0.35,
    "terms": 4.0,
    "line_count": 0.35,
    "line_total": 0.1,
}
_OUTPUT_COLUMNS = ("invoice_id", VENDOR, "invoice_date", "total_amount")


def _extract_invoice_features(
    invoices: DataFrame, line_items: DataFrame, hot_vendors: HotKeys
) -> DataFrame:
    """Compute features for each invoice row. Amounts, invoice intervals and counts are log-scaled."""
    cents = Cents.from_dollars()
    total_if_complete = F.when(F.every(cents.is_known()), cents.sum().dollars())
    line_totals = (
        drop_null_invoice_ids(line_items)
        .groupBy("invoice_id")
        .agg(F.count("*").alias("lines"), total_if_complete.alias("line_amount"))
    )
    order_cols = ["invoice_date", "invoice_id", "total_amount", "due_date"]
    headers = invoices.select(VENDOR, *order_cols)
    with_previous = with_preceding_aggregate(
        headers, hot_vendors, order_cols, "previous", F.max, F.col("invoice_date")
    )
    enriched = HotKeys.of(headers, ["invoice_id"]).join(
        with_previous, line_totals, "left"
    )
    # Unlike log, asinh is defined for zero and negative amounts (credit notes).
    amount = F.asinh(F.when(is_finite("total_amount"), F.col("total_amount")))
    return enriched.select(
        *_OUTPUT_COLUMNS,
        amount.alias("amount"),
        F.log1p(F.datediff("invoice_date", "previous")).alias("timing"),
        F.datediff("due_date", "invoice_date").alias("terms"),
        F.log1p(F.zeroifnull("lines")).alias("line_count"),
        (F.asinh("line_amount") - amount).alias("line_total"),
    )


def _round_to_two_decimals(score: Column) -> Column:
    """Round to two decimals. Several times faster than `round`, which converts to decimal."""
    return F.rint(score * 100) / 100


def _compute_vendor_baselines(features: DataFrame) -> DataFrame:
    """Compute each vendor's median and spread per feature, and a count-based confidence weight."""
    agg_exprs = [
        (F.count("*") / (F.count("*") + _HALF_CONFIDENCE_INVOICES)).alias("trust")
    ]
    for feature, min_spread in _MIN_SPREADS.items():
        quartiles = F.percentile_approx(feature, [0.25, 0.5, 0.75])
        spread = F.greatest(
            (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, F.lit(min_spread)
        )
        agg_exprs += [
            quartiles[1].alias(f"{feature}_median"),
            spread.alias(f"{feature}_spread"),
        ]
    return features.groupBy(VENDOR).agg(*agg_exprs)


def _deviation_score(feature: str) -> Column:
    z_score = F.abs(F.col(feature) - F.col(f"{feature}_median")) / F.col(
        f"{feature}_spread"
    )
    clipped = F.least(F.zeroifnull(z_score), F.lit(_MAX_LINEAR_DEVIATIONS))
    return _round_to_two_decimals(
        (clipped + F.log1p(F.zeroifnull(z_score) - clipped)) * F.col("trust")
    )


def invoice_anomaly_scores(invoices: DataFrame, line_items: DataFrame) -> DataFrame:
    """Score each invoice row against its vendor's medians using robust z-scores of five features.

    The features are the amount, days since the previous invoice, payment terms, line count, and
    the difference between the line item total and the header total. A null feature scores 0.
    `anomaly_score` combines the feature scores. If it reaches `ANOMALY_THRESHOLD`, `main_reason`
    names the top feature. Quartiles are approximate for vendors with many thousands of invoices.
    """
    hot_vendors = HotKeys.of(invoices, [VENDOR])
    features = materialize(_extract_invoice_features(invoices, line_items, hot_vendors))
    scored = hot_vendors.join(
        features, _compute_vendor_baselines(features), nulls_match=True
    ).select(
        *_OUTPUT_COLUMNS,
        *(
            _deviation_score(feature).alias(f"{feature}_score")
            for feature in _MIN_SPREADS
        ),
    )
    scores = {feature: F.col(f"{feature}_score") for feature in _MIN_SPREADS}
    overall_score = _round_to_two_decimals(
        F.sqrt(sum(score * score for score in scores.values()))
    )
    max_score = F.greatest(*scores.values())
    reason = F.coalesce(
        *(F.when(score == max_score, feature) for feature, score in scores.items())
    )
    return scored.withColumn("anomaly_score", overall_score).withColumn(
        "main_reason", F.when(F.col("anomaly_score") >= ANOMALY_THRESHOLD, reason)
    )
