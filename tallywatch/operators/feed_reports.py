"""Reports for reviewers of the alert feed. Each accepts a newly computed or a persisted feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.dates import enclosing_periods
from tallywatch.functions.frames import append, join_on
from tallywatch.functions.money import Cents
from tallywatch.operators.alerts import ACCRUAL, GAP, MISSING, SPIKE, is_kind
from tallywatch.operators.skew import repartition_by_keys
from tallywatch.schemas import ALERTS, VENDOR

_COUNT_COLUMNS = {
    "gap_alerts": GAP,
    "accrual_alerts": ACCRUAL,
    "spike_alerts": SPIKE,
    "missing_alerts": MISSING,
}


def preview_alerts(
    alerts: DataFrame, limit: int = 1, missing_limit: int = 5
) -> DataFrame:
    """Return the earliest alerts for each rule, as a sanity check of a run."""
    order = map(F.asc_nulls_last, ("alert_date", VENDOR, "invoice_id", "alert_text"))
    rank = F.col("preview_no")
    ranked = alerts.select(
        F.row_number()
        .over(Window.partitionBy("alert_type").orderBy(*order))
        .alias("preview_no"),
        *ALERTS.names,
    )
    # A constant bound lets Spark apply the per-rule limit before the shuffle.
    top_alerts = ranked.where(rank <= max(limit, missing_limit))
    return top_alerts.where(
        rank <= F.when(is_kind(MISSING), missing_limit).otherwise(limit)
    )


def alerts_by_month(alerts: DataFrame, *by: str) -> DataFrame:
    """Return total and per-rule alert counts and the alert date range for each calendar month."""
    return alerts.groupBy(*by, F.trunc("alert_date", "month").alias("alert_month")).agg(
        F.count("*").alias("alerts"),
        *(
            F.count_if(is_kind(kind)).alias(name)
            for name, kind in _COUNT_COLUMNS.items()
        ),
        F.min("alert_date").alias("first_alert_date"),
        F.max("alert_date").alias("last_alert_date"),
    )


def vendor_alert_scorecard(invoices: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return one row per vendor with its invoice count, total spend and alert counts."""
    billed = invoices.select(
        VENDOR, F.lit(1).alias("invoice"), Cents.from_dollars().alias("cents")
    )
    count_columns = ("gap_alerts", "accrual_alerts", "spike_alerts")
    return (
        append(billed, alerts_by_month(alerts, VENDOR))
        .groupBy(VENDOR)
        .agg(
            F.count("invoice").alias("invoice_count"),
            Cents.of("cents").sum().dollars().alias("total_spend"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns),
            F.count_if(F.col("missing_alerts") > 0).alias("missed_months"),
            F.max("last_alert_date").alias("last_alert_date"),
        )
    )


def alert_volume_rollup(alerts: DataFrame) -> DataFrame:
    """Count alerts and distinct vendors per rule by month, quarter and year, with "all" totals."""
    month = F.trunc("alert_date", "month").alias("month")
    # A vendor has at most four rows a month here, so it can be rolled up within one task.
    per_vendor = (
        repartition_by_keys(alerts.groupBy(VENDOR, "alert_type", month).count(), VENDOR)
        .select("*", enclosing_periods("month"))
        .withColumn("alert_type", F.explode(F.array("alert_type", F.lit("all"))))
        .groupBy(VENDOR, "grain", "period_start", "alert_type")
        .agg(F.sum("count").alias("alerts"))
    )
    return per_vendor.groupBy("grain", "period_start", "alert_type").agg(
        F.sum("alerts").alias("alerts"), F.count("*").alias("vendors")
    )


def alert_notifications(alerts: DataFrame, cooldown_days: int = 7) -> DataFrame:
    """Notify on the first alert per vendor and rule, then suppress repeats for `cooldown_days`.

    Each notification depends on the previous one, so alert dates are collected and processed in
    order. The array size is bounded by the date range. Alerts with a null date are ignored.
    """
    keys = (VENDOR, "alert_type")
    window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("day"))
        .rangeBetween(0, cooldown_days - 1)
    )
    alert_days = (
        alerts.where(F.col("alert_date").isNotNull())
        .groupBy(*keys, F.col("alert_date").alias("day"))
        .count()
        .withColumn("covered", F.sum("count").over(window))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("day", "covered"))).alias("days"))
    )

    def append_if_due(acc: Column, candidate: Column) -> Column:
        elapsed = F.datediff(candidate["day"], F.element_at(acc, -1)["day"])
        return F.when(
            elapsed >= cooldown_days, F.concat(acc, F.array(candidate))
        ).otherwise(acc)

    notifications = F.aggregate("days", F.slice("days", 1, 1), append_if_due)
    return alert_days.select(
        *keys, F.posexplode(notifications).alias("earlier", "sent")
    ).select(
        *keys,
        F.col("sent.day").alias("notified_on"),
        (F.col("earlier") + 1).alias("notification_no"),
        F.col("sent.covered").alias("alerts_covered"),
    )


def alert_review_sample(alerts: DataFrame, size: int = 25, seed: int = 0) -> DataFrame:
    """Return a weighted, stratified audit sample of up to `size` distinct alerts per rule and year.

    Alerts are ranked by a seeded hash, so the sample is independent of input order and
    partitioning.
    """
    stratum_keys = ["alert_type", "alert_year"]
    population = alerts.select(
        F.year("alert_date").alias("alert_year"), *ALERTS.names
    ).distinct()
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    sample_window = Window.partitionBy(*stratum_keys).orderBy(
        F.xxhash64(F.lit(seed), *ALERTS.names), *ALERTS.names
    )
    sampled = population.withColumn(
        "sample_no", F.row_number().over(sample_window)
    ).where(F.col("sample_no") <= size)
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(size))
    return join_on(sampled, stratum_sizes, stratum_keys).select(
        "alert_year", "sample_no", "stratum_size", weight.alias("weight"), *ALERTS.names
    )
