"""Cluster vendors by billing pattern so that thresholds can be set per segment."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.dates import calendar_month_diff
from tallywatch.functions.money import Cents
from tallywatch.operators.alerts import DAY_LIMIT
from tallywatch.operators.spend import filter_dated_invoices
from tallywatch.schemas import VENDOR
from tallywatch.sources.scratch import materialize

_NEGLIGIBLE_SPREAD = 1e-9
# Minimum fraction of vendors whose segment must be unchanged by a centroid update.
_CONVERGENCE_THRESHOLD = 0.95
_MIN_PARTITIONS = 8
_VENDORS_PER_PARTITION = 500_000


def billing_profiles(invoices: DataFrame) -> DataFrame:
    """Compute each vendor's billed month count, regularity, mean monthly spend and prepaid share."""
    is_prepaid = F.datediff("period_end_date", "invoice_date") > DAY_LIMIT
    monthly = (
        filter_dated_invoices(invoices)
        .groupBy(VENDOR, F.trunc("invoice_date", "month").alias("month"))
        .agg(
            Cents.from_dollars().sum().alias("cents"),
            F.count("*").alias("invoices"),
            F.count_if(is_prepaid).alias("prepaid"),
        )
    )
    month_count = F.count("*")
    return monthly.groupBy(VENDOR).agg(
        month_count.cast("int").alias("billed_months"),
        (month_count / (calendar_month_diff(F.max("month"), F.min("month")) + 1)).alias(
            "regularity"
        ),
        Cents.of("cents").sum().or_zero().dollars(month_count).alias("mean_spend"),
        (F.sum("prepaid") / F.sum("invoices")).alias("prepaid_share"),
    )


def _standardize_features(profiles: DataFrame) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping those constant across vendors."""
    features = [
        F.log("billed_months"),
        F.col("regularity"),
        F.log1p(F.greatest("mean_spend", F.lit(0.0))),
        F.col("prepaid_share"),
    ]
    moments = profiles.agg(
        *(F.array(F.avg(x), F.stddev_pop(x)) for x in features)
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, moments)
        if stddev and stddev > _NEGLIGIBLE_SPREAD
    ]


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    distances = [
        F.struct(
            sum((x - coord) ** 2 for x, coord in zip(features, centroid)).alias(
                "distance"
            ),
            F.lit(segment_id).alias("segment"),
        )
        for segment_id, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*distances))["segment"]


def refine_centroids(
    points: DataFrame, features: list[Column], centroids: list[list[float]]
) -> list[list[float]]:
    """Update centroids to their segment means until another iteration would reassign few points."""
    while True:
        segment = _nearest_centroid(features, centroids)
        means = dict(
            points.groupBy(segment).agg(F.array(*map(F.avg, features))).collect()
        )
        new_centroids = [
            means.get(segment_id, centroid)
            for segment_id, centroid in enumerate(centroids)
        ]
        is_unchanged = (segment == _nearest_centroid(features, new_centroids)).cast(
            "int"
        )
        if points.agg(F.avg(is_unchanged)).first()[0] >= _CONVERGENCE_THRESHOLD:
            return centroids
        centroids = new_centroids


def vendor_billing_segments(
    invoices: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return `billing_profiles` with a k-means `segment`, numbered by ascending history length."""
    profiles = materialize(billing_profiles(invoices))
    features = _standardize_features(profiles)
    if not features:
        return profiles.withColumn("segment", F.lit(0))

    # Initial centroids are sampled by position, so the row layout must depend only on the vendors.
    num_partitions = _MIN_PARTITIONS + profiles.count() // _VENDORS_PER_PARTITION
    points = (
        profiles.repartition(num_partitions, VENDOR)
        .sortWithinPartitions(VENDOR)
        .select(array_to_vector(F.array(*features)).alias("features"))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(points)
    centroids = refine_centroids(
        profiles, features, [c.tolist() for c in model.clusterCenters()]
    )
    return profiles.withColumn(
        "segment", _nearest_centroid(features, sorted(centroids))
    )
