"""Point-in-time snapshots of vendor history, for training without data leakage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.skew import repartition_by_keys
from tallywatch.schemas import VENDOR

# Number of quarterly forecast origins generated after each billed period.
_HORIZON_QUARTERS = 4


def _forecast_origins(cutoff: Column) -> Column:
    """Return the cutoff and the dates at quarterly offsets before it that follow a billed period."""
    billed_offsets = F.transform(
        "history.day", lambda day: F.ceil(F.months_between(cutoff, day) / 3)
    )
    origin_offsets = F.transform(
        F.array_distinct(billed_offsets),
        lambda offset: F.sequence(offset - _HORIZON_QUARTERS, offset - 1),
    )
    quarters_back = F.array_union(
        F.filter(F.flatten(origin_offsets), lambda n: n > 0), F.array(F.lit(0))
    )
    return F.transform(
        quarters_back, lambda offset: F.add_months(cutoff, (-3 * offset).cast("int"))
    )


def split_histories(periods: DataFrame, cutoff: Column) -> DataFrame:
    """Split each vendor's `periods` into `past` and `future` arrays at each forecast `origin`.

    Origins are derived from the vendor's billed periods across its full history, so an old outlier
    date adds only a few. `periods` must have at most one row per vendor and `day`, so array sizes
    are bounded by the number of calendar days.
    """
    origin = F.col("origin")
    value_cols = [name for name in periods.columns if name not in (VENDOR, "day")]
    return (
        repartition_by_keys(periods, VENDOR)
        .groupBy(VENDOR)
        .agg(
            F.sort_array(F.collect_list(F.struct("day", *value_cols))).alias("history")
        )
        .withColumn("origin", F.explode(_forecast_origins(cutoff)))
        .where(F.col("history")[0]["day"] < origin)
        .select(
            VENDOR,
            origin,
            F.filter("history", lambda period: period["day"] < origin).alias("past"),
            F.filter("history", lambda period: period["day"] >= origin).alias("future"),
        )
    )


def take_latest(values: Column, count: int) -> Column:
    """Return the last `count` elements of an array, newest first."""
    return F.slice(F.reverse(values), 1, count)


def adjacent_differences(newest_first: Column) -> Column:
    """Return the difference between each array element and the next (older) one."""
    older = F.slice(newest_first, 2, F.size(newest_first))
    return F.array_compact(F.zip_with(newest_first, older, lambda new, old: new - old))


def upper_median(values: Column) -> Column:
    """Return the upper median of an array, or null if it is empty."""
    return F.get(F.sort_array(values), F.shiftright(F.size(values), 1))
