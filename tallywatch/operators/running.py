"""Running aggregates and row numbers over groups that may be too large for one task.

Most rules first aggregate each vendor by day or month, which bounds the group size, and then use
a standard window. These functions are for results that need every row.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallywatch.functions.frames import append
from tallywatch.operators.skew import HotKeys, get_shuffle_partition_count
from tallywatch.sources.scratch import checkpoint, materialize


def _preceding_rows_window(
    partition_keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_aggregate(
    df: DataFrame,
    groups: HotKeys,
    order: Sequence[Column | str],
    name: str,
    aggregate: Callable[[Column | str], Column],
    value: Column,
) -> DataFrame:
    """Add column `name` with `aggregate(value)` over the preceding rows in each group.

    The first row of a group gets null. `aggregate` must be able to merge its own partial results,
    as `sum`, `min` and `max` do. Groups with hot keys are range-partitioned, and each range starts
    with a carry-in row that holds the aggregate of all preceding ranges.
    If there are hot keys, `df` is computed twice.
    """
    keys = groups.keys
    if not groups:
        return df.withColumn(
            name, aggregate(value).over(_preceding_rows_window(keys, order))
        )

    hot_df, non_hot_df = groups.split(df.withColumn("_value", value))
    partitioned_df = hot_df.withColumn(
        "_source", F.spark_partition_id()
    ).repartitionByRange(
        4 * get_shuffle_partition_count(df.sparkSession), *keys, *order, "_source"
    )
    # Range bounds are sampled, so materialize to give both consumers below the same assignment.
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id()).drop("_source")
    )
    carry_in_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(aggregate("_value").alias("_value"))
        .withColumn(
            "_value", aggregate("_value").over(_preceding_rows_window(keys, ["_range"]))
        )
        .withColumn("_carried", F.lit(True))
    )
    per_range_window = _preceding_rows_window(
        [*keys, "_range"], [F.asc_nulls_last("_carried"), *order]
    )
    return (
        append(non_hot_df, partitioned_df, carry_in_df)
        .withColumn(name, aggregate("_value").over(per_range_window))
        .where(F.col("_carried").isNull())
        .select(*df.columns, name)
    )


def with_row_number(
    df: DataFrame, groups: HotKeys, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add column `name` with the 1-based row number within each group."""
    counted_df = with_preceding_aggregate(df, groups, order, name, F.sum, F.lit(1))
    return counted_df.withColumn(name, F.zeroifnull(F.col(name)) + 1)


def sort_and_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Sort globally and number rows from 1, collecting only one summary row per partition."""
    id_columns = {
        "_part": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order)).withColumns(id_columns)
    partition_stats = sorted_df.groupBy("_part").agg(
        F.count("*").alias("size"), F.min("_serial").alias("low")
    )
    partition_stats = sorted(partition_stats.collect())
    starts = accumulate((stats.size for stats in partition_stats), initial=1)
    offsets = {
        "_part": pa.array([stats["_part"] for stats in partition_stats], pa.int32()),
        "_shift": pa.array(
            [start - stats.low for stats, start in zip(partition_stats, starts)],
            pa.int64(),
        ),
    }
    # The offsets table has only one row per partition, and a broadcast join preserves sort order.
    offsets_df = df.sparkSession.createDataFrame(pa.table(offsets))
    joined_df = sorted_df.join(F.broadcast(offsets_df), "_part")
    return joined_df.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(name)
    )
