import pytest
from pyspark.sql import functions as F

from tallywatch.operators.running import sort_and_number, with_row_number
from tallywatch.operators.skew import (
    HOT_KEY_ROWS,
    HotKeys,
    salted_join,
    get_min_hot_key_rows,
    get_shuffle_partition_count,
)
from tests.helpers import assert_rows, setting

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the rows share one key and a third have a null key.

    Automatic broadcast joins and AQE are disabled so that plans resemble those of a large job.
    """
    with (
        setting(spark, HOT_KEY_ROWS, "1000"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        remainder = F.col("id") % 3
        key = F.when(remainder == 0, 0).when(remainder == 1, F.col("id"))
        yield spark.range(ROW_COUNT, numPartitions=16).withColumn("key", key)


def max_partition_share(df) -> float:
    with_partition_id = df.select(
        F.spark_partition_id().alias("task"), F.hash("*").alias("whole_row")
    )
    partition_stats = (
        with_partition_id.groupBy("task")
        .agg(F.count("*"), F.max("whole_row"))
        .collect()
    )
    return max(row[1] for row in partition_stats) / ROW_COUNT


def test_only_frequent_keys_are_hot(skewed):
    assert_rows(HotKeys.of(skewed, ["key"]).slices.select("key"), [(0,), (None,)])
    assert not HotKeys.of(skewed, ["id"])


def test_default_hot_key_threshold_depends_on_rows_per_partition(spark):
    n = F.col("id")
    rows_per_partition = 1_600_000 // get_shuffle_partition_count(spark)
    key = F.when(n < rows_per_partition // 2, -1).when(n >= 1_000_000, -2).otherwise(n)
    df = spark.range(1_600_000).withColumn("key", key)
    assert_rows(HotKeys.of(df, ["key"]).slices.select("key"), [(-2,)])
    assert not HotKeys.of(spark.range(5_000).withColumn("key", F.lit(1)), ["key"])


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["different rows", "copies"]
)
def test_salted_join_is_correct_and_balanced(skewed, columns, nulls_match):
    key_counts = skewed.groupBy("key").count()
    joined = salted_join(
        skewed.select(*columns), key_counts, ["key"], "left", nulls_match
    )
    actual = joined.groupBy("count").agg(F.count("*"))
    third = ROW_COUNT // 3
    expected_hot_counts = (
        [(third, 2 * third)] if nulls_match else [(third, third), (None, third)]
    )
    assert_rows(actual, [(1, third), *expected_hot_counts])
    assert max_partition_share(joined) < 0.25


def test_row_numbers_for_hot_keys_are_exact_and_balanced(skewed):
    numbered = with_row_number(skewed, HotKeys.of(skewed, ["key"]), ["id"], "place")
    expected = F.when(F.col("id") % 3 == 1, 1).otherwise(F.floor(F.col("id") / 3) + 1)
    assert numbered.where(F.col("place") == expected).count() == ROW_COUNT
    assert max_partition_share(numbered) < 0.25


def test_row_numbers_are_sequential_across_partitions(skewed):
    numbered = sort_and_number(skewed, [F.desc("id")], "place")
    assert [(row.id, row.place) for row in numbered.collect()] == [
        (ROW_COUNT - row_number, row_number) for row_number in range(1, ROW_COUNT + 1)
    ]
    assert max_partition_share(numbered) < 0.25


@pytest.mark.parametrize(
    ("tasks", "rows"), [(8, 20_000), (2_000, 200_000), (800_000, 1_000_000)]
)
def test_min_hot_key_rows_grows_with_shuffle_partitions(spark, tasks, rows):
    with setting(spark, "spark.sql.shuffle.partitions", str(tasks)):
        assert get_min_hot_key_rows(spark) == rows
