"""Skew handling for joins where one vendor or invoice accounts for much of a table.

Spark's adaptive skew join optimization does not apply when one side comes directly from an
aggregate on the join key, which is how most lookups here are built. Hot keys are therefore detected
and salted explicitly. Which keys count as hot affects only performance, never results.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallywatch.functions.frames import join_on

# Session config for the row count at which a key is hot. Defaults to one task's share of the rows.
HOT_KEY_ROWS = "spark.tallywatch.hotKeyRows"

_MIN_HOT_KEY_THRESHOLD = 20_000
_MAX_HOT_KEY_THRESHOLD = 1_000_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_MAX_HOT_KEYS = 2_000
_SLICES_PER_TASK = 8
_SPARK_DEFAULT_PARTITIONS = 200
_ROWS_PER_TASK = 500_000


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    sc = spark.sparkContext
    num_partitions = (
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        or spark.conf.get("spark.sql.shuffle.partitions", None)
        # A cluster may still be starting executors, so the core count is only reliable locally.
        or (1 if sc.master.startswith("local") else _SPARK_DEFAULT_PARTITIONS)
    )
    return max(int(num_partitions), sc.defaultParallelism)


def repartition_by_keys(df: DataFrame, *keys: str, expected_rows: int = 0) -> DataFrame:
    """Repartition by keys with bounded group sizes, replacing a window's implicit shuffle.

    Spark coalesces partitions that are small in bytes, which limits the parallelism of stages that
    explode rows or do expensive per-row work. The session's partition count is sized for the input,
    so steps that multiply the row count should pass `expected_rows` to scale it up.
    """
    num_partitions = max(
        get_shuffle_partition_count(df.sparkSession),
        ceil(expected_rows / _ROWS_PER_TASK),
    )
    return df.repartition(num_partitions, *keys)


def get_min_hot_key_rows(spark: SparkSession) -> int:
    """Return the minimum row count for a key to be treated as hot.

    The threshold scales with the shuffle partition count, which is sized to the input. Larger
    tables therefore need a smaller sampling fraction to detect hot keys.
    """
    scaled_threshold = _MIN_HOT_KEY_THRESHOLD * max(
        get_shuffle_partition_count(spark) // _SPARK_DEFAULT_PARTITIONS, 1
    )
    return int(
        spark.conf.get(HOT_KEY_ROWS, None)
        or min(scaled_threshold, _MAX_HOT_KEY_THRESHOLD)
    )


def _estimate_key_counts(keys_df: DataFrame) -> tuple[float, list[tuple[Row, float]]]:
    """Estimate the total row count and the counts of the most frequent keys from a sample."""
    min_rows = get_min_hot_key_rows(keys_df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    counts = (
        keys_df.sample(fraction, seed=0)
        .select(F.struct("*").alias("key"))
        .rollup("key")
        .agg((F.count("*") / fraction).alias("size"))
        .where(F.col("size") >= min_rows)
        .orderBy(F.desc("size"), "key")
        .take(1 + _MAX_HOT_KEYS)
    )
    return (counts[0].size, counts[1:]) if counts else (0, [])


@dataclass(frozen=True)
class HotKeys:
    """The values of `keys` that have too many rows for one task. Falsy if there are none.

    `slices` maps each hot key to its number of salt buckets. It holds at most the 2,000 most
    frequent keys, so it is safe to broadcast. Any other key has under 0.05% of the rows and is
    joined without salting.
    """

    keys: Sequence[str]
    slices: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect the hot keys in `df`. This triggers a small Spark job over the key columns."""
        spark, keys_df = df.sparkSession, df.select(*keys)
        total_rows, key_counts = _estimate_key_counts(keys_df)
        num_partitions, threshold = get_shuffle_partition_count(
            spark
        ), get_min_hot_key_rows(spark)
        if not spark.conf.get(HOT_KEY_ROWS, None):
            threshold = max(threshold, total_rows / num_partitions)

        # Use literals so that both sides of a join and any retried task see the same keys.
        hot_key_structs = [
            F.struct(*map(F.lit, key))
            .cast(keys_df.schema)
            .withField(
                "_slices",
                F.lit(int(min(count / threshold, num_partitions) * _SLICES_PER_TASK)),
            )
            for key, count in key_counts
            if count >= threshold
        ]
        if not hot_key_structs:
            return cls(keys)
        hot_keys_df = spark.range(1, numPartitions=1).select(
            F.inline(F.array(*hot_key_structs))
        )
        return cls(keys, F.broadcast(hot_keys_df))

    def __bool__(self) -> bool:
        return self.slices is not None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into the rows with a hot key and the remaining rows."""
        return (
            join_on(df, self.slices, self.keys, "semi"),
            join_on(df, self.slices, self.keys, "anti"),
        )

    def join(
        self, skewed_df: DataFrame, lookup_df: DataFrame, how="inner", nulls_match=False
    ) -> DataFrame:
        """Join a skewed DataFrame to a lookup with few rows per key (inner, left, semi or anti).

        Each hot-key row of `skewed_df` is assigned to one salt bucket, and the matching rows of
        `lookup_df` are replicated to every bucket.
        """
        join_fn = join_on if nulls_match else DataFrame.join
        if not self:
            return join_fn(skewed_df, lookup_df, list(self.keys), how)
        num_buckets = F.coalesce("_slices", F.lit(1))
        # The input partition id spreads out exact duplicates and is stable across task retries.
        row_salt = F.pmod(
            F.hash(*skewed_df.columns).cast("long") + F.spark_partition_id(),
            num_buckets,
        )
        all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
        skewed_df, lookup_df = (
            join_on(df, self.slices, self.keys, "left").select(
                *df.columns, salt.alias("_salt")
            )
            for df, salt in ((skewed_df, row_salt), (lookup_df, all_salts))
        )
        return join_fn(skewed_df, lookup_df, [*self.keys, "_salt"], how).drop("_salt")


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how="inner",
    nulls_match=False,
) -> DataFrame:
    """Detect hot keys and apply `HotKeys.join`. `skewed_df` should be cheap to sample."""
    return HotKeys.of(skewed_df, keys).join(skewed_df, lookup_df, how, nulls_match)


class SaltedJoins:
    """A salted `join_on` for repeated joins on one table. Caches hot keys per set of join keys."""

    def __init__(self):
        self._hot: dict[tuple[str, ...], HotKeys] = {}

    def __call__(
        self, skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        keys = tuple(keys)
        if keys not in self._hot:
            # Adding key columns only subdivides groups, so it cannot make a balanced key skewed.
            is_balanced = any(
                set(cached_keys) <= set(keys) and not hot_keys
                for cached_keys, hot_keys in self._hot.items()
            )
            self._hot[keys] = (
                HotKeys(keys) if is_balanced else HotKeys.of(skewed_df, keys)
            )
        return self._hot[keys].join(skewed_df, lookup_df, how, nulls_match=True)
