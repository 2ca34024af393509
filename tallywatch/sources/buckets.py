"""Bucketed tables with lookups and upserts whose cost scales with the size of the change.

Rows are hash-partitioned on the bucketing columns, so a lookup lists and reads only the buckets
for the requested values. A change is written as a patch to the affected buckets and merged on
read. When a bucket accumulates many patches they are compacted together, and the base is
rewritten only once the patches have outgrown it.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywatch.functions.frames import append, join_on
from tallywatch.sources.files import Folder

# Reads slow down as patches accumulate, so a bucket is compacted once it has this many.
MAX_PATCHES = 16
# The bucket count is quadrupled when the average bucket size exceeds this.
MAX_BUCKET_BYTES = 256 << 20

# Maps each run's output directory, oldest first, to its active buckets.
Runs = dict[str, list[int]]


@dataclass
class TableState:
    """Table metadata tracked by a store. Without `bucket_by`, the table is a single directory."""

    schema: str
    bases: Runs
    patches: Runs = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    bucket_by: list[str] = field(default_factory=list)
    bucket_count: int = 1
    patches_written: int = 0

    def struct(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema))


def _filter_runs_by_buckets(runs: Runs, buckets: Collection[int]) -> Runs:
    requested = set(buckets)
    return {
        run: matched
        for run, active in runs.items()
        if (matched := sorted(requested.intersection(active)))
    }


def _subtract_runs(runs: Runs, removed: Mapping[str, Collection[int]]) -> Runs:
    remaining = {
        run: sorted(set(active).difference(removed.get(run, ())))
        for run, active in runs.items()
    }
    return {run: active for run, active in remaining.items() if active}


@dataclass
class BucketedTable:
    """Reads and writes the files of a table under `root`, and keeps its `state` up to date."""

    spark: SparkSession
    root: str
    state: TableState
    new_run: Callable[[], str]

    def read(
        self, matching: DataFrame | None = None, join_fn: Callable = join_on
    ) -> DataFrame:
        """Read the table, optionally semi-joined to `matching` on all columns of `matching`."""
        buckets = range(self.state.bucket_count)
        if matching is not None and set(self.state.bucket_by) <= set(matching.columns):
            buckets = [
                row[0] for row in matching.select(self._bucket()).distinct().collect()
            ]

        def filter_matching(df: DataFrame) -> DataFrame:
            return (
                df
                if matching is None
                else join_fn(df, matching, matching.columns, "semi")
            )

        return self._current(buckets, filter_matching, join_fn)

    def replace(self, df: DataFrame) -> None:
        self.state.bases, self.state.patches = self._write(df), {}

    def patch(self, df: DataFrame, clear: DataFrame | None = None) -> DataFrame:
        """Delete existing rows for the keys in `clear`, upsert `df` and return the written rows."""
        state = self.state
        columns = self.state.struct().names
        self._compact()
        patch = df.select(*columns, F.lit(False).alias("_cleared"))
        if clear is not None:
            patch = append(
                patch, clear.select(*state.key, F.lit(True).alias("_cleared"))
            )
        state.patches_written += 1
        written_runs = self._write(
            patch.withColumn("_patch", F.lit(state.patches_written))
        )
        state.patches |= written_runs
        return self._scan_patches(written_runs).where("NOT _cleared").select(*columns)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.state.bucket_by), self.state.bucket_count)

    def _paths(self, runs: Runs) -> list[str]:
        return [
            f"{self.root}/{run}/_bucket={bucket}"
            for run in runs
            for bucket in runs[run]
        ]

    def _write(self, df: DataFrame) -> Runs:
        run = self.new_run()
        bucketed = df.withColumn("_bucket", self._bucket())
        # Rebalancing also splits skewed buckets, but needs AQE, which stateful streams disable.
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            bucketed = bucketed.hint("rebalance", "_bucket")
        else:
            bucketed = bucketed.repartition("_bucket")
        bucketed.write.partitionBy("_bucket").parquet(f"{self.root}/{run}")
        bucket_paths = Folder(self.spark, self.root).glob(f"{run}/_bucket=*")
        return (
            {run: sorted(int(path.rsplit("=")[-1]) for path in bucket_paths)}
            if bucket_paths
            else {}
        )

    def _scan_patches(self, runs: Runs) -> DataFrame:
        """Read the patches in `runs`, keeping rows and tombstones from each key's latest patch."""
        schema = self.state.struct().add("_cleared", "boolean").add("_patch", "integer")
        df = self.spark.read.schema(schema).parquet(*self._paths(runs))
        if not self.state.key or len(runs) < 2:
            return df
        latest_patch = F.max("_patch").over(Window.partitionBy(*self.state.key))
        return (
            df.withColumn("_newest", latest_patch)
            .where("_patch = _newest")
            .drop("_newest")
        )

    def _current(
        self,
        buckets: Collection[int],
        filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        join_fn: Callable = join_on,
    ) -> DataFrame:
        state, schema = self.state, self.state.struct()
        base_df = self.spark.read.schema(schema).parquet(
            *self._paths(_filter_runs_by_buckets(state.bases, buckets))
        )
        base_df = filter_fn(base_df)
        patch_runs = _filter_runs_by_buckets(state.patches, buckets)
        if not patch_runs:
            return base_df
        patch_df = self._scan_patches(patch_runs)
        if state.key:
            base_df = join_fn(base_df, patch_df.select(*state.key), state.key, "anti")
        return base_df.unionByName(
            filter_fn(patch_df.where("NOT _cleared").select(*schema.names))
        )

    def _sizes(self, runs: Runs) -> Counter:
        """Return the total file size in bytes for each (run, bucket) pair."""
        files = self.spark.read.format("binaryFile").load(self._paths(runs))
        path_pattern = r"([^/]+/[^/]+)/_bucket=(\d+)/[^/]+$"
        sizes = files.groupBy(
            *(F.regexp_extract("path", path_pattern, n) for n in (1, 2))
        ).sum("length")
        return Counter(
            {(run, int(bucket)): size for run, bucket, size in sizes.collect()}
        )

    def _compact(self) -> None:
        """Compact buckets that have reached `MAX_PATCHES`.

        Runs are merged newest first, until the next is larger than those selected combined.
        """
        state = self.state
        patch_counts = Counter(chain.from_iterable(state.patches.values()))
        buckets_to_compact = [
            bucket for bucket, count in patch_counts.items() if count >= MAX_PATCHES
        ]
        if not buckets_to_compact:
            return
        runs = _filter_runs_by_buckets(state.bases | state.patches, buckets_to_compact)
        sizes = self._sizes(runs)
        runs_to_merge = defaultdict(list)
        buckets_to_rewrite = []
        for bucket in buckets_to_compact:
            *older, second_latest, latest = (
                run for run in runs if (run, bucket) in sizes
            )
            selected = [latest, second_latest]
            while older and sizes[older[-1], bucket] <= sum(
                sizes[run, bucket] for run in selected
            ):
                selected.append(older.pop())
            if older:
                for run in selected:
                    runs_to_merge[run].append(bucket)
            else:
                buckets_to_rewrite.append(bucket)

        if runs_to_merge:
            merged_patches = self._write(self._scan_patches(runs_to_merge))
            state.patches = (
                _subtract_runs(state.patches, runs_to_merge) | merged_patches
            )
        if buckets_to_rewrite:
            new_bases = self._write(self._current(buckets_to_rewrite))
            superseded = _filter_runs_by_buckets(runs, buckets_to_rewrite)
            state.bases = _subtract_runs(state.bases, superseded) | new_bases
            state.patches = _subtract_runs(state.patches, superseded)
            self._add_buckets_if_full()

    def _add_buckets_if_full(self) -> None:
        state = self.state
        if (
            self._sizes(state.bases | state.patches).total()
            > state.bucket_count * MAX_BUCKET_BYTES
        ):
            df = self.read()
            state.bucket_count *= 4
            self.replace(df)
