"""A versioned store of named tables with atomic multi-table commits.

    <store>/_commits/0000000007.json     manifest of each table's directories at version 7
    <store>/<table>/run=7-1a2b3c4d/      data files that Spark wrote for version 7

Data files are never modified or deleted. A job writes new directories and then publishes one
small commit file, so a crash at any point leaves the previous version intact, and a reader keeps
the snapshot it opened. A store supports only one writer at a time.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.functions.frames import join_on
from tallywatch.operators.skew import get_shuffle_partition_count
from tallywatch.sources.buckets import BucketedTable, TableState
from tallywatch.sources.files import Folder


class Store:
    """A store's latest snapshot. Writes are visible here at once, and to others after `commit`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Folder(spark, path)
        self.path = self._root.path
        self._load()

    def _load(self) -> None:
        manifest = json.loads(self._root.read_last("_commits/*.json") or "{}")
        self.version: int = manifest.get("version", 0)
        self.progress: dict = manifest.get("progress", {})
        self._tables = {
            name: TableState(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    @property
    def tables(self) -> list[str]:
        return sorted(self._tables)

    def folder(self, name: str) -> str:
        """Return the data directory of a table that was written as a full overwrite."""
        (folder,) = self._table(name).bases
        return f"{self.path}/{folder}"

    def read(
        self,
        name: str,
        matching: DataFrame | None = None,
        join: Callable[..., DataFrame] = join_on,
    ) -> DataFrame:
        """Read a table, optionally semi-joined to `matching` on all columns of `matching`.

        If the join keys include the table's `bucket_by`, a small job over `matching` prunes the
        buckets to read. For a table with heavily skewed keys, pass a skew-aware `join`.
        """
        table = self._table(name)
        if table.bucket_by:
            return self._bucketed(name).read(matching, join)
        df = self.spark.read.schema(table.struct()).parquet(self.folder(name))
        return df if matching is None else join(df, matching, matching.columns, "semi")

    def write(self, name: str, df: DataFrame) -> None:
        """Overwrite a table."""
        folder = f"{name}/run={self._new_run()}"
        df.write.parquet(f"{self.path}/{folder}")
        self._tables[name] = TableState(df.schema.json(), {folder: []})

    def write_split(self, df: DataFrame, column: str, value: Column) -> None:
        """Overwrite one table named `<column>=<value>` per distinct value, in a single pass.

        Each task writes one file per value, so `df` should already be partitioned by `value`.
        """
        run_id = self._new_run()
        labelled_df = df.withColumns({column: value, "run": F.lit(run_id)})
        labelled_df.write.mode("append").partitionBy(column, "run").parquet(self.path)
        for path in self._root.glob(f"{column}=*/run={run_id}"):
            name = path.split("/")[-2]
            self._tables[name] = TableState(
                df.schema.json(), {f"{name}/run={run_id}": []}
            )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        clear: DataFrame | None = None,
        bucket_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Replace all stored rows for each key in `df` or `clear`, writing only the new rows.

        The first call buckets the table by `bucket_by`, a subset of the key (all of it by default),
        with one bucket per task. In later calls, `df` may have multiple rows per key, but the count
        must be bounded. Returns the written rows so they can be reused without recomputation.
        """
        if name not in self._tables:
            return self._lay_out(name, df, key, bucket_by or key)
        if not self._tables[name].bucket_by or self._tables[name].key != list(key):
            self._lay_out(name, self.read(name), key, bucket_by or key)
        return self._bucketed(name).patch(df, clear)

    def append(self, name: str, df: DataFrame, bucket_by: Sequence[str]) -> DataFrame:
        """Append rows to a table and return the written rows."""
        return self.upsert(name, df, key=(), bucket_by=bucket_by)

    def drop(self, name: str) -> None:
        """Drop a table from the next version."""
        self._tables.pop(name, None)

    def commit(self) -> None:
        """Atomically publish all writes since the last commit, together with `progress`."""
        manifest = {
            "version": self.version + 1,
            "progress": self.progress,
            "tables": {name: asdict(table) for name, table in self._tables.items()},
        }
        self._root.publish(
            f"_commits/{self.version + 1:010d}.json", json.dumps(manifest)
        )
        self.version += 1

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's writes, or roll them back on failure so it can be retried."""
        try:
            yield
            self.commit()
        except BaseException:
            self._load()
            raise

    def require(self, name: str, value: str) -> None:
        """Record a setting that the stored data depends on, and raise if it later differs."""
        stored_value = self.progress.setdefault(name, value)
        if stored_value != value:
            raise ValueError(
                f"The store {self.path} was built with other {name}: {stored_value}"
            )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, commit, and return the table."""
        with self.transaction():
            self.write(name, df)
        return self.read(name)

    def superseded_paths(self) -> list[str]:
        """List stale paths from old versions and failed runs, for a retention policy to expire."""
        latest = Store(self.spark, self.path)
        live_dirs = {
            name
            for table in latest._tables.values()
            for name in table.bases | table.patches
        }
        paths = self._root.glob("_commits/*.json")[:-1]
        for path in self._root.glob("*/run=*"):
            table, run_dir = path.split("/")[-2:]
            run_version = int(run_dir.removeprefix("run=").split("-")[0])
            if run_version <= latest.version and f"{table}/{run_dir}" not in live_dirs:
                paths.append(path)
        return paths

    def _table(self, name: str) -> TableState:
        if name not in self._tables:
            raise LookupError(f"The store {self.path} has no table named {name}")
        return self._tables[name]

    def _new_run(self) -> str:
        return f"{self.version + 1}-{uuid4().hex[:8]}"

    def _bucketed(self, name: str) -> BucketedTable:
        state = self._table(name)
        return BucketedTable(
            self.spark, self.path, state, lambda: f"{name}/run={self._new_run()}"
        )

    def _lay_out(
        self, name: str, df: DataFrame, key: Sequence[str], bucket_by: Sequence[str]
    ) -> DataFrame:
        self._tables[name] = TableState(
            df.schema.json(),
            {},
            {},
            list(key),
            list(bucket_by),
            get_shuffle_partition_count(self.spark),
        )
        self._bucketed(name).replace(df)
        return self.read(name)
