"""A checkpointed, restartable sink that writes a stream to stored tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallywatch.operators.skew import get_shuffle_partition_count
from tallywatch.sources.store import Store

# State outgrows the JVM heap, so use RocksDB unless the session config overrides it.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs while a query starts and clones the session."""
    settings = _STATE_STORE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(get_shuffle_partition_count(spark))
    }
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class Sink:
    """The output directory for one streaming job's tables and checkpoint.

    With a trigger `interval` such as "5 minutes", the job keeps running. Without one, it processes
    the available data and stops. Either way, the next run resumes from the checkpoint.
    """

    path: str
    interval: str | None = None

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.path}/_checkpoint")

    def append(self, stream: DataFrame) -> StreamingQuery:
        """Append each row exactly once to the Parquet table at `path`."""
        return self._writer(stream).format("parquet").start(self.path)

    def maintain(
        self, updates: DataFrame, process_batch: Callable[[Store, DataFrame], object]
    ) -> StreamingQuery:
        """Call `process_batch` on each micro-batch's new or updated rows, then commit the store.

        A micro-batch may be replayed after a restart. Streaming aggregates emit totals rather than
        deltas, so rewriting them is idempotent.
        """
        spark = updates.sparkSession
        store = Store(spark, self.path)

        def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with store.transaction():
                process_batch(store, batch_df)

        with _use_state_store_settings(spark):
            return (
                self._writer(updates)
                .outputMode("update")
                .foreachBatch(commit_batch)
                .start()
            )
