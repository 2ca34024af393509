"""Utilities for running Python text processing in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

ArrayFunction = Callable[[pa.Array], pa.Array]

_MAX_CACHE_KEY_LENGTH = 64


class BoundedCache(dict):
    """A memoizing dict that does not cache long keys and evicts all entries when full."""

    def __init__(self, compute: Callable, capacity: int = 400_000):
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: int | str | bytes):
        value = self._compute(key)
        if isinstance(key, int) or len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value


def slices(batch: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `max_bytes`. An oversized row gets its own slice."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from slices(batch[: len(batch) // 2], max_bytes)
        yield from slices(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def broadcast_with_loader(spark: SparkSession, value: object) -> Callable:
    """Broadcast a large value and return a function that loads it inside a task.

    Python workers outlive their tasks, and an executor may have more workers than cores. Each idle
    worker would keep a closure or `Broadcast.value` in memory, so the loader reads the executor's
    broadcast file instead.
    """
    broadcast = spark.sparkContext.broadcast(value)
    # An encrypted broadcast has no backing file.
    return lambda: (
        broadcast.load_from_path(broadcast._path)
        if broadcast._path
        else broadcast.value
    )


def sliced_udf(
    prepare: Callable[[], ArrayFunction], returns: str, max_bytes: int = 1 << 20
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that processes its input in size-limited `slices`.

    `prepare` is called once per task and returns the function to apply to each slice.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            prepare(), (part for batch in batches for part in slices(batch, max_bytes))
        )
        # The worker may now go idle, so release unused memory to the OS.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    # The UDF is deterministic. The flag only prevents a downstream filter from re-evaluating it.
    return F.arrow_udf(apply, returns).asNondeterministic()


def list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert one or more NumPy arrays of the same dtype to an Arrow list array."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows))


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def extend_hashes(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each 64-bit n-gram hash with the hash of the following word."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(29))) + following
