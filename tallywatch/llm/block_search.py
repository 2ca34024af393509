"""Exact top-k inner-product search with block-max pruning.

Based on Mallia, Suel and Tonellotto, "Faster learned sparse retrieval with block-max pruning"
(2024), treating dimensions as terms. Vectors are ordered so that similar ones are adjacent, then
split into blocks that store per-dimension minima and maxima. Each query scans blocks in descending
order of upper bound, scores them using the forward index, and stops when the bound falls below its
kth best score.

Vectors are hash-partitioned into shards and queries into batches, both of bounded size. Each
(shard, batch) pair is processed independently and emits at most k rows per query, so no broadcast
is needed.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.operators.skew import repartition_by_keys

_LONG = np.iinfo(np.int64)
_MATCH_COLUMNS = ["query_id", "query_hash", "vec_id", "score"]
_QUERY_CHUNK_SIZE = 128
_MAX_BLOCKS_PER_STEP = 8


def _to_padded_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded to length `dim`."""
    matrix = np.zeros((len(vectors), dim), np.int64)
    value_mask = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _select_exact_dtype(vectors: np.ndarray, queries: np.ndarray) -> type:
    """Return the fastest dtype that represents every score and bound exactly."""
    score_bound = np.abs(vectors, dtype=float).max(axis=0) @ np.abs(
        queries, dtype=float
    ).max(axis=0)
    if score_bound < 2**24:
        return np.float32
    return np.float64 if score_bound < 2**52 else object


def _as_long(scores: np.ndarray) -> np.ndarray:
    """Cast scores to int64, reserving the minimum value as a "no match" sentinel."""
    if scores.dtype == object:
        scores = scores.clip(_LONG.min + 1, _LONG.max)
    return scores.astype(np.int64)


def _split_into_blocks(
    vectors: np.ndarray, indices: np.ndarray, block_size: int
) -> Iterator[np.ndarray]:
    """Recursively bisect on the highest-variance dimension, padding the last block with -1."""
    num_blocks = ceil(len(indices) / block_size)
    if num_blocks == 1:
        yield np.pad(indices, (0, block_size - len(indices)), constant_values=-1)
        return
    indices = indices[
        np.argsort(vectors[indices, vectors[indices].var(axis=0).argmax()])
    ]
    for half in np.split(indices, [num_blocks // 2 * block_size]):
        yield from _split_into_blocks(vectors, half, block_size)


class BlockIndex:
    """Block-max index for one shard. `blocks_scored` counts the (query, block) pairs scored."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, block_size: int, dtype: type
    ):
        indices = np.array(
            list(_split_into_blocks(vectors, np.arange(len(ids)), block_size))
        )
        self._padding = indices < 0
        indices = np.where(self._padding, indices[:, :1], indices)
        self._ids = ids[indices]
        self._forward = vectors[indices].astype(dtype)
        self._maxima, self._minima = self._forward.max(axis=1), self._forward.min(
            axis=1
        )
        self.blocks_scored = 0

    def _score(
        self, query_ids: np.ndarray, queries: np.ndarray, blocks: np.ndarray
    ) -> tuple:
        """Return the ids and scores of the vectors in each query's blocks."""
        self.blocks_scored += blocks.size
        scores = _as_long((self._forward[blocks] @ queries[:, None, :, None])[..., 0])
        ids = self._ids[blocks]
        scores[self._padding[blocks] | (ids == query_ids[:, None, None])] = _LONG.min
        return ids.reshape(len(queries), -1), scores.reshape(len(queries), -1)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple:
        """Return the top-k ids and scores per query. Empty slots have the minimum int64 score."""
        queries = queries.astype(self._forward.dtype)
        bounds = _as_long(
            np.maximum(queries, 0) @ self._maxima.T
            + np.minimum(queries, 0) @ self._minima.T
        )
        block_order = np.argsort(-bounds, axis=1)
        best_ids, best_scores = np.full((2, len(queries), k), _LONG.min)
        active, offset = np.arange(len(queries)), 0
        while offset < block_order.shape[1]:
            # A block whose bound equals the kth score may still contain a tie with a smaller id.
            active = active[
                bounds[active, block_order[active, offset]] >= best_scores[active, -1]
            ]
            if not len(active):
                break
            blocks = block_order[
                active, offset : offset + min(offset + 1, _MAX_BLOCKS_PER_STEP)
            ]
            ids, scores = self._score(query_ids[active], queries[active], blocks)
            offset += blocks.shape[1]

            update_mask = scores.max(axis=1) >= best_scores[active, -1]
            update_indices = active[update_mask]
            ids = np.hstack([best_ids[update_indices], ids[update_mask]])
            scores = np.hstack([best_scores[update_indices], scores[update_mask]])
            top_indices = np.lexsort((ids, ~scores))[:, :k]
            best_ids[update_indices] = np.take_along_axis(ids, top_indices, axis=1)
            best_scores[update_indices] = np.take_along_axis(
                scores, top_indices, axis=1
            )
        return best_ids, best_scores


def _search_shard(
    shard: pa.Table, batch: pa.Table, k: int, block_size: int
) -> pa.Table:
    matches = [np.empty((len(_MATCH_COLUMNS), 0), np.int64)]
    if len(shard) and len(batch):
        dim = max(
            1,
            *(
                pc.max(pc.list_value_length(t["vector"])).as_py()
                for t in (shard, batch)
            ),
        )
        vectors = _to_padded_matrix(shard["vector"], dim)
        queries = _to_padded_matrix(batch["vector"], dim)
        dtype = _select_exact_dtype(vectors, queries)
        index = BlockIndex(shard["id"].to_numpy(), vectors, block_size, dtype)
        query_ids = batch["id"].to_numpy()
        hashes = batch["hash"].to_numpy()
        for chunk in np.array_split(
            np.arange(len(batch)), ceil(len(batch) / _QUERY_CHUNK_SIZE)
        ):
            ids, scores = index.search(query_ids[chunk], queries[chunk], k)
            columns = np.broadcast_arrays(
                query_ids[chunk, None], hashes[chunk, None], ids, scores
            )
            matches.append(np.array(columns)[:, scores > _LONG.min])
    return pa.table(
        list(np.ascontiguousarray(np.hstack(matches))), names=_MATCH_COLUMNS
    )


def quantize(vector_col: str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Null and non-finite values map to null."""
    return F.transform(
        F.col(vector_col).cast("array<double>"),
        lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * scale)),
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return (
        df.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<long>"))
        .toDF("id", "vector")
        .where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
        .withColumn("hash", F.xxhash64("id", "vector"))
    )


def top_k_search(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    block_size: int = 32,
    shard_size: int = 16_384,
    batch_size: int = 8_192,
) -> DataFrame:
    """Return the top `k` candidates per query by inner product of integer vectors.

    The output columns are `query_id`, `rank`, `vec_id` and `score`. Ranks start at 1, and ties are
    broken by ascending id. A query with fewer than `k` candidates returns all of them. Candidates
    with the query's id are excluded, as are rows with a null id, vector or component. Duplicate
    candidates are ranked separately, while duplicate queries are deduplicated.

    Shorter vectors are zero-padded. Scores are exact but clamped to the int64 range. `block_size`,
    `shard_size` and `batch_size` affect only speed and memory usage.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_shards = max(1, ceil(candidates_df.count() / shard_size))
    num_batches = max(1, ceil(queries_df.count() / batch_size))

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    # Salt with the input partition id, which spreads duplicate rows and is stable on task retry.
    shard_id = F.pmod(F.hash("hash", F.spark_partition_id()), num_shards)
    sharded_df = _select_valid_vectors(candidates_df, id_col, vector_col).withColumn(
        "shard", shard_id
    )
    batched_df = _select_valid_vectors(queries_df, id_col, vector_col).distinct()
    batched_df = batched_df.withColumn("batch", F.pmod(F.hash("hash"), num_batches))
    grouped_candidates, grouped_queries = (
        repartition_by_keys(df, "shard", "batch").groupBy("shard", "batch")
        for df in (
            sharded_df.withColumn("batch", explode_range(num_batches)),
            batched_df.withColumn("shard", explode_range(num_shards)),
        )
    )
    matches_df = grouped_candidates.cogroup(grouped_queries).applyInArrow(
        lambda shard, batch: _search_shard(shard, batch, k, block_size),
        ", ".join(f"{name} long" for name in _MATCH_COLUMNS),
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    return (
        matches_df.withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
