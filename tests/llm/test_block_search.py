import math
import random

import numpy as np
import pytest

from tallywatch.llm.block_search import BlockIndex, quantize, top_k_search
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import with_clashing_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"
MAX_INT64 = 2**63 - 1


def top_k_by_brute_force(queries: list, candidates: list, k: int) -> list[tuple]:
    def filter_valid(rows: list) -> list:
        return [
            (vec_id, tuple(v))
            for vec_id, v in rows
            if vec_id is not None and v is not None and None not in v
        ]

    results = []
    for query_id, query in set(filter_valid(queries)):
        scores = [
            (vec_id, sum(map(math.prod, zip(query, v))))
            for vec_id, v in filter_valid(candidates)
        ]
        ranked = sorted(
            (-max(min(x, MAX_INT64), -MAX_INT64), vec_id)
            for vec_id, x in scores
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


@pytest.mark.parametrize("largest", [1, 200, 10**6, 10**9, 10**18])
def test_sharded_search_matches_brute_force_with_ties_and_overflow(spark, largest):
    rng = random.Random(largest)
    vectors = [[rng.randint(-largest, largest) for _ in range(4)] for _ in range(200)]
    rows = list(enumerate(vectors + [vectors[0]] * 100))
    queries = make_df(spark, rows[::10], VECTORS_SCHEMA)
    candidates = make_df(spark, rows, VECTORS_SCHEMA)
    result_df = top_k_search(
        queries, candidates, 5, block_size=4, shard_size=80, batch_size=12
    )
    assert_rows(result_df, top_k_by_brute_force(rows[::10], rows, 5))


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [-3]), (2, [5, 5]), (3, []), (4, [1, 1, 9])]
    rows += [(5, None), (6, [1, None]), (None, [7, 7])]
    vectors = with_clashing_columns(make_df(spark, rows, VECTORS_SCHEMA))
    assert_rows(
        top_k_search(vectors, vectors, 10), top_k_by_brute_force(rows, rows, 10)
    )
    empty_df = vectors.limit(0)
    single_row_df = vectors.where("vec_id = 4")
    for queries, candidates in (
        (empty_df, vectors),
        (vectors, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_k_search(queries, candidates, 3).collect() == []


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-200, 200, (32, 16))
    vectors = centroids[rng.integers(0, 32, 8_192)] + rng.integers(-5, 5, (8_192, 16))
    index = BlockIndex(np.arange(len(vectors)), vectors, 32, np.float64)
    _, scores = index.search(np.full(50, -1), vectors[:50], 5)
    assert (scores == -np.sort(-vectors[:50] @ vectors.T)[:, :5]).all()
    assert index.blocks_scored < 0.3 * 50 * len(vectors) / 32


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vector = [0.5, -0.001, 0.999, None, math.nan, -math.inf, 3e38]
    df = make_df(spark, [(vector,)], "embedding array<float>")
    (quantized,) = df.select(quantize("embedding", 256)).first()
    assert quantized == [128, -1, 255, None, None, None, MAX_INT64]
