"""Candidate generation for a set similarity join, using a forest of Chosen Path trees.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each set
is reduced to a MinHash signature of 128 tokens. A tree node samples a few triples of token
positions and routes each of its sets to one child per triple, keyed by the set's tokens at those
positions. Similar sets are likely to share a branch at every depth, while dissimilar sets diverge
quickly. Small nodes are compared by brute force. Independent trees are added until a pair at the
similarity threshold is found with the target recall.

Spark expands the trees one level at a time, on ids only. No large node is collected in one task.
"""

from functools import reduce
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.linking import label_components
from tallywatch.llm.tasks import sliced_udf, word_hashes
from tallywatch.operators.skew import repartition_by_keys
from tallywatch.sources.scratch import Scratch

NUM_TOKENS = 128

_TOKEN_DTYPE = np.dtype("<u2")
_BRANCHING_FACTOR = 4
_TOKENS_PER_BRANCH = 3
_MAX_TREES = 64
_ELEMENT_BATCH_SIZE = 1_024
_MULTIPLIERS = (
    word_hashes([b"permutation %d" % n for n in range(NUM_TOKENS)]).astype(np.uint32)
    | 1
)


def minwise_tokens(elements: np.ndarray) -> bytes:
    """Return the MinHash signature of 64-bit hashes: 16 bits for each of 128 permutations."""
    values = (elements >> np.uint64(32)).astype(np.uint32) | 1
    min_hashes = np.full(NUM_TOKENS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _ELEMENT_BATCH_SIZE):
        permuted = values[start : start + _ELEMENT_BATCH_SIZE, None] * _MULTIPLIERS
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    return (min_hashes >> 1).astype(_TOKEN_DTYPE).tobytes()


def plan_forest(threshold: float, recall: float) -> tuple[int, int]:
    """Return the number of trees and the minimum matching tokens for a candidate pair in a node.

    Each setting gets half of the false negative budget, `1 - recall`, for pairs at the threshold.
    """
    match_counts = np.arange(NUM_TOKENS + 1)
    coefficients = np.array([float(comb(NUM_TOKENS, n)) for n in match_counts])
    pmf = (
        coefficients
        * threshold**match_counts
        * (1 - threshold) ** (NUM_TOKENS - match_counts)
    )
    miss_budget = (1 - recall) / 2

    # Extinction probability of a pair's shared branches, in a tree of any depth.
    p_collision = (match_counts / NUM_TOKENS) ** _TOKENS_PER_BRANCH
    p_miss = np.zeros(NUM_TOKENS + 1)
    for _ in range(64):
        p_miss = (1 - p_collision * (1 - p_miss)) ** _BRANCHING_FACTOR
    for num_trees in range(1, _MAX_TREES + 1):
        if pmf @ p_miss**num_trees <= miss_budget:
            return num_trees, int(np.searchsorted(pmf.cumsum(), miss_budget, "right"))
    raise ValueError(
        f"A recall of {recall} is out of reach at a threshold of {threshold}"
    )


def _child_paths(path: Column) -> Column:
    """Explode a tree node's path into the child paths selected by the row's `tokens`."""

    def sample_token(branch: int, step: int) -> Column:
        position = F.pmod(F.hash(path, F.lit(branch), F.lit(step)), NUM_TOKENS)
        return F.substring(
            "tokens", position * _TOKEN_DTYPE.itemsize + 1, _TOKEN_DTYPE.itemsize
        )

    def build_child_path(branch: int) -> Column:
        sampled_tokens = (
            sample_token(branch, step) for step in range(_TOKENS_PER_BRANCH)
        )
        return F.xxhash64(path, F.lit(branch), *sampled_tokens)

    return F.explode(F.array(*map(build_child_path, range(_BRANCHING_FACTOR))))


def _compare_leaves(leaves: pa.ListArray, min_matches: int) -> pa.ListArray:
    """Compare all pairs in each leaf and map each set to the first in its connected component."""
    members = leaves.flatten()
    leaf_ids = pc.list_parent_indices(leaves).to_numpy()
    tokens = np.frombuffer(b"".join(members.field("tokens").to_pylist()), _TOKEN_DTYPE)
    tokens = tokens.reshape(-1, NUM_TOKENS)
    leaf_ids = np.append(leaf_ids, -1)
    rows = np.arange(len(members))
    left_rows = []
    right_rows = []
    for distance in count(1):
        rows = rows[leaf_ids[rows + distance] == leaf_ids[rows]]
        matched_rows = rows[
            (tokens[rows] == tokens[rows + distance]).sum(axis=1) >= min_matches
        ]
        left_rows.append(matched_rows)
        right_rows.append(matched_rows + distance)
        if not len(rows):
            break
    labels = label_components(
        len(members), np.concatenate(left_rows), np.concatenate(right_rows)
    )
    offsets = pc.subtract(leaves.offsets, leaves.offsets[0])
    return pa.ListArray.from_arrays(offsets, members.field("node").take(labels))


def _build_leaf_links(
    members: DataFrame, signatures: DataFrame, min_matches: int
) -> DataFrame:
    def compare_batch(leaves: pa.ListArray) -> pa.ListArray:
        return _compare_leaves(leaves, min_matches)

    neighbours = sliced_udf(lambda: compare_batch, "array<long>")(F.col("members"))
    return (
        repartition_by_keys(
            members.join(signatures, "node").select("path", "node", "tokens"), "path"
        )
        .groupBy("path")
        .agg(F.sort_array(F.collect_list(F.struct("node", "tokens"))).alias("members"))
        .select(F.col("members.node").alias("node"), neighbours.alias("neighbour"))
        .select(F.inline(F.arrays_zip("node", "neighbour")))
    )


def find_candidate_links(
    signatures: DataFrame,
    threshold: float,
    recall: float,
    leaf_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Return (`node`, `neighbour`) edges that connect all potentially similar sets.

    `signatures` has `node` and `tokens` columns. At most one edge is emitted per set per leaf. A
    large tree node that retains over half of its parent's sets contains near-duplicates, which
    further branching would only replicate. It is not split, and all of its sets become candidates.
    """
    num_trees, min_matches = plan_forest(threshold, recall)
    signatures = signatures.select("node", "tokens")
    roots = F.explode(F.sequence(F.lit(1), F.lit(num_trees)))
    frontier = signatures.select(
        "*", roots.alias("path"), F.lit(None).cast("long").alias("sets")
    )
    is_small = F.col("sets") <= leaf_size
    should_split = ~is_small & F.coalesce(
        2 * F.col("sets") <= F.col("parent_sets"), F.lit(True)
    )

    levels, has_frontier = [], True
    while has_frontier:
        children = frontier.select(
            "node",
            _child_paths(F.col("path")).alias("path"),
            F.col("sets").alias("parent_sets"),
        )
        # Materialize so that adaptive query execution can split skewed paths in the join.
        shared_paths = scratch.materialize(
            children.groupBy("path")
            .agg(F.count("*").alias("sets"), F.min("node").alias("neighbour"))
            .where(F.col("sets") > 1)
        )
        # Without the hint, Spark might underestimate the exploded side and broadcast it.
        level, has_frontier = scratch.materialize_counted(
            children.join(shared_paths.hint("merge"), "path"), should_split.cast("int")
        )
        levels.append(level)
        frontier = level.where(should_split).join(signatures, "node")

    members = reduce(DataFrame.unionByName, levels)
    dense_links = members.where(~is_small & ~should_split).select("node", "neighbour")
    return _build_leaf_links(
        members.where(is_small), signatures, min_matches
    ).unionByName(dense_links)
