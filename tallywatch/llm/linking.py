"""Cluster similar sets within candidate groups, verifying every link on the full sets.

A task compares all pairs of sets in a tile and emits only enough links to preserve the connected
components. A small group fits in one tile. A large group is processed in three steps:

1. Prune sets with too many unique elements to be similar to any other set. This eliminates large
   numbers of pages generated from one template in linear time.
2. Randomly assign the remaining sets to tiles in two rounds, replicating the most representative
   set to every tile of one round. This connects large numbers of near duplicates in linear time.
3. Split the sets still outside the largest cluster into blocks, and compare each block with every
   other block in the group. No link is missed, and the largest cluster needs no self-join.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from math import sqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.frames import join_lookup
from tallywatch.llm.tasks import list_array, sliced_udf
from tallywatch.operators.components import connected_components
from tallywatch.operators.skew import repartition_by_keys, get_shuffle_partition_count
from tallywatch.sources.scratch import Scratch

ToSet = Callable[[pa.Scalar], np.ndarray]

_BLOCK_ELEMENTS = 1_000_000
_COLUMN_BATCH_SIZE = 4_096
# Maximum factor by which blocks are subdivided when there are too few tiles to keep all tasks busy.
_MAX_GRANULARITY = 8
_LINKS_PER_BATCH = 10_000


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its component, given edges (`left`, `right`)."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        unmerged = labels[left] != labels[right]
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
    return labels


def _intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_ids = np.repeat(np.arange(len(sets), dtype=np.int32), list(map(len, sets)))[
        order
    ]
    is_duplicate = np.append(False, np.diff(elements[order]) == 0)
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    sizes = np.zeros((len(sets), len(sets)), np.int64)
    for offset in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        start, end = np.searchsorted(columns, [offset, offset + _COLUMN_BATCH_SIZE])
        incidence = np.zeros((len(sets), columns[end - 1] - offset + 1), np.float32)
        incidence[set_ids[start:end], columns[start:end] - offset] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes


def _tile_links(
    rows: Iterator[tuple], to_set: ToSet, least: Fraction
) -> Iterator[tuple]:
    ids, sets = zip(*((node, to_set(content)) for _, node, content in rows))
    sizes = np.array(list(map(len, sets)))
    overlap = _intersection_sizes(sets)
    is_similar = (
        overlap * least.denominator
        >= (sizes + sizes[:, None] - overlap) * least.numerator
    )
    labels = label_components(len(ids), *np.nonzero(np.triu(is_similar, 1)))
    return ((ids[i], ids[label]) for i, label in enumerate(labels) if label != i)


def _partition_links(
    batches: Iterator[pa.RecordBatch], to_set: ToSet, least: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the links for a partition sorted by tile, holding one tile in memory at a time."""
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["tile"].to_pylist(), batch["node"].to_pylist(), batch["content"]
        )
    )
    tiles = groupby(rows, itemgetter(0))
    links = (link for _, tile in tiles for link in _tile_links(tile, to_set, least))
    while link_batch := list(islice(links, _LINKS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*link_batch))), names=["node", "neighbour"]
        )


def _assign_tiles(members_df: DataFrame, tiles: Column) -> DataFrame:
    """Explode `tiles` into (`tile`, `node`) rows, with tile keys scoped to each member's group."""
    exploded_df = members_df.select("group", "node", F.explode(tiles).alias("tile"))
    return exploded_df.select(F.xxhash64("group", "tile").alias("tile"), "node")


def _clamp_granularity(granularity: float) -> int:
    return max(1, min(int(granularity), _MAX_GRANULARITY))


def as_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a fraction (0.8 to 4/5) so rounding cannot drop boundary matches."""
    return Fraction(threshold).limit_denominator(1_000_000)


@dataclass(frozen=True)
class JaccardLinker:
    """Links sets whose Jaccard similarity is at least `threshold`.

    `to_set` must convert a row's `content` to a non-empty array of distinct elements.
    A block holds about `block_size` sets, or fewer if they total over a million elements.
    """

    to_set: ToSet
    threshold: float
    block_size: int = 512

    def _compare(self, assignments_df: DataFrame, contents_df: DataFrame) -> DataFrame:
        """Shuffle each node's content to its assigned tiles and find links within each tile.

        Members are sorted so that a retried task emits the same links as the failed attempt. The
        merge hint stops Spark from broadcasting the assignments, whose size it cannot estimate.
        """
        find_links = partial(
            _partition_links, to_set=self.to_set, least=as_fraction(self.threshold)
        )
        return (
            repartition_by_keys(
                assignments_df.join(contents_df.hint("merge"), "node"), "tile"
            )
            .sortWithinPartitions("tile", "node")
            .mapInArrow(find_links, "node long, neighbour long")
        )

    def _linkable(
        self, members_df: DataFrame, contents_df: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Prune members that cannot reach the similarity threshold.

        Adds `centre`, the member of each group with the fewest unique elements.
        """
        to_set = self.to_set
        threshold = as_fraction(self.threshold)

        def to_lists(batch: pa.Array) -> pa.Array:
            return list_array([to_set(content).view(np.int64) for content in batch])

        unique_counts_df = (
            members_df.join(contents_df, "node")
            .withColumn(
                "elements",
                sliced_udf(lambda: to_lists, "array<long>")(F.col("content")),
            )
            .select("group", "node", F.explode("elements").alias("element"))
            .groupBy("group", "element")
            .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
            .where(F.col("holders") == 1)
            .groupBy("group", "node")
            .agg(F.count("*").alias("own"))
        )
        member_stats_df = scratch.materialize(
            members_df.join(unique_counts_df, ["group", "node"], "left").fillna(
                {"own": 0}
            )
        )
        group_stats_df = member_stats_df.groupBy("group").agg(
            F.min("size").alias("least_size"),
            F.min("own").alias("least_own"),
            F.min(F.struct("own", "size", "node"))["node"].alias("centre"),
        )
        max_overlap = F.col("size") - F.col("own")
        min_union = F.col("size") + F.greatest(
            "least_own", F.col("least_size") - max_overlap
        )
        return (
            join_lookup(member_stats_df, group_stats_df, "group", scratch)
            .where(
                max_overlap * threshold.denominator >= min_union * threshold.numerator
            )
            .select(*members_df.columns, "centre")
        )

    def _remaining_links(
        self,
        members_df: DataFrame,
        clusters_df: DataFrame,
        contents_df: DataFrame,
        scratch: Scratch,
    ) -> DataFrame:
        """Compare the sets outside each large group's largest cluster with the entire group."""
        members_df = scratch.materialize(
            members_df.join(clusters_df, "node", "left").select(
                "group", "node", "load", F.coalesce("label", "node").alias("label")
            )
        )
        plans_df, tile_count = scratch.materialize_counted(
            members_df.groupBy("group", "label")
            .agg(F.sum("load").alias("load"))
            .groupBy("group")
            .agg(
                F.max(F.struct("load", "label"))["label"].alias("largest"),
                F.max("load").alias("inner"),
                (F.sum("load") - F.max("load")).alias("outer"),
            )
            .where(F.col("outer") > 0),
            F.ceil("outer") * (F.ceil("outer") + F.ceil("inner")),
        )
        granularity = _clamp_granularity(
            sqrt(
                get_shuffle_partition_count(members_df.sparkSession)
                / max(tile_count, 1)
            )
        )
        n_inner, n_outer = (
            F.ceil(F.col(load_col) * granularity) for load_col in ("inner", "outer")
        )
        in_largest = F.col("label") == F.col("largest")
        node_hash = F.xxhash64("node")
        block = F.when(in_largest, n_outer + F.pmod(node_hash, n_inner)).otherwise(
            F.pmod(node_hash, n_outer)
        )
        paired_blocks = F.sequence(
            F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
        )
        tiles = F.transform(
            paired_blocks, lambda other: F.sort_array(F.array(block, other))
        )
        return self._compare(
            _assign_tiles(join_lookup(members_df, plans_df, "group", scratch), tiles),
            contents_df,
        )

    def classes(
        self, members_df: DataFrame, contents_df: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return each linked `node` with its cluster `label`, the id of a node in that cluster.

        `members_df` has a `group`, `node` and set `size` for each candidate, and `contents_df` has
        the `content` of each `node`. Two nodes can be linked only if they share a group.
        """
        load = F.greatest(F.lit(1 / self.block_size), F.col("size") / _BLOCK_ELEMENTS)
        members_df = members_df.select(
            "group", "node", "size", F.least(load, F.lit(1.0)).alias("load")
        )
        block_counts_df = members_df.groupBy("group").agg(
            F.ceil(F.sum("load")).alias("blocks")
        )
        members_df, large_member_count = scratch.materialize_counted(
            join_lookup(
                members_df,
                block_counts_df.where(F.col("blocks") > 1),
                "group",
                scratch,
                "left",
            ),
            F.col("blocks").isNotNull().cast("int"),
        )
        small_assignments_df = _assign_tiles(
            members_df.where(F.col("blocks").isNull()), F.lit([0])
        )
        if not large_member_count:
            return connected_components(
                self._compare(small_assignments_df, contents_df), scratch
            )

        large_groups_df = self._linkable(
            members_df.dropna(subset="blocks"), contents_df, scratch
        )
        tasks_per_block = (
            get_shuffle_partition_count(members_df.sparkSession)
            * self.block_size
            / large_member_count
        )
        n_blocks = F.col("blocks") * _clamp_granularity(tasks_per_block)
        random_tiles = (
            salt * n_blocks + F.pmod(F.xxhash64("node", F.lit(salt)), n_blocks)
            for salt in (0, 1)
        )
        tiles = F.when(
            F.col("node") == F.col("centre"), F.sequence(F.lit(0), n_blocks - 1)
        )
        assignments_df = small_assignments_df.union(
            _assign_tiles(large_groups_df, tiles.otherwise(F.array(*random_tiles)))
        )
        clusters_df = scratch.materialize(
            connected_components(self._compare(assignments_df, contents_df), scratch)
        )
        remaining_links_df = self._remaining_links(
            large_groups_df, clusters_df, contents_df, scratch
        )
        return connected_components(
            remaining_links_df.union(clusters_df.select("node", "label")), scratch
        )


def deduplicate_sets(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate rows with a positive `size` by `set_digest`, so each set is processed once.

    Each output row has a generated `node` id, a row count in `copies`, and the `first` input row
    ordered by `doc_id` (nulls last), then `row_key`. Extra `columns` must depend only on the set.
    Materialize the result to keep the generated ids stable.
    """
    first_row = F.min(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    )
    passthrough_cols = (F.first(name).alias(name) for name in ("size", *columns))
    return (
        df.where(F.col("size") > 0)
        .groupBy("set_digest")
        .agg(first_row.alias("first"), F.count("*").alias("copies"), *passthrough_cols)
        .withColumn("node", F.monotonically_increasing_id())
    )


def with_representatives(
    df: DataFrame, sets_df: DataFrame, clusters_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add `component_id` and `leader_key`, the id and key of the first row in each cluster."""
    duplicates_df = scratch.materialize(
        sets_df.join(clusters_df, "node", "left")
        .where(F.col("label").isNotNull() | (F.col("copies") > 1))
        .select("set_digest", "first", F.coalesce("label", "node").alias("label"))
    )
    # Materialize so that adaptive query execution can split a skewed cluster in the join.
    first_rows_df = scratch.materialize(
        duplicates_df.groupBy("label").agg(F.min("first").alias("leader"))
    )
    representatives_df = duplicates_df.join(first_rows_df, "label").select(
        "set_digest", "leader"
    )
    return df.join(representatives_df, "set_digest", "left").select(
        *df.columns,
        F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
        F.coalesce("leader.row_key", "row_key").alias("leader_key"),
    )
