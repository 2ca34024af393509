"""Detect near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Compute each document's shingle set digest and MinHash tokens in a single pass.
2. Deduplicate documents with identical sets.
3. Generate candidate links with a chosen-path forest over the tokens.
4. Reread only the candidates' texts and verify every link on the full sets.

Shingles are compared as 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallywatch.llm.chosen_path import find_candidate_links, minwise_tokens
from tallywatch.llm.frames import digest, join_lookup, sanitize_text
from tallywatch.llm.linking import JaccardLinker, deduplicate_sets, with_representatives
from tallywatch.llm.tasks import extend_hashes, sliced_udf, word_hashes
from tallywatch.operators.components import connected_components
from tallywatch.sources.scratch import Scratch

_SKETCH_SCHEMA = "struct<size: long, set_digest: binary, tokens: binary>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and search settings for near-duplicate detection.

    A pair exactly at `threshold` is found with probability `recall`, and more similar pairs with
    higher probability. `leaf_size` limits the number of sets that a task compares at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    leaf_size: int = 512

    def shingles(self, text: pa.StringScalar) -> np.ndarray:
        """Return sorted, distinct shingle hashes. Splits on ASCII whitespace and lowercases A-Z."""
        words = word_hashes(text.as_buffer().to_pybytes().lower().split())
        shingle_count = max(len(words) - self.shingle_words + 1, 1)
        hashes = words[:shingle_count]
        for offset in range(1, min(self.shingle_words, len(words))):
            hashes = extend_hashes(hashes, words[offset : offset + shingle_count])
        hashes.sort()
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        sets = list(map(self.shingles, texts))
        fields = [
            pa.array(map(func, sets)) for func in (len, xxh3_128_digest, minwise_tokens)
        ]
        return pa.StructArray.from_arrays(fields, ["size", "set_digest", "tokens"])


def _cluster_documents(
    docs_df: DataFrame, config: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's `doc_id`, `row_key` and set `size` with its cluster representative."""
    texts_df = docs_df.select(
        id_col, digest(id_col, text_col), sanitize_text(text_col)
    ).toDF("doc_id", "row_key", "content")
    sketch = sliced_udf(lambda: config.sketch, _SKETCH_SCHEMA)(F.col("content"))
    with Scratch(docs_df.sparkSession) as scratch:
        sketches_df = scratch.materialize(
            texts_df.withColumn("sketch", sketch).select(
                "doc_id", "row_key", "sketch.*"
            )
        )
        sets_df = scratch.materialize(deduplicate_sets(sketches_df, "tokens"))
        links_df = find_candidate_links(
            sets_df, config.threshold, config.recall, config.leaf_size, scratch
        )
        candidates_df = scratch.materialize(
            sets_df.join(connected_components(links_df, scratch), "node").select(
                F.col("label").alias("group"), "node", "size", "first.row_key"
            )
        )
        contents_df = scratch.materialize(
            join_lookup(
                texts_df, candidates_df.select("row_key", "node"), "row_key", scratch
            )
            .select("node", "content")
            .dropDuplicates(["node"])
        )
        linker = JaccardLinker(config.shingles, config.threshold, config.leaf_size)
        clusters_df = linker.classes(candidates_df, contents_df, scratch)
        labelled_df = with_representatives(
            sketches_df.drop("tokens"), sets_df, clusters_df, scratch
        )
        return Scratch(docs_df.sparkSession).materialize(labelled_df.drop("set_digest"))


def near_duplicate_classes(
    docs_df: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the smallest id in the document's connected component, and `kept` is true if
    that is the document's own id. The similarity threshold is inclusive. A text with fewer words
    than a shingle has one shingle; a null or blank text has none and is never linked. Texts are
    never truncated. Duplicate rows are preserved. Null ids sort last, so `component_id` is null
    only if every id in the cluster is null.
    """
    return _cluster_documents(docs_df, config, id_col, text_col).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `near_duplicate_classes` cluster, unchanged.

    Rows with the same id and text are deduplicated.
    """
    representatives_df = _cluster_documents(docs_df, config, id_col, text_col).where(
        F.col("row_key") == F.col("leader_key")
    )
    return (
        docs_df.select(
            digest(id_col, text_col).alias("row_key"), F.struct("*").alias("row")
        )
        .dropDuplicates(["row_key"])
        .join(representatives_df.select("row_key").distinct(), "row_key")
        .select("row.*")
    )
