"""Document fingerprints that capture the main text and ignore page boilerplate.

Based on Theobald, Siddharth and Paepcke, "SpotSigs: robust and efficient near duplicate detection
in large web collections" (2008). A signature is a common anchor word and the chain of content words
after it. Menus and adverts contain few anchor words, so they produce few signatures.
"""

import base64
import string
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.llm.frames import digest, let, join_lookup, sanitize_text
from tallywatch.llm.linking import (
    JaccardLinker,
    as_fraction,
    deduplicate_sets,
    with_representatives,
)
from tallywatch.llm.stop_words import STOP_WORDS
from tallywatch.llm.tasks import extend_hashes, word_hashes
from tallywatch.sources.scratch import Scratch

# Articles, forms of "to be" and the most common connectives in English, French, German and Spanish.
ANCHORS = frozenset("""a an and are is of that the to was
    de des est et la le les un une
    das den der die ein eine ist und von
    el es las los que una y""".split())

_SIGNATURE_BYTES, _SIGNATURE_CHARACTERS = 6, 8
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class SpotRules:
    """Settings for spot signature extraction.

    A chain takes every `distance`th word after its anchor, skipping anchors and stop words.
    """

    chain_length: int = 2
    distance: int = 1
    anchors: frozenset[str] = ANCHORS
    stop_words: frozenset[str] = STOP_WORDS


class _SpotSignatureExtractor:
    def __init__(self, rules: SpotRules):
        self._rules = rules
        common_words = sorted(rules.anchors | rules.stop_words)
        hashes = word_hashes([word.encode() for word in common_words])
        order = np.argsort(hashes)
        self._common = hashes[order]
        self._anchors = np.array([word in rules.anchors for word in common_words])[
            order
        ]

    def _signatures(self, text: str) -> np.ndarray:
        data = text.lower().encode()
        words = word_hashes(
            data.translate(_PUNCTUATION_TO_SPACE).split() or data.split()
        )
        lookup_indices = np.searchsorted(self._common[:-1], words)
        is_content = self._common[lookup_indices] != words
        is_anchor = ~is_content & self._anchors[lookup_indices]
        is_anchor[: 1 if is_anchor.any() else None] = True

        rules = self._rules
        padding = np.zeros(rules.chain_length * rules.distance, np.uint64)
        content = np.concatenate([words[is_content], padding])
        signatures = words[is_anchor]
        offsets = np.cumsum(is_content)[is_anchor]
        for step in range(1, rules.chain_length + 1):
            signatures = extend_hashes(
                signatures, content[offsets + step * rules.distance - 1]
            )
        return np.unique(signatures >> np.uint64(64 - 8 * _SIGNATURE_BYTES))

    def fingerprint(self, text: str) -> bytes:
        signature_bytes = (
            self._signatures(text).astype("<u8").view(np.uint8).reshape(-1, 8)
        )
        return base64.b64encode(signature_bytes[:, :_SIGNATURE_BYTES].tobytes())


def fingerprint(text_col: str = "text", rules: SpotRules = SpotRules()) -> Column:
    """Encode all distinct signatures of a text in a fixed order, as 8 base64 characters each.

    Case is ignored, as is ASCII punctuation unless the text contains nothing else. The first word
    is always an anchor; if the text has no anchors, every word is treated as one. Chains are
    truncated at the end of the text. As a result, only null or blank texts have empty fingerprints.
    """
    extractor = _SpotSignatureExtractor(rules)

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (extractor.fingerprint(text.as_py()) for text in texts), pa.string()
        )

    # Unlike sliced UDFs, multiple calls to this UDF in one projection share a Python worker.
    return F.arrow_udf(compute_fingerprints, "string")(sanitize_text(text_col))


def _split_signatures(fingerprints: Column | str) -> Column:
    return F.regexp_extract_all(fingerprints, F.lit(f".{{{_SIGNATURE_CHARACTERS}}}"), 0)


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty."""
    total_size = (F.octet_length(left) + F.octet_length(right)) / _SIGNATURE_CHARACTERS
    overlap = F.size(
        F.array_intersect(_split_signatures(left), _split_signatures(right))
    )
    ratio = let(
        F.array(overlap, total_size),
        lambda sizes: F.try_divide(sizes[0], sizes[1] - sizes[0]),
    )
    return F.when(total_size == 0, 1.0).otherwise(ratio)


def _candidate_groups(
    sets_df: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Build candidate groups with two exact filters, so that every similar pair shares a group.

    Length filter: similar sets have similar sizes, so they fall in the same or adjacent buckets.
    Prefix filter: similar sets share one of their rarest signatures, so only those are indexed.
    """
    min_similarity = as_fraction(threshold)
    postings_df = sets_df.select(
        "node", "size", F.explode(_split_signatures("content")).alias("signature")
    )
    frequencies_df = postings_df.groupBy("signature").count().where(F.col("count") > 1)
    # Rank by descending frequency so that signatures unique to one set can be omitted.
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "signature")
    in_prefix = (
        F.col("place") * min_similarity.denominator
        >= F.col("size") * min_similarity.numerator
    )
    length_bucket = F.floor(F.log("size") / (0.001 - log(threshold)))
    index_df = scratch.materialize(
        join_lookup(postings_df, frequencies_df, "signature", scratch)
        .withColumn("place", F.row_number().over(frequency_window).cast("long"))
        .where(in_prefix)
        .withColumn("partition", F.explode(F.array(length_bucket, length_bucket + 1)))
        .select(F.xxhash64("partition", "signature").alias("group"), "node", "size")
    )
    # Near duplicates share many rare signatures, so deduplicate groups with identical members.
    distinct_groups_df = (
        index_df.groupBy("group")
        .agg(F.count("*").alias("sets"), F.bit_xor(F.xxhash64("node")).alias("members"))
        .where(F.col("sets") > 1)
        .groupBy("sets", "members")
        .agg(F.min("group").alias("group"))
    )
    return join_lookup(index_df, distinct_groups_df.select("group"), "group", scratch)


def match_fingerprints(
    docs_df: DataFrame,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    fingerprint_col: str = "fingerprint",
) -> DataFrame:
    """Return `doc_id`, `n_signatures` and `component_id` for each document.

    Documents are linked if the `jaccard_similarity` of their fingerprints is at least `threshold`;
    no such link is missed. `component_id` is the smallest id in the connected component, with nulls
    last. A null or empty fingerprint is never linked. Duplicate rows are preserved.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    content = sanitize_text(fingerprint_col)
    size = (F.octet_length(content) / _SIGNATURE_CHARACTERS).cast("long")
    keyed_df = docs_df.select(
        id_col, digest(id_col, content), digest(content), size, content
    )
    linker = JaccardLinker(
        lambda value: np.frombuffer(value.as_buffer(), np.uint64), threshold
    )
    with Scratch(docs_df.sparkSession) as scratch:
        fingerprints_df = scratch.materialize(
            keyed_df.toDF("doc_id", "row_key", "set_digest", "size", "content")
        )
        sets_df = scratch.materialize(deduplicate_sets(fingerprints_df, "content"))
        groups_df = _candidate_groups(sets_df, threshold, scratch)
        clusters_df = linker.classes(
            groups_df, sets_df.select("node", "content"), scratch
        )
        labelled_df = with_representatives(
            fingerprints_df.drop("content"), sets_df, clusters_df, scratch
        )
        return Scratch(docs_df.sparkSession).materialize(
            labelled_df.select(
                "doc_id", F.col("size").alias("n_signatures"), "component_id"
            )
        )
