import random
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pytest

from tallywatch.llm.chosen_path import NUM_TOKENS, minwise_tokens, plan_forest
from tallywatch.llm.linking import JaccardLinker
from tallywatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    cluster_by_brute_force,
    documents,
    random_words,
    make_documents_from_texts,
    with_clashing_columns,
)


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words}


def expected_clusters(texts: list) -> list[tuple]:
    shingle_sets = dict(enumerate(map(shingles, texts)))
    clusters = cluster_by_brute_force(shingle_sets, Fraction(4, 5))
    return [
        (n, len(shingle_sets[n]), component_id, n == component_id)
        for n, component_id in clusters.items()
    ]


def apply_random_edits(rng: random.Random, words: list[str], num_edits: int) -> str:
    replacements = dict(
        zip(rng.sample(range(len(words)), num_edits), random_words(rng, num_edits))
    )
    return " ".join(replacements.get(n, word) for n, word in enumerate(words))


def test_clusters_match_brute_force_for_threshold_pairs_chains_and_edge_cases(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É b",
        "é b",
        "a\u00a0b",
        "a\x0bb",
        "a b",
    ]
    for _ in range(100):
        # Sharing 40 of 50 shingles exactly meets the Jaccard threshold; 39 falls below it.
        at_threshold = random_words(rng, 54)
        below_threshold = random_words(rng, 54)
        texts += map(
            " ".join,
            (at_threshold, at_threshold[:44], below_threshold, below_threshold[:43]),
        )
    chain = random_words(rng, 400)
    long_text = random_words(rng, 20_000)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += map(" ".join, (long_text, long_text[3_000:], long_text[:12_000] + chain))
    rng.shuffle(texts)
    docs = with_clashing_columns(make_documents_from_texts(spark, texts))
    assert_rows(near_duplicate_classes(docs), expected_clusters(texts))


def test_splitting_skewed_groups_preserves_clusters(spark, large_scale_joins):
    rng = random.Random(2)
    base_words = random_words(rng, 150)
    shared_prefix = random_words(rng, 60)
    texts = [
        apply_random_edits(rng, base_words, rng.randrange(8)) for _ in range(250)
    ] + [" ".join(base_words)] * 100
    prefixed_docs = [shared_prefix + random_words(rng, 35) for _ in range(150)]
    texts += [
        apply_random_edits(rng, words, num_edits)
        for words in prefixed_docs
        for num_edits in (0, 1)
    ]
    rng.shuffle(texts)
    clusters = near_duplicate_classes(
        make_documents_from_texts(spark, texts), SimilarityConfig(leaf_size=16)
    )
    assert_rows(clusters, expected_clusters(texts))


def test_comparisons_scale_linearly_for_templated_pages_and_near_duplicates(spark):
    rng = random.Random(5)
    original_compare = JaccardLinker._compare
    candidate_counts = []
    template = random_words(rng, 104)
    original = random_words(rng, 104)
    # Pairs in each group share 100 of 130 shingles, but only the second group's base text is in the input.
    word_lists = [
        prefix + random_words(rng, 15)
        for prefix in (template, original)
        for _ in range(1_000)
    ]

    def count_and_compare(linker, candidates, contents):
        candidate_counts.append(candidates.count())
        return original_compare(linker, candidates, contents)

    with patch.object(JaccardLinker, "_compare", count_and_compare):
        docs = make_documents_from_texts(spark, map(" ".join, [*word_lists, original]))
        clusters = near_duplicate_classes(docs, SimilarityConfig(leaf_size=50))
    assert_rows(
        clusters.select("doc_id", "component_id"),
        [(n, min(n, 1_000)) for n in range(2_001)],
    )
    assert sum(candidate_counts) < 3 * 1_000


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    rng = random.Random(3)
    a, b, c, d = (random_words(rng, 100) for _ in range(4))
    expected = [
        (1, " ".join(a)),
        (1, " ".join(b)),
        (5, " ".join(c)),
        (None, " ".join(d)),
    ]
    expected += [(6, None), (7, None), (8, "")]
    duplicates = [
        (2, apply_random_edits(rng, a, 1)),
        expected[1],
        (None, " ".join(c).upper()),
        expected[3],
    ]
    docs = with_clashing_columns(documents(spark, duplicates + expected))
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_rows(result.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(make_documents_from_texts(spark, [])).collect() == []


def test_minwise_token_matches_have_binomial_mean_and_variance():
    rng = np.random.default_rng(4)
    match_counts = []
    for union in rng.integers(0, 2**64, (1_000, 100), np.uint64):
        left, right = (
            np.frombuffer(minwise_tokens(x), "<u2") for x in (union[10:], union[:90])
        )
        match_counts.append((left == right).sum())
    assert np.mean(match_counts) == pytest.approx(0.8 * NUM_TOKENS, abs=0.5)
    assert np.var(match_counts) == pytest.approx(0.8 * 0.2 * NUM_TOKENS, rel=0.15)


def test_higher_recall_requires_more_trees_and_lower_cutoff():
    (low_recall_trees, low_recall_cutoff), (high_recall_trees, high_recall_cutoff) = (
        plan_forest(0.8, 0.9),
        plan_forest(0.8, 0.9999),
    )
    assert (
        low_recall_trees < high_recall_trees and low_recall_cutoff > high_recall_cutoff
    )
    with pytest.raises(ValueError, match="out of reach"):
        plan_forest(0.1, 0.9999)
