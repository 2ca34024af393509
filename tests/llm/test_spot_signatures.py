import random
from fractions import Fraction
from textwrap import wrap

import pytest

from tallywatch.llm.spot_signatures import (
    ANCHORS,
    fingerprint,
    jaccard_similarity,
    match_fingerprints,
)
from tallywatch.llm.stop_words import STOP_WORDS
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    cluster_by_brute_force,
    documents,
    make_documents_from_texts,
    with_clashing_columns,
)


def random_prose(rng: random.Random, num_words: int) -> list[str]:
    return rng.choices(
        ["the", "of", "with"] * 250 + [f"w{n}" for n in range(1_000)], k=num_words
    )


def extract_spot_signatures(words: list[str]) -> set[tuple]:
    return {
        (
            word,
            *[next_word for next_word in words[n + 1 :] if next_word not in STOP_WORDS][
                :2
            ],
        )
        for n, word in enumerate(words)
        if n == 0 or word in ANCHORS or ANCHORS.isdisjoint(words)
    }


def compute_similarities(spark, pairs: list[tuple]) -> list[float]:
    pairs_df = make_df(spark, pairs, "one string, other string")
    fingerprints = pairs_df.withColumns(
        {name: fingerprint(name) for name in pairs_df.columns}
    )
    return [
        row[0]
        for row in fingerprints.select(jaccard_similarity("one", "other")).collect()
    ]


def test_similarity_matches_jaccard_of_spot_signatures(spark):
    rng = random.Random(1)
    originals = [random_prose(rng, size) for size in range(1, 120, 3)]
    pairs = [
        (words, words[: len(words) // 2] + random_prose(rng, 10)) for words in originals
    ]
    expected = [
        len(extract_spot_signatures(a) & extract_spot_signatures(b))
        / len(extract_spot_signatures(a) | extract_spot_signatures(b))
        for a, b in pairs
    ]
    assert (
        compute_similarities(spark, [(" ".join(a), " ".join(b)) for a, b in pairs])
        == expected
    )


def test_fingerprint_ignores_formatting_and_boilerplate_but_detects_content_changes(
    spark,
):
    article = "Town news today: The river rose over the old mill bridge"
    long_text = " ".join(random_prose(random.Random(2), 200_000))
    matching_pairs = [(text, text) for text in EDGE_CASE_TEXTS] + [(None, " ")]
    matching_pairs += [
        (
            article,
            "town news today home login THE river, with rose over the old mill. Imprint",
        )
    ]
    disjoint_pairs = [("one", "two"), ("?!", "..."), ("", "word"), ("日本語", "한국어")]
    *scores, near_duplicate_score = compute_similarities(
        spark,
        [*matching_pairs, *disjoint_pairs, (long_text, f"{long_text} the very end")],
    )
    assert scores == [1] * len(matching_pairs) + [0] * len(disjoint_pairs)
    assert 0.999 < near_duplicate_score < 1


def test_matching_equals_brute_force_across_length_partitions(spark):
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for size in range(10, 400, 10):
        words = random_prose(rng, size)
        texts += [
            " ".join(words[: size * percent // 100]) for percent in (100, 72, 50, 34)
        ]
    docs = with_clashing_columns(make_documents_from_texts(spark, texts)).withColumn(
        "fingerprint", fingerprint()
    )
    signature_sets = {
        row.doc_id: set(wrap(row.fingerprint, 8)) for row in docs.collect()
    }
    clusters = cluster_by_brute_force(signature_sets, Fraction(7, 10))
    assert 40 < len(set(clusters.values())) < 150
    assert_rows(
        match_fingerprints(docs, 0.7),
        [(n, len(signature_sets[n]), clusters[n]) for n in signature_sets],
    )


def test_matching_handles_null_ids_duplicates_and_empty_input(spark):
    rows = [(None, "the end"), (2, "The End"), (2, "The End"), (None, "alone")]
    docs = documents(spark, rows).withColumn("fingerprint", fingerprint())
    assert_rows(
        match_fingerprints(docs), [(None, 1, 2), (2, 1, 2), (2, 1, 2), (None, 1, None)]
    )
    assert match_fingerprints(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        match_fingerprints(docs, 0)
