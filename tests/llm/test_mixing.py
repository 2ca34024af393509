import math
from collections import Counter

import pytest

from tallywatch.llm.mixing import mix_sources
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_from_texts,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Three sources with 9,000, 2,000 and 1,000 documents (90,000, 40,000 and 10,000 bytes)."""
    doc_specs = [("web", 10)] * 9_000 + [("books", 20)] * 2_000 + [(None, 10)] * 1_000
    return documents(
        spark,
        [(n, "x" * size, None, source) for n, (source, size) in enumerate(doc_specs)],
    )


def bytes_by_source(df) -> dict:
    return dict(df.groupBy("source").sum("n_chars").collect())


def test_source_sizes_scale_with_weights_and_epochs(skewed, large_scale_joins):
    mixed = mix_sources(skewed, {"web": 1, None: 3, "absent": 5}, epochs=2)
    assert bytes_by_source(mixed) == pytest.approx(
        {"web": 70_000, None: 210_000}, rel=0.04
    )


def test_weights_default_to_square_root_of_source_size(skewed):
    expected = {"web": 70_000, "books": 46_667, None: 23_333}
    assert bytes_by_source(mix_sources(skewed)) == pytest.approx(expected, rel=0.06)


def test_copy_counts_are_poisson_distributed(skewed):
    rows = mix_sources(skewed.where("source = 'web'"), epochs=1.5).collect()
    copy_counts = Counter(row.doc_id for row in rows)
    observed = Counter(copy_counts[doc_id] for doc_id in range(9_000))
    for count in range(7):
        expected = 9_000 * math.exp(-1.5) * 1.5**count / math.factorial(count)
        assert abs(observed[count] - expected) < 4 * math.sqrt(expected)
    assert {(row.doc_id, row["copy"]) for row in rows} == {
        (doc_id, copy) for doc_id, count in copy_counts.items() for copy in range(count)
    }


def test_handles_poisson_underflow_at_high_sampling_rate(spark):
    assert mix_sources(
        make_documents_from_texts(spark, ["only"]), epochs=50_000
    ).count() == pytest.approx(50_000, 0.02)


def test_order_is_shuffled_and_depends_only_on_seed(skewed):
    def collect_mixed_ids(docs, seed):
        return [row.doc_id for row in mix_sources(docs, seed=seed).collect()]

    doc_ids = collect_mixed_ids(skewed, 1)
    assert (
        doc_ids
        == collect_mixed_ids(skewed.repartition(5), 1)
        != collect_mixed_ids(skewed, 2)
    )
    num_ascending_pairs = sum(a < b for a, b in zip(doc_ids, doc_ids[1:]))
    assert num_ascending_pairs / len(doc_ids) == pytest.approx(0.5, abs=0.02)
    assert sum(a == b for a, b in zip(doc_ids, doc_ids[1:])) < 10


def test_edge_case_rows_are_copied_unchanged(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "x" * 1_000_000]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    mixed = mix_sources(docs, epochs=20)
    assert mixed.columns == [*docs.columns, "shuffle_key"]
    copy_counts = Counter(mixed.select("doc_id", "text").collect())
    assert set(copy_counts) == set(rows) and copy_counts[None, "twice"] % 2 == 0
    assert (
        mix_sources(docs.limit(0)).collect()
        == mix_sources(docs, {"absent": 1}).collect()
        == []
    )


@pytest.mark.parametrize("weights", [{}, {"web": 0}, {"web": 2, "books": -1}])
def test_rejects_invalid_weights(skewed, weights):
    with pytest.raises(ValueError, match="weight"):
        mix_sources(skewed, weights)
