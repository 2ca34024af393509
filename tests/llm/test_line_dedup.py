from tallywatch.llm.line_dedup import remove_boilerplate_lines
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_from_texts,
    with_clashing_columns,
)


def test_removes_lines_by_distinct_site_count_not_occurrence_count(spark):
    cases = [
        (1, "own\nshared\n\ntwo sites\n shared\r", "a", "own\n\ntwo sites", 2),
        (2, "shared\ntwo sites\n\n", "b", "two sites\n\n", 1),
        (2, "Shared\n\nshared", "b", "Shared\n", 1),
        (None, "shared", None, "", 1),
        (None, "shared", None, "", 1),
        *[(3, "two sites", "a", "two sites", 0)] * 50,
        (4, "shared\nkept\n" * 100_000, "a", "kept\n" * 100_000, 100_000),
        *[(5, text, "a", text, 0) for text in EDGE_CASE_TEXTS],
    ]
    rows = [(doc_id, text, None, site) for doc_id, text, site, _, _ in cases]
    docs = with_clashing_columns(documents(spark, rows))
    cleaned = remove_boilerplate_lines(docs, min_sites=3)
    assert cleaned.columns == docs.columns
    assert_rows(
        cleaned.select("doc_id", "text", "lines_removed"),
        [(doc_id, text, lines_removed) for doc_id, _, _, text, lines_removed in cases],
    )


def test_threshold_is_exact_with_low_precision_sketches(spark, large_scale_joins):
    site_counts = [1, 20, *range(190, 210), 400, 600]

    def make_page(site_index: int, upper_bound: int) -> str:
        return "\n".join(
            f"on {count} sites"
            for count in site_counts
            if site_index < count < upper_bound
        )

    docs = documents(
        spark, [(n, make_page(n, 1_000), None, f"site{n}") for n in range(600)]
    )
    cleaned = remove_boilerplate_lines(docs, min_sites=200, precision=7)
    assert_rows(
        cleaned.select("doc_id", "text"), [(n, make_page(n, 200)) for n in range(600)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_boilerplate_lines(make_documents_from_texts(spark, [])).collect() == []
    )
