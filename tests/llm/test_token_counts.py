import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallywatch.llm.queries import WORD_TOKENIZER, tokenizer_file
from tallywatch.llm.token_counts import (
    PrefixCounter,
    WordEndBpe,
    count_tokens,
    longest_prefix_within,
    tokens_in_prefix,
    truncate_to_budget,
)
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_from_texts,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    *"aelrstvA'' \n.!<|>1éİΣ日😀\u0301\u0323\u0338\u1112\u1161\u11ab\u0f73\u212b\u00a0",
    *(
        "the",
        "tion",
        "ing",
        "'re",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
        "aaaa",
        "!!!!",
    ),
]


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_file(WORD_TOKENIZER)


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(path) -> PrefixCounter:
    return PrefixCounter(WordEndBpe(path))


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
    | st.text(max_size=20)
)
@example(" ".join(filter(None, EDGE_CASE_TEXTS)))
def test_prefix_counts_match_reference_tokenizer(counter, library_count, text):
    expected = [library_count(text[:end]) for end in range(len(text) + 1)]
    assert counter.table(text).tolist() == expected


@settings(max_examples=1000, deadline=None, derandomize=True)
@given(
    st.text(
        "aoαก\u0301\u0302\u0308\u0323\u0340\u0344\u0345\u0e49\u1df6\u1ac1", max_size=16
    )
)
def test_prefix_counts_with_combining_marks(counter, library_count, text):
    expected = [library_count(text[:end]) for end in range(len(text) + 1)]
    assert counter.table(text).tolist() == expected


def test_prefix_counts_with_long_combining_mark_sequence(counter, library_count):
    # Synthetic, deliberately corrupted text.
    text = "a" + "\u0323" * 50_000 + "\u0301\u0308" * 50_000
    end_offsets = [1, 2, 50_001, 50_002, len(text)]
    assert counter.table(text)[end_offsets].tolist() == [
        library_count(text[:end]) for end in end_offsets
    ]


def test_counts_match_reference_for_single_and_doubled_ascii_vocab_words(
    path, counter, library_count
):
    words = {
        token.removesuffix("</w>") for token in Tokenizer.from_file(path).get_vocab()
    }
    for word in filter(str.isascii, words):
        assert counter.table(word * 2)[[len(word), -1]].tolist() == [
            library_count(word),
            library_count(word * 2),
        ]


def test_handles_edge_case_duplicate_and_long_texts(spark, path, library_count):
    texts = [
        *EDGE_CASE_TEXTS,
        "many words " * 100_000,
        "ab" * 100_000,
        "e\u0301" * 20_000,
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs = with_clashing_columns(documents(spark, rows))
    counts_df = count_tokens(docs, path)
    assert counts_df.columns == [*docs.columns, "n_tokens"]
    assert_rows(
        counts_df.select("doc_id", "n_tokens"), [(n, library_count(t)) for n, t in rows]
    )
    assert count_tokens(docs.limit(0), path).collect() == []


def test_token_budget_lookups_use_prefix_count_table(spark, path, library_count):
    text = "Unbelievable results, they're internationalization"
    counts = [library_count(text[:end]) for end in range(len(text) + 1)]
    assert counts != sorted(counts)
    counts_df = count_tokens(make_documents_from_texts(spark, [text]), path)

    budgets = range(max(counts) + 2)
    max_lengths = [
        max(end for end, count in enumerate(counts) if count <= budget)
        for budget in budgets
    ]
    assert (
        list(counts_df.select(*map(longest_prefix_within, budgets)).first())
        == max_lengths
    )
    assert counts_df.select(longest_prefix_within(-1)).first() == (0,)
    prefix_counts = counts_df.select(*map(tokens_in_prefix, (-1, 9, 999))).first()
    assert prefix_counts == (0, counts[9], counts[-1])

    truncated = truncate_to_budget(counts_df, 3).first()
    assert (truncated.text, truncated.n_tokens) == (
        text[: max_lengths[3]],
        library_count(text[: max_lengths[3]]),
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        WordEndBpe(tokenizer_file("byte_bpe_50k.json"))
