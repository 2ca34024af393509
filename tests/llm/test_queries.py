"""Check the built-in queries against independent reference results on the sample tables."""

import html
import re
import zlib
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallywatch.llm import queries
from tallywatch.llm.__main__ import main
from tallywatch.llm.byte_bpe import read_ranks
from tests.helpers import assert_rows
from tests.llm.corpus import make_documents_from_texts
from tests.llm.test_byte_bpe import make_reference_encoder


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(sample_dir) -> dict[int, dict]:
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.mark.parametrize(
    "name", ["near_duplicates", "nearest_vectors", "texts_without_boilerplate"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.cross_check_sql(name))
        actual = getattr(queries, name)(spark, sample_dir)
        assert actual.columns == expected.columns
        assert_rows(actual, expected.fetchall())


def test_secret_assignment_span_starts_at_keyword(spark, tmp_path):
    # These credentials are fake. The second is too short without its keyword.
    text = '😀 Token = "0123456789abcdef" password=elevenchars'
    make_documents_from_texts(spark, [text]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    (row,) = queries.secret_spans(spark, str(tmp_path)).collect()
    spans = "assign:2:27,hex:11:27"
    assert row[:6] == (0, 1, 0, 1, sha256_hex(spans), spans)


def test_page_texts_match_article_content(spark, sample_dir):
    def extract_expected_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        block_texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, block_texts))

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [
        (p["page_id"], p["url"], text := extract_expected_text(p["html"]), len(text))
        for p in pages
    ]
    assert_rows(queries.page_texts(spark, sample_dir), expected)


def test_token_counts(spark, sample_dir, docs):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER))
    rows = queries.token_counts(spark, sample_dir).collect()
    assert len(rows) == len(docs) and any(row.over_limit for row in rows)
    for row in rows:
        text = docs[row.doc_id]["text"]
        count = len(tokenizer.encode(text))
        assert row[1:4] == (len(text.encode()), count, count > 2048)
        if row.over_limit:
            prefix, longer_prefix = (
                text[: row.chars_within_limit + offset] for offset in (0, 1)
            )
            assert (
                len(tokenizer.encode(prefix))
                <= 2048
                < len(tokenizer.encode(longer_prefix))
            )


def test_token_round_trips(spark, sample_dir, docs):
    encode = make_reference_encoder(
        read_ranks(queries.tokenizer_file(queries.BYTE_RANKS))
    )
    expected = [
        (
            doc_id,
            len(ids := encode(doc["text"])),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(doc["text"]),
        )
        for doc_id, doc in docs.items()
    ]
    assert_rows(queries.token_round_trips(spark, sample_dir), expected)


def test_source_mix_returns_about_one_epoch_of_unchanged_documents(
    spark, sample_dir, docs
):
    rows = queries.source_mix(spark, sample_dir).drop("copy", "shuffle_key").collect()
    assert len(rows) == pytest.approx(len(docs), rel=0.1)
    assert all(row.asDict() == docs[row.doc_id] for row in rows)


def test_language_prediction_accuracy_on_held_out_documents(spark, sample_dir, docs):
    rows = queries.language_predictions(spark, sample_dir).collect()
    assert len(rows) == len(docs) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_cli_writes_duplicate_clusters(spark, sample_dir, docs, tmp_path):
    main(["similar_fingerprints", sample_dir, str(tmp_path / "out")])
    rows = pq.read_table(tmp_path / "out").to_pylist()
    assignments = {(docs[row["doc_id"]]["text"], row["component_id"]) for row in rows}
    assert len(rows) == len(docs) and len(assignments) == len(
        {doc["text"] for doc in docs.values()}
    )
    assert (
        0.9 * len(assignments)
        < len({row["component_id"] for row in rows})
        < len(assignments)
    )
