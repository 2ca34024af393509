"""Queries that run each corpus operator with production settings on a directory of tables.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url,
html) and `embeddings` (vec_id, embedding), each stored as `<name>.parquet`. Tokenizer files are
loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

import os
from dataclasses import replace
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.llm.block_search import quantize, top_k_search
from tallywatch.llm.byte_bpe import decode_tokens, encode_texts
from tallywatch.llm.frames import sanitize_text
from tallywatch.llm.html_text import extract_main_text
from tallywatch.llm.language import identify_language, train_language_model
from tallywatch.llm.line_dedup import remove_boilerplate_lines
from tallywatch.llm.mixing import mix_sources
from tallywatch.llm.near_duplicates import SimilarityConfig, near_duplicate_classes
from tallywatch.llm.secret_scan import (
    BASE_DETECTORS,
    EXAMPLE,
    LIVE,
    SPECULATIVE_DETECTORS,
    scan_secrets,
)
from tallywatch.llm.spot_signatures import fingerprint, match_fingerprints
from tallywatch.llm.token_counts import count_tokens, longest_prefix_within

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def cross_check_sql(name: str) -> str:
    """Load a query's brute-force DuckDB reference SQL. Not every query has one."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate secrets in each document, using `source` as the owner and `doc_id` as the repository.

    The span of an assignment is its whole match, from the keyword to the end of the value.
    """
    docs_df = read_table(spark, data_dir, "documents")
    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    whole_match_detectors = [
        replace(detector, whole_match=True) for detector in BASE_DETECTORS
    ]
    detectors = [*whole_match_detectors, *SPECULATIVE_DETECTORS]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column | str) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(
        docs_df, owner="source", repository="doc_id", detectors=detectors
    ).select(
        "doc_id",
        *(
            F.size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
        format_spans(filter_secrets("verdict", LIVE)).alias("live_spans"),
        format_spans(filter_secrets("verdict", EXAMPLE)).alias("example_spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and the characters that fit in a 2,048-token context window."""
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "text", sanitize_text("text")
    )
    return count_tokens(docs_df, tokenizer_file(WORD_TOKENIZER, tokenizer_dir)).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.col("n_tokens").cast("long"),
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        longest_prefix_within(CONTEXT_TOKENS).cast("long").alias("chars_within_limit"),
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    ranks_path = tokenizer_file(BYTE_RANKS, tokenizer_dir)
    encoded_df = encode_texts(read_table(spark, data_dir, "documents"), ranks_path)
    decimal_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decode_tokens(encoded_df, ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% `held_out` split."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = train_language_model(docs_df.where(~F.col("held_out")))
    return identify_language(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles."""
    docs_df = read_table(spark, data_dir, "documents")
    return near_duplicate_classes(docs_df, SimilarityConfig(shingle_words=4))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five matches for every 50th embedding, after quantizing to steps of 1/256."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_k_search(vectors_df.where(F.col("vec_id") % 50 == 0), vectors_df, k=5)


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share most of their spot signatures."""
    docs_df = read_table(spark, data_dir, "documents")
    return match_fingerprints(docs_df.withColumn("fingerprint", fingerprint()))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    cleaned_df = remove_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))
