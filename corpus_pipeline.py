"""Pipeline that cleans, deduplicates, mixes and tokenizes raw documents.

Each stage takes a SparkSession, the previous stage's output, and the input data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.llm.byte_bpe import decode_tokens, encode_texts
from tallywatch.llm.language import filter_by_language_score, train_language_model
from tallywatch.llm.line_dedup import remove_boilerplate_lines
from tallywatch.llm.mixing import mix_sources
from tallywatch.llm.near_duplicates import drop_near_duplicates
from tallywatch.llm.queries import BYTE_RANKS, read_table, tokenizer_file
from tallywatch.sources.scratch import Scratch, materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by language identification score.

    The model is trained on all labelled documents. Documents are dropped if their text is null,
    contains no letters, or does not score above 0.65 for any language.
    """
    return filter_by_language_score(docs, train_language_model(docs)).select(
        DOCUMENT_COLUMNS
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more sources, and drop documents left blank as a result."""
    cleaned_df = remove_boilerplate_lines(docs.select(DOCUMENT_COLUMNS))
    return (
        cleaned_df.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the first document per cluster."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(docs.select(DOCUMENT_COLUMNS)).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its `token_ids` and token count, `n_tokens`.

    The ids are also decoded, and `decoded_sha256` holds the digest of the decoded bytes.
    """
    ranks_path = tokenizer_file(BYTE_RANKS)
    return decode_tokens(encode_texts(docs, ranks_path), ranks_path).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", balance_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet in shared storage."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
