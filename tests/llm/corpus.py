"""Small synthetic corpora and brute-force reference implementations."""

import random
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "\0",
    "12345 67890",
    "?!...",
    "one",
    "Café cafe\u0301 İstanbul ΟΔΟΣ straße",
    "日本語のテキスト、한국어 \u1112\u1161\u11ab",
    "😀 family 👨\u200d👩\u200d👧 𝔘𝔫𝔦",
    "it's we'RE they'll <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
    "tabs\tand\u00a0hard\u2028breaks\x1c\x85  \r\n  end  ",
]

# Names that the operators use for their intermediate and output columns.
_INTERNAL_COLUMN_NAMES = (
    """col content copy count decoded document draw fingerprint group hash id key label
    line lines_removed node path pos positions prefix_tokens rank row row_key score shard site size
    sketch token_ids tokens""".split()
)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text[, lang[, source]])` rows."""
    padded_rows = [(*row, *("en", "site")[len(row) - 2 :]) for row in rows]
    return make_df(
        spark,
        [(*row, row[1] and len(row[1]) or 0) for row in padded_rows],
        DOCUMENTS_SCHEMA,
    )


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*_INTERNAL_COLUMN_NAMES, "odd.name"]}
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.randrange(10**9)}" for _ in range(count)]


def cluster_by_brute_force(sets: dict[int, set], threshold: Fraction) -> dict[int, int]:
    """Map each id to the smallest id in its connected component.

    Two non-empty sets are connected if their Jaccard similarity is at least `threshold`.
    """
    clusters = {doc_id: {doc_id} for doc_id in sets}
    for (id_a, set_a), (id_b, set_b) in combinations(sets.items(), 2):
        if (
            clusters[id_a] is not clusters[id_b]
            and set_a
            and len(set_a & set_b) >= threshold * len(set_a | set_b)
        ):
            merged = clusters[id_a] | clusters[id_b]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in clusters.items()}
