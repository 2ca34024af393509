"""Detect credentials and use corpus frequency to distinguish live secrets from copied examples.

Candidates are found with regular expressions and hashed. Distinct owners and repositories are then
counted per hash across the corpus. A value shared by many owners comes from documentation or a test
suite, while a value with a single owner is probably real, however often that owner repeats it.

Implemented entirely in Spark SQL. Candidates are hashed before leaving a task or reaching a file.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.llm.frames import let, join_lookup, sanitize_text
from tallywatch.sources.scratch import Scratch

LIVE, EXAMPLE, INERT = "live", "example", "inert"


@dataclass(frozen=True)
class Detector:
    """A rule that extracts candidates from a Java regex `group`, which must end at the match's end.

    Candidates that are shorter than `min_length` or do not match `shape` are dropped. A
    `speculative` detector reports only candidates classified as live. With `whole_match`, the
    reported span also covers the part of the match before the group.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    shape: str = ""
    speculative: bool = False
    whole_match: bool = False


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}"),
    Detector("hex", "[0-9a-f]{16,}"),
)
SPECULATIVE_DETECTORS = (
    # Documented access token prefixes of widely used services.
    Detector(
        "provider",
        r"(?<!\w)(?:AIza|gh[opsru]_|github_pat_|glpat-|[rs]k_live_|xox[abprs]-)[\w-]{16,}",
        speculative=True,
    ),
    Detector(
        "private_key",
        r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\r\n]*[A-Za-z0-9+/=])",
        group=1,
        min_length=40,
        speculative=True,
    ),
    Detector(
        "url_password",
        r"://[^\s:/@]++:([^\s/@]++)(?=@)",
        1,
        min_length=8,
        speculative=True,
    ),
    Detector(
        "opaque",
        r"(?<![\w+/.-])[\w+-][\w+/-]{23,}={0,2}",
        shape=r"^(?=.*[a-z])(?=.*[A-Z])(?:\D*\d){3}",
        speculative=True,
    ),
)

_PLACEHOLDER = "(?i)change_?me|dummy|example|placeholder|redacted|sample|xxxx|your[_-]"
_MIN_DISTINCT_CHARACTERS = 6


def _is_plausible_secret(value: Column) -> Column:
    """Check that a value has a letter and enough distinct characters, and is not a placeholder."""
    distinct_chars = F.size(F.array_distinct(F.split(value, "")))
    is_placeholder = value.rlike(_PLACEHOLDER) | (
        distinct_chars < _MIN_DISTINCT_CHARACTERS
    )
    return value.rlike("[A-Za-z]") & ~is_placeholder


def _matches(text: Column, detector: Detector, detector_index: int) -> Column:
    """Return all matches, each with its end offset in code points from the previous match's end."""
    pattern = F.lit(detector.pattern)

    def build_match_struct(entry: Column) -> Column:
        gap, match, value = (entry[field] for field in ("gap", "match", "value"))
        return F.struct(
            F.lit(detector_index).alias("detector"),
            (F.length(gap) + F.length(match)).alias("advance"),
            F.length(match if detector.whole_match else value).alias("length"),
            (
                (F.length(value) >= detector.min_length) & value.rlike(detector.shape)
            ).alias("valid"),
            _is_plausible_secret(value).alias("looks_live"),
            F.sha2(value, 256).alias("sha256"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        values = (
            F.regexp_extract_all(text, pattern, detector.group)
            if detector.group
            else matches
        )
        entries = F.arrays_zip(
            gaps.alias("gap"), matches.alias("match"), values.alias("value")
        )
        return F.when(
            F.size(matches) > 0, F.transform(entries, build_match_struct)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)


def _aggregate_ownership(matches_df: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per hash.

    Each stage partially aggregates hot keys before its shuffle to limit skew.
    """
    return (
        matches_df.where("valid")
        .select("sha256", "owner", "repository")
        .distinct()
        .groupBy("sha256", "owner")
        .count()
        .groupBy("sha256")
        .agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    )


def scan_secrets(
    docs_df: DataFrame,
    owner: str,
    repository: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    detectors: Sequence[Detector] = BASE_DETECTORS + SPECULATIVE_DETECTORS,
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Return each document's `doc_id` and `secrets` array, sorted by start, then detector order.

    Each secret has `kind`, `start` and `end` (zero-based code point offsets, end exclusive),
    `sha256`, counts of the `owners` and `repositories` with that value, and a `verdict`. The
    verdict is `example` if both counts reach their thresholds, otherwise `inert` for a placeholder
    or plain number, and `live` for anything else.

    Matches of one kind are leftmost and non-overlapping. Texts are never truncated, and a null or
    empty text has no secrets. A null owner or repository counts as one distinct value. Duplicate
    rows are preserved and do not increase either count.
    """
    scratch = Scratch(docs_df.sparkSession)
    all_matches = F.concat(
        *(_matches(F.col("text"), detector, i) for i, detector in enumerate(detectors))
    )
    scanned_df = scratch.materialize(
        docs_df.select(
            id_col, F.xxhash64(owner), F.xxhash64(repository), sanitize_text(text_col)
        )
        .toDF("doc_id", "owner", "repository", "text")
        .withColumns({"row": F.monotonically_increasing_id(), "matches": all_matches})
        .drop("text")
    )
    matches_df = scanned_df.select(
        "row", "owner", "repository", F.posexplode("matches")
    ).select("row", "owner", "repository", "pos", "col.*")

    cumulative_window = Window.partitionBy("row", "detector").orderBy("pos")
    is_example = (F.col("owners") >= min_example_owners) & (
        F.col("repositories") >= min_example_repositories
    )
    classified_df = (
        join_lookup(
            matches_df, _aggregate_ownership(matches_df), "sha256", scratch, "left"
        )
        .repartition("row")
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .withColumns(
            {
                "start": F.col("end") - F.col("length"),
                "kind": F.lit([d.kind for d in detectors])[F.col("detector")],
                "speculative": F.lit([d.speculative for d in detectors])[
                    F.col("detector")
                ],
                "verdict": F.when(is_example, EXAMPLE)
                .when(F.col("looks_live"), LIVE)
                .otherwise(INERT),
            }
        )
        .where(F.col("valid") & (~F.col("speculative") | (F.col("verdict") == LIVE)))
    )
    fields = [
        "start",
        "detector",
        "end",
        "kind",
        "sha256",
        "owners",
        "repositories",
        "verdict",
    ]
    sorted_secrets = F.sort_array(F.collect_list(F.struct(*fields)))
    secrets_df = classified_df.groupBy("row").agg(
        F.transform(sorted_secrets, lambda secret: secret.dropFields("detector")).alias(
            "secrets"
        )
    )
    return scanned_df.join(secrets_df, "row", "left").select(
        "doc_id", F.coalesce("secrets", F.array()).alias("secrets")
    )
