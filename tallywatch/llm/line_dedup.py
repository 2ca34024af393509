"""Remove boilerplate lines shared by many sites, such as licences and cookie notices.

A line is classified by its distinct site count, not its total frequency: a line repeated a million
times on one site is kept. The count is estimated with one HyperLogLog sketch per line, which has
a bounded size and merges in Spark's partial aggregation. Only lines whose estimate is within the
error margin of the threshold are counted exactly.
"""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.frames import digest, let, join_lookup, sanitize_text
from tallywatch.sources.scratch import Scratch

_STANDARD_ERRORS = 6
_WHITESPACE = " \t\r\v\f"


def _extract_line_occurrences(keyed_docs: DataFrame) -> DataFrame:
    """Return the hash of each non-blank line, with its document, position and site."""
    return (
        keyed_docs.select("document", "site", F.posexplode(F.split("text", "\n")))
        .withColumn("trimmed", F.btrim("col", F.lit(_WHITESPACE)))
        .where(F.col("trimmed") != "")
        .select("document", "site", "pos", digest("trimmed").alias("line"))
    )


def _find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, precision: int, scratch: Scratch
) -> DataFrame:
    """Return the `line` hashes that occur on at least `min_sites` distinct sites."""
    approx_site_count = F.hll_sketch_estimate(F.hll_sketch_agg("site", precision))
    error_margin = 1 + min_sites * _STANDARD_ERRORS * 1.04 / sqrt(2**precision)
    candidates = scratch.materialize(
        occurrences.groupBy("line")
        .agg(approx_site_count.alias("sites"))
        .where(F.col("sites") >= min_sites - error_margin)
    )
    is_above_margin = F.col("sites") > min_sites + error_margin
    confirmed = (
        join_lookup(
            occurrences.select("line", "site"),
            candidates.where(~is_above_margin),
            "line",
            scratch,
        )
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return candidates.where(is_above_margin).unionByName(confirmed).select("line")


def _remove_lines_at(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)


def remove_boilerplate_lines(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = 10,
    precision: int = 12,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove lines found on at least `min_sites` sites from all texts, and add `lines_removed`.

    Lines are split on \\n and trimmed for comparison. Blank lines are always kept, and retained
    lines keep their order and content. Every row is returned: null text stays null, and text that
    is entirely boilerplate becomes empty. Null sites count as one site, and duplicate rows do not
    increase a line's site count. Runtime is linear in text length. A sketch takes at most
    2 ** `precision` bytes; with a lower precision, more lines need an exact count.
    """
    output_scratch = Scratch(docs.sparkSession)
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        digest(doc_id, text).alias("document"),
        F.xxhash64(site).alias("site"),
        sanitize_text(text).alias("text"),
    )
    with Scratch(docs.sparkSession) as temp_scratch:
        occurrences = temp_scratch.materialize(_extract_line_occurrences(keyed_docs))
        boilerplate = _find_boilerplate_lines(
            occurrences, min_sites, precision, temp_scratch
        )
        positions_to_remove = output_scratch.materialize(
            join_lookup(occurrences, boilerplate, "line", temp_scratch)
            .groupBy("document")
            .agg(F.collect_set("pos").alias("positions"))
        )

    # Only duplicate rows share a join key here, and adaptive query execution handles that skew.
    joined = keyed_docs.join(positions_to_remove, "document", "left")
    original = F.col("row")[text]
    positions = F.col("positions")
    cleaned = F.when(positions.isNull(), original).otherwise(
        _remove_lines_at(original, positions)
    )
    row = (
        F.col("row")
        .withField(text, cleaned)
        .withField("lines_removed", F.coalesce(F.array_size(positions), F.lit(0)))
    )
    return joined.select(row.alias("row")).select("row.*")
