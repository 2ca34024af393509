"""Normalize ids that differ only in case or surrounding spaces.

These variants split one vendor into several and leave line items orphaned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.frames import append
from tallywatch.operators.skew import HotKeys, salted_join
from tallywatch.schemas import ITEM, VENDOR
from tallywatch.sources.scratch import materialize

_ID_KINDS = {"invoice_id": "invoice", VENDOR: "vendor", ITEM: "item"}


def _extract_id_spellings(df: DataFrame) -> DataFrame:
    id_structs = [
        F.struct(F.lit(kind).alias("id_kind"), F.col(column).alias("spelling"))
        for column, kind in _ID_KINDS.items()
        if column in df.columns
    ]
    return df.select(F.inline(F.array(*id_structs))).where(F.trim("spelling") != "")


def find_id_misspellings(invoices: DataFrame, line_items: DataFrame) -> DataFrame:
    """Map each non-canonical spelling of an invoice, vendor or item id to its `preferred` form.

    The canonical spelling is the most frequent, then the shortest, then the last in code-point order.
    """
    spelling_counts = materialize(
        append(_extract_id_spellings(invoices), _extract_id_spellings(line_items))
        .groupBy("id_kind", "spelling")
        .agg(F.count("*").alias("spelling_rows"))
        .withColumn("id", F.upper(F.trim("spelling")))
    )
    canonical = F.max(F.struct("spelling_rows", -F.length("spelling"), "spelling"))
    canonical_spellings = (
        spelling_counts.groupBy("id_kind", "id")
        .agg(
            canonical["spelling"].alias("preferred"),
            canonical["spelling_rows"].alias("preferred_rows"),
            F.count("*").alias("spellings"),
        )
        .where(F.col("spellings") > 1)
    )
    return (
        salted_join(spelling_counts, canonical_spellings, ["id_kind", "id"])
        .where(F.col("spelling") != F.col("preferred"))
        .select("id_kind", "spelling", "preferred", "spelling_rows", "preferred_rows")
    )


def normalize_ids(df: DataFrame, misspellings: DataFrame) -> DataFrame:
    """Replace the ids in invoices or line items with their canonical spellings."""
    normalized_df = df
    for column, kind in _ID_KINDS.items():
        if column in df.columns:
            column_misspellings = misspellings.where(F.col("id_kind") == kind)
            corrections = column_misspellings.select(
                F.col("spelling").alias(column), "preferred"
            )
            joined_df = HotKeys.of(df, [column]).join(
                normalized_df, corrections, "left"
            )
            normalized_df = joined_df.withColumn(
                column, F.coalesce("preferred", column)
            ).drop("preferred")
    return normalized_df.select(*df.columns)
