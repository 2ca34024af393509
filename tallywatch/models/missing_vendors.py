"""Infer missing vendors from match keys shared with invoices whose vendor is known.

A match key (the `clue` column) is a hash of a product, price or billing pattern. Each key maps to
the vendor with the highest recency-weighted frequency, with a confidence based on that vendor's
share. A product sold by every vendor therefore carries no signal, and each key contributes one
lookup row to the join regardless of its frequency.
"""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.dates import calendar_month_diff
from tallywatch.functions.frames import append
from tallywatch.operators.lines import drop_null_invoice_ids
from tallywatch.operators.skew import HotKeys, salted_join
from tallywatch.schemas import ITEM, VENDOR
from tallywatch.sources.scratch import materialize

# Weight of an invoice from the latest quarter. It halves with each earlier quarter, down to 1.
_RECENT_WEIGHT = 256
# Smoothing weight added to each key's total so that coincidental matches get low confidence.
_UNKNOWN_VENDOR_WEIGHT = 16
# Confidence scores are integers on this scale so that their sums do not depend on row order.
_MAX_CONFIDENCE = 1_000
_MIN_CONFIDENCE = 700
_MIN_CONFIDENCE_SHARE = 0.6
# Each header and line item has two match keys. Rows sharing a narrow key also share the broad key.
_MATCH_KEY_COLUMNS = ("broad", "narrow")


def _build_match_keys(
    broad_cols: tuple[Column, ...], detail_col: Column
) -> list[Column]:
    """Hash `broad_cols` without and with `detail_col`. A key is null if any of its inputs is."""
    return [
        F.when(F.concat(*values).isNotNull(), F.xxhash64(F.lit(n), *values)).alias(
            _MATCH_KEY_COLUMNS[n]
        )
        for n, values in enumerate([broad_cols, (*broad_cols, detail_col)])
    ]


def _header_match_keys() -> list[Column]:
    terms = F.datediff("due_date", "invoice_date")
    return _build_match_keys(
        (F.col("total_amount"), terms), F.dayofmonth("invoice_date")
    )


def _line_match_keys() -> list[Column]:
    return _build_match_keys((F.col(ITEM),), F.col("total_amount"))


def _extract_key_occurrences(
    df: DataFrame, unique_invoices: DataFrame, how: str
) -> DataFrame:
    """Join `df` to its invoices and explode the match keys into distinct rows with a `clue` column.

    Deduplication reuses the sort that the join already requires. Only the match keys of invoices
    too large for one task need an extra shuffle.
    """
    context_cols = [
        name for name in df.columns if name not in ("invoice_id", *_MATCH_KEY_COLUMNS)
    ]
    window = Window.partitionBy("invoice_id").orderBy(
        *context_cols, *_MATCH_KEY_COLUMNS
    )

    def null_if_duplicate(key_col: str) -> Column:
        matches_previous = (
            F.lag(name).over(window).eqNullSafe(F.col(name))
            for name in (*context_cols, key_col)
        )
        return F.when(~reduce(and_, matches_previous), F.col(key_col))

    def explode_keys(joined: DataFrame) -> DataFrame:
        return joined.withColumn("clue", F.explode(F.array(*_MATCH_KEY_COLUMNS))).drop(
            *_MATCH_KEY_COLUMNS
        )

    def extract_unskewed_keys(unskewed: DataFrame) -> DataFrame:
        deduplicated = unskewed.withColumns(
            {key_col: null_if_duplicate(key_col) for key_col in _MATCH_KEY_COLUMNS}
        )
        return explode_keys(deduplicated.join(unique_invoices, "invoice_id", how))

    if hot_ids := HotKeys.of(df, ["invoice_id"]):
        skewed, unskewed = hot_ids.split(df)
        occurrences = append(
            extract_unskewed_keys(unskewed),
            explode_keys(hot_ids.join(skewed, unique_invoices, how)).distinct(),
        )
    else:
        occurrences = extract_unskewed_keys(df)
    return occurrences.dropna(subset="clue")


def _map_keys_to_vendors(occurrences: DataFrame) -> DataFrame:
    """Return the highest-weighted vendor and its confidence (`strength`) for each match key."""
    top_vendor = F.min(F.struct((-F.col("weight")).alias("lead"), VENDOR))
    share = F.max("weight") / (F.sum("weight") + _UNKNOWN_VENDOR_WEIGHT)
    return (
        occurrences.dropna(subset=VENDOR)
        .groupBy("clue", VENDOR)
        .agg(F.sum("weight").alias("weight"))
        .groupBy("clue")
        .agg(
            top_vendor[VENDOR].alias(VENDOR),
            F.floor(share * share * _MAX_CONFIDENCE).alias("strength"),
        )
    )


def infer_missing_vendors(
    invoices: DataFrame, line_items: DataFrame, cutoff: date
) -> DataFrame:
    """Infer `suggested_vendor_id` for each invoice ID without a vendor; null if confidence is low.

    IDs with a row dated on or after `cutoff` are also scored, as a holdout set for evaluation.
    Their vendors are excluded from training and returned as `actual_vendor_id`.
    """
    needs_prediction = F.min(VENDOR).isNull() | F.bool_or(
        F.col("invoice_date") >= F.lit(cutoff)
    )
    unique_invoices = materialize(
        drop_null_invoice_ids(invoices)
        .groupBy("invoice_id")
        .agg(
            F.min(VENDOR).alias(VENDOR),
            F.max("invoice_date").alias("invoice_date"),
            needs_prediction.eqNullSafe(True).alias("is_case"),
        )
    )
    headers = invoices.select(
        "invoice_id", VENDOR, "invoice_date", *_header_match_keys()
    )
    lines = drop_null_invoice_ids(line_items).select("invoice_id", *_line_match_keys())
    occurrences = append(
        _extract_key_occurrences(
            headers, unique_invoices.select("invoice_id", "is_case"), "left"
        ),
        _extract_key_occurrences(lines, unique_invoices, "inner"),
    )

    quarters_ago = F.floor(
        F.greatest(calendar_month_diff(F.lit(cutoff), "invoice_date"), F.lit(0)) / 3
    )
    weight = F.greatest(F.floor(_RECENT_WEIGHT * F.pow(0.5, quarters_ago)), F.lit(1))
    # IDs dominate row size: scoring rows keep only the invoice ID, training rows only the vendor ID.
    weighted_keys = materialize(
        occurrences.select(
            "clue",
            F.when(F.col("is_case"), F.col("invoice_id")).alias("invoice_id"),
            F.when(~F.col("is_case").eqNullSafe(True), F.col(VENDOR)).alias(VENDOR),
            weight.alias("weight"),
        )
    )
    vendor_lookup = _map_keys_to_vendors(weighted_keys)
    scoring_keys = (
        drop_null_invoice_ids(weighted_keys).select("invoice_id", "clue").distinct()
    )
    top_score = F.max("strength")
    total_score = F.sum("strength")
    is_confident = (top_score >= _MIN_CONFIDENCE) & (
        top_score >= _MIN_CONFIDENCE_SHARE * total_score
    )
    suggestions = (
        salted_join(scoring_keys, vendor_lookup, ["clue"])
        .groupBy("invoice_id", VENDOR)
        .agg(F.sum("strength").alias("strength"))
        .groupBy("invoice_id")
        .agg(
            F.when(is_confident, F.max_by(VENDOR, "strength")).alias(
                "suggested_vendor_id"
            )
        )
    )
    return (
        unique_invoices.where("is_case")
        .join(suggestions, "invoice_id", "left")
        .select(
            "invoice_id", "suggested_vendor_id", F.col(VENDOR).alias("actual_vendor_id")
        )
    )
