"""Change data capture (CDC) for invoices: new and late invoices, corrections and voids.

Changes may arrive late, out of order or more than once. They are applied in order of
`changed_at`, then `change_id`.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.frames import append
from tallywatch.operators.lines import drop_null_invoice_ids
from tallywatch.operators.running import with_row_number, with_preceding_aggregate
from tallywatch.operators.skew import HotKeys, salted_join
from tallywatch.schemas import INVOICE_CHANGES, INVOICES

CHANGE_ORDER = ("changed_at", "change_id")


def latest_changes(changes: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest change per invoice, including voids, for batch or streaming input.

    If `group_cols` are given, such as the day, return the latest change per invoice and group.
    """
    value_cols = [
        name
        for name in INVOICE_CHANGES.names
        if name not in (*CHANGE_ORDER, "invoice_id")
    ]
    return (
        changes.groupBy("invoice_id", *group_cols)
        .agg(F.max(F.struct(*CHANGE_ORDER, *value_cols)).alias("latest"))
        .select("invoice_id", *group_cols, "latest.*")
        .select(*INVOICE_CHANGES.names, *group_cols)
    )


def apply_changes(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest change per invoice id, replacing all of its rows. A void deletes them."""
    latest = latest_changes(changes)
    unchanged = salted_join(
        invoices, latest.select("invoice_id"), ["invoice_id"], "anti"
    )
    return unchanged.unionByName(
        latest.where(~F.col("is_void")).select(*invoices.columns)
    )


def invoices_as_of(invoices: DataFrame, changes: DataFrame, as_of: date) -> DataFrame:
    """Return the invoice snapshot at the end of `as_of`, given an extract and later changes."""
    day_after = F.lit(as_of + timedelta(days=1)).cast("timestamp_ntz")
    return apply_changes(invoices, changes.where(F.col("changed_at") < day_after))


def invoice_version_history(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 invoice history, with `valid_from` inclusive and `valid_to` exclusive.

    Version 0 is the extracted header and has a null `valid_from`.
    """
    hot_ids = HotKeys.of(changes, ["invoice_id"])
    changed_at = F.col("changed_at")
    versions = with_row_number(changes.distinct(), hot_ids, CHANGE_ORDER, "version")
    versions = with_preceding_aggregate(
        versions, hot_ids, [F.desc("version")], "valid_to", F.min, changed_at
    )

    extracted = drop_null_invoice_ids(invoices).select(*INVOICES.names)
    first_changes = changes.groupBy("invoice_id").agg(
        F.min(changed_at).alias("valid_to")
    )
    initial_versions = (
        HotKeys.of(extracted, ["invoice_id"])
        .join(extracted.distinct(), first_changes, "left")
        .withColumns({"version": F.lit(0), "is_void": F.lit(False)})
    )
    return append(initial_versions, versions).select(
        *INVOICES.names,
        F.col("version").cast("int"),
        "change_id",
        "is_void",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        (F.col("valid_to").isNull() & ~F.col("is_void")).alias("is_current"),
    )


def daily_change_intake(changes: DataFrame) -> DataFrame:
    """Return daily change counts and the maximum invoice lag, for batch or streaming input."""
    day = F.col("change_day")
    invoice_date = F.col("invoice_date")
    is_not_void = ~F.col("is_void")
    return (
        changes.withColumn("change_day", F.col("changed_at").cast("date"))
        .select("change_id", day, "is_void", invoice_date)
        .distinct()
        .groupBy(day)
        .agg(
            F.count("*").alias("changes"),
            F.count_if("is_void").alias("voids"),
            F.count_if(is_not_void & invoice_date.isNull()).alias("undated"),
            F.count_if(is_not_void & (invoice_date < F.trunc(day, "month"))).alias(
                "backdated"
            ),
            F.max(F.when(is_not_void, F.datediff(day, invoice_date))).alias(
                "max_lag_days"
            ),
        )
    )
