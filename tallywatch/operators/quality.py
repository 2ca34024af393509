"""Data quality checks and deduplication for issues in typed input that would distort alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.dates import is_valid_period
from tallywatch.functions.frames import aggregate_rows, append
from tallywatch.functions.money import Cents, is_finite
from tallywatch.operators.lines import drop_null_invoice_ids
from tallywatch.operators.skew import salted_join
from tallywatch.schemas import INVOICES, VENDOR

# When headers with the same id conflict, keep the one that sorts highest by these columns.
_DEDUP_ORDER_COLUMNS = (
    "invoice_date",
    "total_amount",
    "due_date",
    "period_start_date",
    "period_end_date",
    VENDOR,
)


def _build_check_result(
    table_name: str, check_name: str, failed_rows: Column, total_rows: Column
) -> Column:
    return F.struct(
        F.lit(table_name).alias("table_name"),
        F.lit(check_name).alias("check_name"),
        F.zeroifnull(failed_rows).alias("failed_rows"),
        F.zeroifnull(total_rows).alias("total_rows"),
    )


def _run_row_checks(
    table_name: str, df: DataFrame, **extra_checks: Column
) -> DataFrame:
    checks = {f"null_{name}": F.col(name).isNull() for name in df.columns} | {
        "nonfinite_amount": ~is_finite("total_amount"),
        "negative_amount": is_finite("total_amount") & (F.col("total_amount") < 0),
        "period_reversed": ~is_valid_period(),
        **extra_checks,
    }
    row_count = F.col("count")
    failure_counts = {
        check: F.when(is_failure, row_count) for check, is_failure in checks.items()
    }
    failure_counts["repeated_row"] = row_count - 1
    return aggregate_rows(
        df.groupBy(*df.columns).count(),
        *(
            _build_check_result(table_name, check, F.sum(count), F.sum(row_count))
            for check, count in failure_counts.items()
        ),
    )


def _run_invoice_id_checks(invoices: DataFrame, line_items: DataFrame) -> DataFrame:
    id_counts = (
        append(
            invoices.select("invoice_id", F.lit(1).alias("header")),
            line_items.select("invoice_id", F.lit(1).alias("line")),
        )
        .groupBy("invoice_id")
        .agg(F.count("header").alias("headers"), F.count("line").alias("lines"))
    )
    is_null_id = F.col("invoice_id").isNull()
    header_count = F.col("headers")
    line_count = F.col("lines")
    duplicate_headers = F.sum(
        F.when(~is_null_id & (header_count > 0), header_count - 1)
    )
    unmatched_headers = F.sum(F.when(is_null_id | (line_count == 0), header_count))
    orphan_lines = F.sum(F.when(is_null_id | (header_count == 0), line_count))
    return aggregate_rows(
        id_counts,
        _build_check_result(
            "invoices", "repeated_id", duplicate_headers, F.sum(header_count)
        ),
        _build_check_result(
            "invoices", "no_lines", unmatched_headers, F.sum(header_count)
        ),
        _build_check_result(
            "line_items", "no_invoice", orphan_lines, F.sum(line_count)
        ),
    )


def input_quality_report(invoices: DataFrame, line_items: DataFrame) -> DataFrame:
    """Count each table's nulls, invalid values, duplicates and unmatched ids, one row per check.

    A row can fail several checks. The first occurrence of a duplicate row or id is not a failure.
    """
    is_due_before_invoice = F.col("due_date") < F.col("invoice_date")
    duplicate_lines = F.sum(
        F.when(F.col("line_item_id").isNotNull(), F.col("count") - 1)
    )
    return append(
        _run_row_checks("invoices", invoices, due_before_invoice=is_due_before_invoice),
        _run_row_checks("line_items", line_items),
        _run_invoice_id_checks(invoices, line_items),
        aggregate_rows(
            line_items.groupBy("line_item_id").count(),
            _build_check_result(
                "line_items", "repeated_id", duplicate_lines, F.sum("count")
            ),
        ),
    )


def invoice_line_reconciliation(
    invoices: DataFrame, line_items: DataFrame
) -> DataFrame:
    """Check that each invoice id has one header matching its line total, ignoring exact duplicates.

    `status` is the first match among "no_header", "conflicting_headers", "no_lines", "no_amount"
    and "mismatch", otherwise "balanced". `difference` is the header amount minus the line total.
    """

    def select_amounts(df: DataFrame, is_header: bool) -> DataFrame:
        distinct_df = drop_null_invoice_ids(df).distinct()
        return distinct_df.select(
            "invoice_id",
            F.lit(is_header).alias("is_header"),
            Cents.from_dollars().alias("cents"),
        )

    is_header = F.col("is_header")
    cents = Cents.of("cents")
    header_count = F.count_if(is_header)
    line_count = F.count_if(~is_header)
    header_cents = cents.where(is_header).sum().where(header_count == 1)
    line_cents = cents.where(~is_header).sum()
    difference = (header_cents - line_cents).dollars()
    status = (
        F.when(header_count == 0, "no_header")
        .when(header_count > 1, "conflicting_headers")
        .when(line_count == 0, "no_lines")
        .when(difference.isNull(), "no_amount")
        .when(difference != 0, "mismatch")
        .otherwise("balanced")
    )
    return (
        append(select_amounts(invoices, True), select_amounts(line_items, False))
        .groupBy("invoice_id")
        .agg(
            header_count.alias("header_rows"),
            line_count.alias("line_rows"),
            header_cents.dollars().alias("header_amount"),
            line_cents.dollars().alias("line_amount"),
            difference.alias("difference"),
            status.alias("status"),
        )
    )


def _get_distinct_versions(invoices: DataFrame) -> DataFrame:
    return invoices.groupBy(*INVOICES.names).agg(F.count("*").alias("copies"))


def deduplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Keep one header row per invoice id, with total (`copies`) and distinct (`versions`) counts.

    Conflicts are resolved by latest invoice date, then by highest amount. Headers with a null id
    cannot be matched to each other, so only their exact duplicates are removed.
    """
    header = F.struct(*_DEDUP_ORDER_COLUMNS)
    return (
        _get_distinct_versions(invoices)
        .groupBy(
            "invoice_id",
            F.when(F.col("invoice_id").isNull(), header).alias("unidentified"),
        )
        .agg(
            F.max(header).alias("kept"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
        )
        .select("invoice_id", "kept.*", "copies", "versions")
        .select(*INVOICES.names, "copies", "versions")
    )


def get_discarded_versions(invoices: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the distinct header versions dropped by deduplication, with their `copies` counts."""
    header = F.struct(*_DEDUP_ORDER_COLUMNS)
    conflicts = deduplicated.where(F.col("versions") > 1).select(
        "invoice_id", header.alias("kept")
    )
    candidates = salted_join(drop_null_invoice_ids(invoices), conflicts, ["invoice_id"])
    return _get_distinct_versions(candidates.where(header != F.col("kept")))
