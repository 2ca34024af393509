"""Message templates, output columns and ids shared by all alert rules."""

from collections.abc import Mapping
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.schemas import ALERTS, VENDOR

DAY_LIMIT = 90


@dataclass(frozen=True)
class AlertKind:
    """Labels and message template for a rule's alerts.

    Vendor-level alerts use `placeholder_id` as their invoice id. A null vendor is rendered as
    `null_vendor`; if that is unset, the whole message is null.
    """

    alert_type: str
    location: str
    template: str
    placeholder_id: str | None = None
    null_vendor: str | None = None


# Type names, locations, messages and placeholders of the four rules. Downstream consumers match
# on this text, so do not change its spelling or spacing.
GAP = AlertKind(
    "vendor_not_seen_in_a_while",
    "invoice",
    "First new bill in {gap_months}.0 months from vendor {vendor}",
)
ACCRUAL = AlertKind(
    "accrual_alert",
    "invoice",
    "Line items from vendor {vendor} in this invoice cover future periods "
    "(through {coverage_end} )",
)
SPIKE = AlertKind(
    "large_month_increase_mtd",
    "vendor",
    "Monthly spend with {vendor} is ${excess} ({excess_percent}.0%) higher than average",
    placeholder_id="n/a",
)
MISSING = AlertKind(
    "no_invoice_recieved",
    "vendor",
    "{vendor} generally charges on {usual_day} of the each month invoices are sent. "
    "On {alert_date} , an invoice from {vendor} was not recieved",
    placeholder_id="None",
    null_vendor="None",
)


def is_kind(kind: AlertKind) -> Column:
    return F.col("alert_type") == kind.alert_type


def filter_over_day_limit(
    df: DataFrame, column: str, days: int = DAY_LIMIT
) -> DataFrame:
    """Keep rows where `column` is strictly greater than `days`. Nulls are dropped."""
    return df.where(F.col(column) > days)


def _message(template: str, null_vendor: str | None = None) -> Column:
    vendor = F.coalesce(VENDOR, F.lit(null_vendor))
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        if text:
            parts.append(F.lit(text))
        if name:
            parts.append(vendor if name == "vendor" else F.col(name).cast("string"))
    return F.concat(*parts)


def render_message(df: DataFrame, template: str) -> DataFrame:
    """Add `alert_text`, filling each `{name}` from that column and `{vendor}` with the vendor.

    The text is null if any substituted value is null.
    """
    return df.withColumn("alert_text", _message(template))


def _labels(kind: AlertKind) -> dict[str, Column]:
    return {
        "alert_text": _message(kind.template, kind.null_vendor),
        "alert_type": F.lit(kind.alert_type),
        "alert_location": F.lit(kind.location),
        "invoice_id": (
            F.lit(kind.placeholder_id) if kind.placeholder_id else F.col("invoice_id")
        ),
    }


def to_alerts(
    df: DataFrame, kind: AlertKind, date_col: str, *details: Column | str
) -> DataFrame:
    """Project a rule's results to the six alert columns, followed by the `details` columns."""
    labelled = df.withColumns({"alert_date": F.col(date_col)} | _labels(kind))
    return labelled.select(*ALERTS.names, *details)


def to_mixed_alerts(df: DataFrame, dates: Mapping[AlertKind, Column]) -> DataFrame:
    """Build alerts for several rules at once, in the same format as `to_alerts`.

    `dates` maps each alert kind to a nullable array column holding the row's alert dates.
    """
    per_rule = df.select(
        "*", F.posexplode(F.array(*dates.values())).alias("_rule", "_days")
    )
    per_date = per_rule.withColumn("alert_date", F.explode("_days"))
    labels = [_labels(kind) for kind in dates]
    label_columns = {
        name: F.coalesce(
            *(F.when(F.col("_rule") == i, cols[name]) for i, cols in enumerate(labels))
        )
        for name in labels[0]
    }
    return per_date.withColumns(label_columns).select(*ALERTS.names)


def with_alert_id(alerts: DataFrame) -> DataFrame:
    """Prepend `alert_id`, a digest of type, vendor, invoice and date that is stable across runs."""
    values = [
        F.col(c).cast("string")
        for c in ("alert_type", VENDOR, "invoice_id", "alert_date")
    ]
    # Length prefixes prevent collisions from nulls, empty strings and separators inside ids.
    parts = [
        F.coalesce(F.concat(F.length(v), F.lit(":"), v), F.lit("-")) for v in values
    ]
    # 128 bits avoid collisions across a trillion alerts and halve the only incompressible column.
    digest = F.substring(F.sha2(F.concat(*parts), 256), 1, 32)
    return alerts.select(digest.alias("alert_id"), "*")
