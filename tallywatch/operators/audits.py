"""Audits to run before payment: duplicate invoices, decimal errors and shortened payment terms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.frames import join_on
from tallywatch.functions.money import round_to_cents
from tallywatch.operators.alerts import AlertKind
from tallywatch.operators.running import with_row_number
from tallywatch.operators.skew import HotKeys, salted_join
from tallywatch.operators.spend import filter_dated_invoices
from tallywatch.schemas import VENDOR
from tallywatch.sources.scratch import materialize

SHORT_TERMS = AlertKind(
    "shortened_payment_terms",
    "invoice",
    "Invoice from vendor {vendor} is due in {terms_days} days, not the usual {usual_terms_days}",
)


def duplicate_invoice_suspects(invoices: DataFrame, within_days: int = 6) -> DataFrame:
    """Find invoices that repeat a vendor's amount under another id within `within_days` days.

    Each invoice is matched against earlier ones, ordered by date and then id. A repeated id counts
    as one invoice. Matches are counted from daily aggregates rather than enumerated, because a
    vendor that sends thousands of identical invoices a day would produce millions of pairs.
    """
    amount_key = [VENDOR, "amount"]
    daily_key = [VENDOR, "amount", "invoice_date"]
    charges = (
        invoices.select(
            VENDOR, round_to_cents().alias("amount"), "invoice_id", "invoice_date"
        )
        .dropna(subset=[VENDOR, "invoice_id", "invoice_date"])
        .where(F.col("amount") > 0)
    )
    deduped = charges.groupBy(*amount_key, "invoice_id").agg(
        F.min("invoice_date").alias("invoice_date")
    )
    daily_counts = deduped.groupBy(*daily_key).agg(
        F.count("*").alias("bills"), F.min("invoice_id").alias("first_id")
    )
    lookback = Window.partitionBy(*amount_key).orderBy(F.unix_date("invoice_date"))
    lookback = lookback.rangeBetween(-within_days, 0)
    suspect_days = daily_counts.withColumns(
        {
            "on_earlier_days": F.sum("bills").over(lookback) - F.col("bills"),
            "first_match_id": F.first("first_id").over(lookback),
            "first_match_date": F.first("invoice_date").over(lookback),
        }
    ).where(F.col("on_earlier_days") + F.col("bills") > 1)

    hot_keys = HotKeys.of(charges, daily_key)
    suspects = hot_keys.join(deduped, suspect_days)
    if hot_keys:
        suspects = materialize(suspects)
    ranked = with_row_number(suspects, hot_keys, ["invoice_id"], "place")
    earlier_matches = F.col("on_earlier_days") + F.col("place") - 1
    return ranked.where(earlier_matches > 0).select(
        *amount_key,
        "invoice_id",
        "invoice_date",
        earlier_matches.alias("earlier_matches"),
        "first_match_id",
        "first_match_date",
    )


def decimal_slip_suspects(
    invoices: DataFrame, factors: Sequence[int] = (10, 100), min_percent: int = 10
) -> DataFrame:
    """Find invoices whose amount suggests a misplaced decimal point.

    A suspect amount is billed on only one date and is exactly `factor` times a usual amount. A
    usual amount recurs and makes up at least `min_percent` of the vendor's charges, which rules out
    coincidences among many prices. Returns one row per invoice, with the smallest matching factor.
    """
    amount_key = [VENDOR, "amount"]
    charges = (
        filter_dated_invoices(invoices)
        .withColumn("amount", round_to_cents())
        .where(F.col("amount") > 0)
    )
    amount_stats = charges.groupBy(*amount_key).agg(
        F.count("*").alias("charges"),
        (F.min("invoice_date") < F.max("invoice_date")).alias("recurs"),
    )
    vendor_counts = charges.groupBy(VENDOR).agg(F.count("*").alias("all_charges"))
    scaled_amounts = (
        HotKeys.of(invoices, [VENDOR])
        .join(amount_stats.where("recurs"), vendor_counts, nulls_match=True)
        .where(F.col("charges") * 100 >= F.col("all_charges") * min_percent)
        .select(VENDOR, F.col("amount").alias("usual_amount"))
        .withColumn("factor", F.explode(F.lit(list(factors))))
        .groupBy(
            VENDOR,
            round_to_cents(F.col("usual_amount") * F.col("factor")).alias("amount"),
        )
        .agg(
            F.max("usual_amount").alias("usual_amount"), F.min("factor").alias("factor")
        )
    )
    suspect_amounts = join_on(
        scaled_amounts, amount_stats.where("NOT recurs"), amount_key, "semi"
    )
    invoice_amounts = charges.select(VENDOR, "invoice_id", "invoice_date", "amount")
    return salted_join(
        invoice_amounts, suspect_amounts, amount_key, nulls_match=True
    ).distinct()


def shortened_payment_terms(invoices: DataFrame) -> DataFrame:
    """Find invoices with shorter payment terms than their vendor's most common terms.

    If several terms are equally common, the shortest is used.
    """
    terms = (
        invoices.select("invoice_id", VENDOR, "invoice_date", "due_date")
        .withColumn("terms_days", F.datediff("due_date", "invoice_date"))
        .where(F.col("terms_days").isNotNull())
    )
    terms_mode = F.min_by("terms_days", F.struct(-F.col("count"), "terms_days"))
    usual_terms = (
        terms.distinct()
        .groupBy(VENDOR, "terms_days")
        .count()
        .groupBy(VENDOR)
        .agg(terms_mode.alias("usual_terms_days"))
    )
    joined = salted_join(terms, usual_terms, [VENDOR], nulls_match=True)
    return joined.where(F.col("terms_days") < F.col("usual_terms_days")).distinct()
