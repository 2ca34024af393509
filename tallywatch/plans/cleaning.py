"""Data cleaning jobs that persist cleaned input for the rules, along with any rejected data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywatch.functions.frames import append
from tallywatch.operators.csv_checks import FAULT_COLUMNS, validate_records
from tallywatch.operators.quality import deduplicate_invoices, get_discarded_versions
from tallywatch.operators.spellings import find_id_misspellings, normalize_ids
from tallywatch.schemas import CSV_LINES, INVOICES, LINE_ITEMS
from tallywatch.sources.scratch import Scratch
from tallywatch.sources.store import Store

VALID_INVOICES = "sound_invoices"
VALID_LINE_ITEMS = "sound_line_items"
QUARANTINE = "quarantine"
CLEAN_INVOICES = "clean_invoices"
DISCARDED_VERSIONS = "losing_versions"
NORMALIZED_INVOICES = "respelled_invoices"
NORMALIZED_LINE_ITEMS = "respelled_line_items"
MISSPELLINGS = "misspellings"


def _validate_records(csv_lines: DataFrame, schema: StructType) -> DataFrame:
    """Run `validate_records` and null out `raw_text` for valid records, which no longer need it."""
    text_if_invalid = F.when(~F.col("is_sound"), F.col("raw_text"))
    return validate_records(csv_lines, schema).withColumn("raw_text", text_if_invalid)


def _select_invalid_records(validated: DataFrame, source_table: str) -> DataFrame:
    return validated.where("NOT is_sound").select(
        F.lit(source_table).alias("source_table"), *CSV_LINES.names, *FAULT_COLUMNS
    )


def quarantine_csv_lines(
    store: Store, invoice_csv: DataFrame, line_item_csv: DataFrame
) -> DataFrame:
    """Write valid CSV records to typed tables and quarantine invalid ones with their errors.

    Returns the quarantine table.
    """
    with Scratch(store.spark) as scratch, store.transaction():
        invoices = scratch.materialize(_validate_records(invoice_csv, INVOICES))
        line_items = scratch.materialize(_validate_records(line_item_csv, LINE_ITEMS))
        store.write(VALID_INVOICES, invoices.where("is_sound").select(*INVOICES.names))
        store.write(
            VALID_LINE_ITEMS, line_items.where("is_sound").select(*LINE_ITEMS.names)
        )
        invalid = append(
            _select_invalid_records(invoices, "invoice_csv"),
            _select_invalid_records(line_items, "line_item_csv"),
        )
        store.write(QUARANTINE, invalid)
    return store.read(QUARANTINE)


def publish_deduplicated(store: Store, invoices: DataFrame) -> DataFrame:
    """Write deduplicated invoice headers and discarded versions to separate tables.

    Returns the deduplicated invoices.
    """
    with store.transaction():
        store.write(CLEAN_INVOICES, deduplicate_invoices(invoices))
        store.write(
            DISCARDED_VERSIONS,
            get_discarded_versions(invoices, store.read(CLEAN_INVOICES)),
        )
    return store.read(CLEAN_INVOICES)


def publish_normalized(
    store: Store, invoices: DataFrame, line_items: DataFrame
) -> DataFrame:
    """Write both tables with normalized ids and return the misspellings that were replaced."""
    with store.transaction():
        store.write(MISSPELLINGS, find_id_misspellings(invoices, line_items))
        for table, df in (
            (NORMALIZED_INVOICES, invoices),
            (NORMALIZED_LINE_ITEMS, line_items),
        ):
            store.write(table, normalize_ids(df, store.read(MISSPELLINGS)))
    return store.read(MISSPELLINGS)
