"""Readers for the input tables, each stored as `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch import schemas

TABLE_SCHEMAS = {
    "invoices": schemas.INVOICES,
    "line_items": schemas.LINE_ITEMS,
    "invoice_csv": schemas.CSV_LINES,
    "line_item_csv": schemas.CSV_LINES,
    "invoice_changes": schemas.INVOICE_CHANGES,
    "vendor_links": schemas.VENDOR_LINKS,
    "invoice_reviews": schemas.INVOICE_REVIEWS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def invoices_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoices")


def read_invoices_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return invoices_in(spark, data_dir), read_table(spark, data_dir, "line_items")
