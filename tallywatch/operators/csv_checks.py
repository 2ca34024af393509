"""Strict validation of raw CSV lines, to catch malformed records the permissive reader accepts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tallywatch.functions.money import is_finite
from tallywatch.operators.running import with_row_number
from tallywatch.operators.skew import HotKeys
from tallywatch.schemas import CSV_LINES
from tallywatch.sources.csv_lines import is_blank

_QUOTED_FIELD = r'(?<![^,])"(?:[^"\\]++|\\.|"")*+"'
_DATE = r"^\d{4}-\d{2}-\d{2}\z"
_NUMBER = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

FAULT_COLUMNS = ("field_count", "bad_dates", "bad_amount")


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a per-file `line_no` to the output of `read_text_lines`, for files of any size."""
    hot_files = HotKeys.of(lines, ["file_path"])
    return with_row_number(
        lines, hot_files, ["split_start", "serial"], "line_no"
    ).select(*CSV_LINES.names)


def _field_count(line: Column) -> Column:
    stripped = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD, "")
    ).otherwise(line)
    return (
        F.octet_length(stripped) - F.octet_length(F.replace(stripped, F.lit(","))) + 1
    )


def _parse_strict(field: StructField) -> Column:
    """Cast a field to its type, returning null for malformed values and non-finite numbers."""
    raw_value = F.col("fields")[field.name]
    if field.dataType == StringType():
        return raw_value
    value = raw_value.try_cast(field.dataType)
    if field.dataType == DateType():
        return F.when(raw_value.rlike(_DATE), value)
    return F.when(raw_value.rlike(_NUMBER) & is_finite(value), value)


def validate_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV lines into typed records with `FAULT_COLUMNS` and an `is_sound` validity flag.

    Headers and blank lines are skipped. Empty fields are valid.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    parsed = (
        lines.where((F.col("line_no") != 1) & ~is_blank("raw_text"))
        .withColumn("fields", F.from_csv("raw_text", string_schema.simpleString()))
        .withColumns({field.name: _parse_strict(field) for field in schema})
    )

    def is_malformed(name: str) -> Column:
        return F.col("fields")[name].isNotNull() & F.col(name).isNull()

    date_columns = [field.name for field in schema if field.dataType == DateType()]
    checked = parsed.select(
        *CSV_LINES.names,
        *schema.names,
        _field_count(F.col("raw_text")).alias("field_count"),
        sum(is_malformed(name).cast("int") for name in date_columns).alias("bad_dates"),
        is_malformed("total_amount").alias("bad_amount"),
    )
    field_count_matches = F.col("field_count") == len(schema)
    return checked.withColumn(
        "is_sound",
        field_count_matches & (F.col("bad_dates") == 0) & ~F.col("bad_amount"),
    )
