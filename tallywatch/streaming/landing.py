"""Streaming readers for landing directories, and helpers to replay historical data through them."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallywatch.sources import csv_lines
from tallywatch.sources.csv_files import INPUT_OPTIONS
from tallywatch.sources.files import Folder

REPLAY_BATCHES = 3


def _create_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    # By default Spark ignores files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in a landing directory."""
    return _create_stream_reader(spark, schema, files_per_batch).parquet(
        landing_dir, recursiveFileLookup=True
    )


def read_csv_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the CSV files in a landing directory, adding each record's source `file_name`."""
    records = (
        _create_stream_reader(spark, schema, files_per_batch)
        .options(**INPUT_OPTIONS)
        .csv(landing_dir)
    )
    return records.select(
        csv_lines.source_file_name().alias("file_name"), *schema.names
    )


def _compute_files_per_batch(
    spark: SparkSession, landing_dir: str, batches: int
) -> int:
    return math.ceil(Folder(spark, landing_dir).count("*/part-*") / batches)


def replay_table(
    df: DataFrame, landing_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Write a table to a new directory and stream it, split round-robin into micro-batches."""
    spark = df.sparkSession
    batched_df = df.withColumn("delivery", F.monotonically_increasing_id() % batches)
    batched_df.write.partitionBy("delivery").parquet(landing_dir)
    files_per_batch = _compute_files_per_batch(spark, landing_dir, batches)
    if not files_per_batch:
        # An empty file still triggers a micro-batch, so the job creates its tables.
        df.write.parquet(f"{landing_dir}/delivery=0")
    return read_parquet_stream(spark, landing_dir, df.schema, files_per_batch)


def replay_csv(
    lines: DataFrame,
    landing_dir: str,
    schema: StructType,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Restore a table of CSV lines to a new directory and stream it like `read_csv_stream`."""
    spark = lines.sparkSession
    csv_lines.restore_files(lines, landing_dir)
    schema_with_chunk = StructType([*schema.fields]).add(csv_lines.CHUNK, "string")
    reader = _create_stream_reader(
        spark, schema_with_chunk, _compute_files_per_batch(spark, landing_dir, batches)
    )
    # Readers of the landing directory ignore names that start with an underscore.
    file_names = lines.select(csv_lines.line_chunk_id(), "file_name").distinct()
    file_names.write.parquet(f"{landing_dir}/_pieces/names")
    file_names = spark.read.schema(file_names.schema).parquet(
        f"{landing_dir}/_pieces/names"
    )
    records = reader.csv(landing_dir, header=True).join(file_names, csv_lines.CHUNK)
    return records.select("file_name", *schema.names)
