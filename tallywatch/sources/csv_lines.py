"""Convert between CSV files and tables of text lines (`file_name`, `line_no`, `raw_text`)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_PER_CHUNK = 20_000

# The partition column of restored files. Its value is "<chunk number>-<file name hash>".
CHUNK = "piece"


def is_blank(col_name: str) -> Column:
    """Check whether Spark's CSV reader would skip the line in `col_name` as empty."""
    return ~F.col(col_name).rlike(r"[^\x00-\x20]")


def source_file_name() -> Column:
    """Return the URL-decoded name of each row's source file."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def line_chunk_id(lines_per_chunk: int = LINES_PER_CHUNK) -> Column:
    """Return a line's `CHUNK` value. The file name is hashed to always fit in a directory name."""
    chunk_number = F.floor(F.col("line_no") / lines_per_chunk)
    return F.concat_ws(
        "-", chunk_number.cast("string"), F.sha2("file_name", 256)
    ).alias(CHUNK)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as lines. Sort by `split_start`, then `serial`, for order within a file."""
    return spark.read.text(path, recursiveFileLookup=True).select(
        "_metadata.file_path",
        source_file_name().alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("raw_text"),
    )


def restore_files(
    lines: DataFrame, output_dir: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> None:
    """Rebuild source files from `lines` in a new directory, with one subdirectory per chunk.

    Large files are split into chunks so that no task has to write one in full. A chunk without the
    original header gets a placeholder, because readers skip the first line of every file.
    """
    chunked_lines = lines.select(line_chunk_id(lines_per_chunk), "line_no", "raw_text")
    placeholder_headers = (
        chunked_lines.groupBy(CHUNK)
        .agg(
            F.bool_or((F.col("line_no") == 1) & ~is_blank("raw_text")).alias(
                "has_header"
            )
        )
        .where(~F.col("has_header"))
        .select(CHUNK, F.lit(0).alias("line_no"), F.lit("continued").alias("raw_text"))
    )
    (
        chunked_lines.unionByName(placeholder_headers)
        .repartition(CHUNK)
        .sortWithinPartitions(CHUNK, "line_no")
        .drop("line_no")
        .write.partitionBy(CHUNK)
        .text(output_dir)
    )
