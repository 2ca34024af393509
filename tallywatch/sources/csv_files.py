"""CSV readers and writers.

The readers are permissive: the header line is skipped without validation, fields are mapped by
position, short records are padded, long ones are truncated, and unparseable values become null.
No record is dropped. `tallywatch.plans.cleaning` detects the records that this would corrupt.

Every run publishes the feed under the same path:

    <path>/_run-2-1a2b3c4d/part-*.csv     data files for the second run
    <path>/_manifest-0000000002.txt       their names, one per line

The last manifest in sort order defines the current feed. It is published only after its data
files are complete, so readers always see one complete run, even if the next write is in progress
or was interrupted.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallywatch import schemas
from tallywatch.sources.files import Folder

INPUT_OPTIONS = {"header": True, "recursiveFileLookup": True}

_MANIFEST_GLOB = "_manifest-*.txt"

# Escape quotes by doubling them, as spreadsheets expect, and preserve surrounding whitespace.
_OUTPUT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_invoices(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read invoice headers from a CSV file or directory, passing `options` to Spark's reader."""
    return spark.read.options(**INPUT_OPTIONS | options).csv(path, schemas.INVOICES)


def read_line_items(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read line items from a CSV file or directory, passing `options` to Spark's reader."""
    return spark.read.options(**INPUT_OPTIONS | options).csv(path, schemas.LINE_ITEMS)


def _parse_run_number(path: str) -> int:
    return int(path.rsplit("/")[-1].removesuffix(".txt").split("-")[1])


def write_alerts(alerts: DataFrame, path: str) -> None:
    """Publish the six alert columns of a feed, or of a single rule, as the CSV feed at `path`.

    The new run supersedes any earlier feed. No existing file is modified or deleted.
    """
    feed_dir = Folder(alerts.sparkSession, path)
    run_number = (
        max(map(_parse_run_number, feed_dir.glob(_MANIFEST_GLOB)), default=0) + 1
    )
    run = f"_run-{run_number}-{uuid4().hex[:8]}"
    alerts.select(*schemas.ALERTS.names).write.options(**_OUTPUT_OPTIONS).csv(
        f"{feed_dir.path}/{run}"
    )
    file_names = [file.rsplit("/")[-1] for file in feed_dir.glob(f"{run}/part-*")]
    feed_dir.publish(
        f"_manifest-{run_number:010d}.txt",
        "".join(f"{run}/{name}\n" for name in file_names),
    )


def list_current_alert_files(spark: SparkSession, path: str) -> list[str]:
    """List the data files in the latest manifest of the CSV feed at `path`."""
    feed_dir = Folder(spark, path)
    manifest = feed_dir.read_last(_MANIFEST_GLOB)
    if manifest is None:
        raise FileNotFoundError(f"No feed has been published at {path}")
    return [f"{feed_dir.path}/{name}" for name in manifest.splitlines()]


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the alerts at `path` exactly as written by the last completed `write_alerts` call."""
    # Use a null marker absent from the data, so an empty field is null and "" is an empty string.
    reader = spark.read.options(**_OUTPUT_OPTIONS, multiLine=True, nullValue="\0")
    return reader.csv(list_current_alert_files(spark, path), schemas.ALERTS)


def list_superseded_alert_paths(spark: SparkSession, path: str) -> list[str]:
    """List paths left by superseded and interrupted runs, for a retention policy to expire."""
    feed_dir = Folder(spark, path)
    *older_manifests, latest_manifest = feed_dir.glob(_MANIFEST_GLOB) or [None]
    if latest_manifest is None:
        return []
    current_run = feed_dir.read_last(latest_manifest.rsplit("/")[-1]).split("/")[0]
    candidate_runs = [
        run
        for run in feed_dir.glob("_run-*")
        if _parse_run_number(run) <= _parse_run_number(latest_manifest)
    ]
    return older_manifests + [
        run for run in candidate_runs if not run.endswith(f"/{current_run}")
    ]
