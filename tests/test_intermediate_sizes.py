"""Tests for the size of the intermediate tables that the models materialize."""

from collections.abc import Iterator
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tallywatch.models import vendor_links
from tallywatch.queries import predictions
from tallywatch.sources.scratch import Scratch
from tallywatch.sources.tables import read_invoices_and_lines


def bytes_of(table) -> int:
    files_df = table.sparkSession.read.format("binaryFile").load(table.inputFiles())
    return files_df.agg(F.sum("length")).first()[0] or 0


@pytest.fixture
def written() -> Iterator[list[int]]:
    """Record the size in bytes of each materialized intermediate table."""
    sizes = []
    original_materialize = Scratch.materialize

    def materialize_and_record_size(scratch, df):
        materialized_df = original_materialize(scratch, df)
        sizes.append(bytes_of(materialized_df))
        return materialized_df

    with patch.object(Scratch, "materialize", materialize_and_record_size):
        yield sizes


def test_vendor_links_do_not_materialize_unmatched_join_keys(
    spark, sample_dir, written
):
    input_dfs = read_invoices_and_lines(spark, sample_dir)
    assert vendor_links.score_successions(*input_dfs, vendor_links.MIN_SCORE).count()
    assert sum(written) < 2 * sum(map(bytes_of, input_dfs))


def test_vendor_inference_features_are_materialized_without_unused_ids(
    spark, sample_dir, written
):
    assert predictions.infer_missing_vendors(spark, sample_dir).count()
    assert sum(written) < 1.1 * sum(
        map(bytes_of, read_invoices_and_lines(spark, sample_dir))
    )
