"""Test helpers for building small inputs and comparing results."""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from datetime import date, datetime
from itertools import count
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywatch import Store, schemas
from tallywatch.sources.files import Folder
from tallywatch.sources.tables import TABLE_SCHEMAS


def day(text: str | date | None) -> date | None:
    return date.fromisoformat(text) if isinstance(text, str) else text


def invoice(
    id_, invoice_date, vendor="A", amount=10.0, *, due=None, start=None, end=None
) -> tuple:
    return (id_, day(invoice_date), day(due), day(start), day(end), amount, vendor)


def line(
    invoice_id, item="widget", amount=10.0, *, start=None, end=None, id_="l"
) -> tuple:
    return (invoice_id, id_, day(start), day(end), amount, item)


def change(change_id: int, changed_at: str, row: tuple) -> tuple:
    return (change_id, datetime.fromisoformat(changed_at), False, *row)


def void(change_id: int, changed_at: str, invoice_id: str) -> tuple:
    return (
        change_id,
        datetime.fromisoformat(changed_at),
        True,
        invoice_id,
        *[None] * 6,
    )


def invoices_on_dates(vendor: str | None, *dates: str) -> list[tuple]:
    return [
        invoice(f"{vendor}-{invoice_date}", invoice_date, vendor)
        for invoice_date in dates
    ]


def monthly_invoices(vendor: str | None, *amounts: float | None) -> list[tuple]:
    """Build one invoice per amount, dated the 15th of consecutive months from January 2020."""
    return [
        invoice(f"{vendor}-{n}", date(2020 + n // 12, n % 12 + 1, 15), vendor, amount)
        for n, amount in enumerate(amounts)
    ]


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_invoices_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, schemas.INVOICES)


def make_line_items_df(spark: SparkSession, rows: Iterable[Sequence] = ()) -> DataFrame:
    return make_df(spark, rows, schemas.LINE_ITEMS)


def make_changes_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, schemas.INVOICE_CHANGES)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def started_together(request, test: Callable, work: Callable) -> Iterator[Callable]:
    """Run `work` concurrently for each selected case of `test`, and yield a result getter.

    A small Spark job uses only one core, so running several concurrently is much faster.
    """
    cases = [
        item.callspec.params for item in request.session.items if item.function is test
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {frozenset(case.items()): pool.submit(work, **case) for case in cases}
    try:
        yield lambda **case: futures[frozenset(case.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)


def reopen_store(store: Store) -> Store:
    """Reopen the store at its latest committed version, as another job would see it."""
    return Store(store.spark, store.path)


@contextmanager
def buckets_read() -> Iterator[dict[str, set[int]]]:
    """Record the bucket ids in all paths passed to Spark's Parquet reader, by table."""
    buckets_by_table = defaultdict(set)
    original_parquet = DataFrameReader.parquet

    def record_and_read(reader: DataFrameReader, *paths: str, **options) -> DataFrame:
        for table, bucket in re.findall(
            r"(\w+)/run=[\w-]+(?:/_bucket=(\d+))?", " ".join(paths)
        ):
            buckets_by_table[table].add(int(bucket))
        return original_parquet(reader, *paths, **options)

    with patch.object(DataFrameReader, "parquet", record_and_read):
        yield buckets_by_table


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def _crash_at_commit(number: int, completed: bool) -> AbstractContextManager:
    original_publish = Folder.publish
    call_counter = count(1)

    def publish_or_crash(folder: Folder, name: str, text: str) -> None:
        should_crash = next(call_counter) == number
        if completed or not should_crash:
            original_publish(folder, name, text)
        if should_crash:
            raise SimulatedCrash

    return patch.object(Folder, "publish", publish_or_crash)


def stop_before_commit(number: int) -> AbstractContextManager:
    return _crash_at_commit(number, completed=False)


def stop_after_commit(number: int) -> AbstractContextManager:
    return _crash_at_commit(number, completed=True)


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        floats = [value for value in row if isinstance(value, float)]
        return non_floats, [
            (math.isnan(value), 0 if math.isnan(value) else value) for value in floats
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-8)
    return actual == expected


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    """Assert that rows match in any order, counting duplicates, with a small float tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_match, actual_row, expected_row)
        ):
            raise AssertionError(
                f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
            )
    if len(actual) != len(expected):
        extra_rows = actual[len(expected) :] or expected[len(actual) :]
        raise AssertionError(
            f"{len(actual)} rows, not {len(expected)}; one more is {extra_rows[0]}"
        )
