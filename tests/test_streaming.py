"""Each delivery restarts the job from its checkpoint, so every step also tests recovery."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallywatch import Rules, Store
from tallywatch.schemas import INVOICE_CHANGES, INVOICES, LINE_ITEMS
from tallywatch.streaming import alerts, tables
from tallywatch.streaming.landing import (
    read_csv_stream,
    read_parquet_stream,
    replay_table,
)
from tallywatch.streaming.sink import Sink
from tests.helpers import (
    make_arrow_table,
    assert_rows,
    invoices_on_dates,
    buckets_read,
    change,
    day,
    invoice,
    make_invoices_df,
    line,
    monthly_invoices,
    stop_after_commit,
    stop_before_commit,
    void,
)


class StreamingJobHarness:
    def __init__(self, spark, base_dir: Path, track, table: str, *schemas):
        self.spark = spark
        self.track = track
        self.table = table
        self.sink = Sink(str(base_dir / "store"))
        self.landings = {
            base_dir / f"landing{n}": schema for n, schema in enumerate(schemas)
        }
        for landing_dir in self.landings:
            landing_dir.mkdir()

    def deliver(self, *rows_per_source: list[tuple]):
        """Write one file per source, process all available data, and return the output table."""
        for (landing_dir, schema), rows in zip(self.landings.items(), rows_per_source):
            file_index = len(list(landing_dir.iterdir()))
            pq.write_table(
                make_arrow_table(rows, schema), landing_dir / f"{file_index}.parquet"
            )
        streams = [
            read_parquet_stream(self.spark, str(path), s)
            for path, s in self.landings.items()
        ]
        self.track(*streams, self.sink).awaitTermination()
        return Store(self.spark, self.sink.path).read(self.table)


def test_late_invoices_update_then_retract_gap_alert(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, alerts.track_gap_alerts, alerts.ALERTS, INVOICES
    )
    rows = invoices_on_dates(None, "2020-01-01", "2020-06-01")
    rows += invoices_on_dates("B", "2020-01-01", "2021-01-01")
    assert_rows(job.deliver(rows).select("gap_days"), [(152,), (366,)])
    assert_rows(
        job.deliver(invoices_on_dates(None, "2020-02-01")).select("gap_days"),
        [(121,), (366,)],
    )
    assert_rows(
        job.deliver(invoices_on_dates(None, "2020-04-01")).select("gap_days"), [(366,)]
    )


def test_late_invoice_updates_baseline_of_later_spike(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, alerts.track_spike_alerts, alerts.ALERTS, INVOICES
    )
    assert_rows(
        job.deliver(monthly_invoices("A", 1000, 15000)).select("baseline"), [(8000.0,)]
    )
    assert_rows(
        job.deliver(monthly_invoices("A", 4000)).select("baseline"), [(10000.0,)]
    )
    assert_rows(job.deliver(monthly_invoices("A", 0.01)), [])


def test_late_invoice_clears_missing_alerts_only_if_rules_are_unchanged(
    spark, tmp_path
):
    job = StreamingJobHarness(
        spark, tmp_path, alerts.track_missing_alerts, alerts.ALERTS, INVOICES
    )
    invoices = monthly_invoices("A", *[1] * 6)
    assert job.deliver(invoices[:4] + invoices[5:]).count() == 31
    job.track = partial(alerts.track_missing_alerts, rules=Rules(min_run=2))
    with pytest.raises(StreamingQueryException, match="other rules"):
        job.deliver(invoices[4:5])
    job.track = alerts.track_missing_alerts
    assert_rows(job.deliver(), [])


def test_line_items_can_arrive_before_or_after_invoice_header(spark, tmp_path):
    job = StreamingJobHarness(
        spark,
        tmp_path,
        alerts.track_accrual_alerts,
        alerts.ALERTS,
        INVOICES,
        LINE_ITEMS,
    )
    headers = [
        invoice("lines first", "2020-01-01"),
        invoice("header first", "2020-01-01"),
    ]
    assert_rows(job.deliver(headers[1:], [line("lines first", end="2020-06-30")]), [])
    alerts_df = job.deliver(headers[:1], [line("header first", end="2020-07-31")])
    assert alerts_df.count() == 2
    updated_df = job.deliver([], [line("lines first", end="2020-12-31")])
    assert_rows(
        updated_df.select("invoice_id", "coverage_end"),
        [("lines first", day("2020-12-31")), ("header first", day("2020-07-31"))],
    )


@pytest.mark.parametrize(
    ("track", "schemas"),
    [
        (alerts.track_gap_alerts, [INVOICES]),
        (alerts.track_accrual_alerts, [INVOICES, LINE_ITEMS]),
    ],
)
def test_batch_reads_only_affected_bucket(spark, tmp_path, track, schemas):
    job = StreamingJobHarness(spark, tmp_path, track, alerts.ALERTS, *schemas)
    with buckets_read() as initial_reads:
        job.deliver([invoice(f"i{n}", "2020-01-01", f"v{n}") for n in range(100)])
    with buckets_read() as incremental_reads:
        assert (
            job.deliver([invoice("late", "2020-06-01", "v1", end="2020-12-31")]).count()
            == 1
        )
    assert (
        len(incremental_reads[alerts.SUMMARY]) == 1 < len(initial_reads[alerts.SUMMARY])
    )


def test_out_of_order_change_does_not_restore_voided_invoice(spark, tmp_path):
    job = StreamingJobHarness(
        spark,
        tmp_path,
        tables.track_latest_changes,
        tables.LATEST_CHANGES,
        INVOICE_CHANGES,
    )
    void_change = void(1, "2025-01-02", "i")
    job.deliver([void_change])
    assert_rows(
        job.deliver([change(2, "2025-01-01", invoice("i", "2020-01-01"))]),
        [void_change],
    )


def test_redelivered_change_is_deduplicated_across_batches(spark, tmp_path):
    job = StreamingJobHarness(
        spark,
        tmp_path,
        tables.track_change_intake,
        tables.CHANGE_INTAKE,
        INVOICE_CHANGES,
    )
    backdated_change = change(1, "2025-02-01T23:30", invoice("i", "2025-01-31"))
    job.deliver([backdated_change])
    intake_df = job.deliver([backdated_change, void(2, "2025-02-01", "j")])
    assert_rows(intake_df, [(day("2025-02-01"), 2, 1, 0, 1, 1)])


@pytest.mark.parametrize("stop", [stop_before_commit, stop_after_commit])
def test_batch_is_applied_exactly_once_on_failure_before_or_after_commit(
    spark, tmp_path, stop
):
    job = StreamingJobHarness(
        spark, tmp_path, tables.track_monthly_spend, tables.MONTHLY_SPEND, INVOICES
    )
    job.deliver([invoice("far ahead", "2044-01-01", "B"), invoice("a", "2020-01-01")])
    with pytest.raises(StreamingQueryException), stop(1):
        job.deliver([invoice("b", "2020-01-02")])
    assert_rows(job.deliver().select("invoice_count", "spend"), [(1, 10.0), (2, 20.0)])


def test_job_with_trigger_interval_keeps_ingesting_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    sink = Sink(str(tmp_path / "store"), interval="1 second")
    landing_dir.mkdir()
    query = tables.track_monthly_spend(
        read_parquet_stream(spark, str(landing_dir), INVOICES), sink
    )
    try:
        for file_number in (1, 2):
            pq.write_table(
                make_arrow_table(invoices_on_dates("A", "2020-01-01"), INVOICES),
                tmp_path / "next",
            )
            (tmp_path / "next").rename(landing_dir / f"{file_number}.parquet")
            # The first call may return after a trigger that listed files before this one arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            spend_df = Store(spark, sink.path).read(tables.MONTHLY_SPEND)
            assert_rows(spend_df.select("invoice_count"), [(file_number,)])
    finally:
        query.stop()


def test_each_csv_file_is_loaded_once_across_restarts(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    sink = Sink(str(tmp_path / "table"))
    landing_dir.mkdir()
    for filename in ("first one.csv", "second+100%.csv"):
        (landing_dir / filename).write_text("header\ni,2020-01-01,,,,10,A\n")
        sink.append(
            read_csv_stream(spark, str(landing_dir), INVOICES)
        ).awaitTermination()
    assert_rows(
        spark.read.parquet(sink.path),
        [(path.name, *invoice("i", "2020-01-01")) for path in landing_dir.iterdir()],
    )


def test_replay_runs_multiple_batches_and_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    sink = Sink(str(tmp_path / "store"))
    invoices_df = make_invoices_df(spark, monthly_invoices("A", *[1] * 12)).coalesce(1)
    stream_df = replay_table(invoices_df, str(tmp_path / "landing"), batches=4)
    tables.track_monthly_spend(stream_df, sink).awaitTermination()
    assert Store(spark, sink.path).version == 4
    assert spark.conf.getAll == original_conf
