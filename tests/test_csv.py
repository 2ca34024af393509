"""Tests for reading and writing CSV. The malformed records are synthetic."""

import csv
import math

import pytest

from tallywatch import (
    read_alerts,
    read_invoices,
    read_line_items,
    schemas,
    write_alerts,
)
from tallywatch.operators.csv_checks import add_line_numbers
from tallywatch.plans import cleaning
from tallywatch.queries import jobs, streams
from tallywatch.sources.csv_files import list_superseded_alert_paths
from tallywatch.sources.csv_lines import read_text_lines, restore_files
from tests import awkward_tables
from tests.helpers import (
    SimulatedCrash,
    assert_rows,
    day,
    make_df,
    invoice,
    line,
    setting,
    stop_before_commit,
)


def make_csv_lines_df(spark, *lines: str):
    return make_df(
        spark,
        [("f.csv", n, text) for n, text in enumerate(lines, 1)],
        schemas.CSV_LINES,
    )


def test_reader_keeps_malformed_records(spark, tmp_path):
    records = {
        "a,2020-01-05,,,,1e2,A": invoice("a", "2020-01-05", amount=100.0),
        "b,1/5/2020,2021-02-30,01.02.2024,soon,$5.00,A": invoice(
            "b", None, amount=None
        ),
        'c,,,,,"5,00"," A, \\"B\\" é"': invoice("c", None, ' A, "B" é', None),
        "short,2020-01-05": invoice("short", "2020-01-05", None, None),
        " long ,,,,,NaN,A,extra": invoice(" long ", None, amount=math.nan),
        "any,header": invoice("any", None, None, None),
        ",,,,,,": invoice(None, None, None, None),
    }
    (tmp_path / "in.csv").write_text(
        "\n".join(["any,header", "", *records]), encoding="utf-8"
    )
    assert_rows(read_invoices(spark, str(tmp_path)), records.values())


def test_reader_options_pass_through(spark, tmp_path):
    (tmp_path / "in.csv").write_text("i;l;;31.01.2020;10;widget\n")
    df = read_line_items(
        spark, str(tmp_path), sep=";", header=False, dateFormat="dd.MM.yyyy"
    )
    assert_rows(df, [line("i", end="2020-01-31")])


def test_alerts_round_trip_and_parse_as_standard_csv(spark, tmp_path):
    texts = ['a, "b"', " padded ", "ヌ\U0001f600", "back\\slash\\", '\\"', "two\nlines"]
    texts += ["#", "", None]
    rows = [(None, text, "rule", "vendor", "None", text) for text in texts]
    rows.append((day("2020-02-29"), "x", "rule", "vendor", "n/a", "x"))
    output_dir = tmp_path / "alerts"
    write_alerts(make_df(spark, rows, schemas.ALERTS), str(output_dir))
    assert_rows(read_alerts(spark, str(output_dir)), rows)

    parsed_texts = []
    for name in max(output_dir.glob("_manifest-*.txt")).read_text().splitlines():
        with (output_dir / name).open(encoding="utf-8", newline="") as file:
            parsed_texts += [record["alert_text"] for record in csv.DictReader(file)]
    assert sorted(parsed_texts) == sorted(row[1] or "" for row in rows)


def test_committed_write_replaces_feed_and_preserves_unrelated_files(spark, tmp_path):
    def publish(*texts: str) -> None:
        rows = [(None, text, "rule", "vendor", "n/a", "A") for text in texts]
        write_alerts(make_df(spark, rows, schemas.ALERTS), str(tmp_path))

    def read_published_texts() -> list[str]:
        return sorted(
            alert.alert_text for alert in read_alerts(spark, str(tmp_path)).collect()
        )

    (tmp_path / "keep.csv").write_text("header\nmine")
    with pytest.raises(FileNotFoundError):
        read_published_texts()
    publish("first", "first")
    with pytest.raises(SimulatedCrash), stop_before_commit(1):
        publish("stopped")
    assert read_published_texts() == ["first", "first"]
    publish("second")
    assert read_published_texts() == ["second"]
    publish()
    assert read_published_texts() == []
    assert (tmp_path / "keep.csv").read_text() == "header\nmine"
    assert len(list_superseded_alert_paths(spark, str(tmp_path))) == 2 + 3


def test_supports_long_unicode_file_names(spark, tmp_path):
    name = "счёт 100%+" * 16 + ".csv"
    records = {
        "invoice_csv": "i,2020-01-01,,,,10,A",
        "line_item_csv": "i,l,,2020-12-31,10,widget",
    }
    tables = {
        table: [(name, 1, "header"), (name, 2, text)] for table, text in records.items()
    }
    data_dir = awkward_tables.write(tmp_path, tables)
    readers = jobs.read_invoices, jobs.read_line_items
    for query in (*readers, jobs.alert_feed_from_csv, jobs.alert_feed_as_written):
        assert query(spark, data_dir).count() == 1
    streamed_df = streams.stream_invoice_csv_files(spark, data_dir)
    assert_rows(streamed_df, [(name, *invoice("i", "2020-01-01"))])


def test_large_file_is_restored_in_chunks_without_data_loss(spark, tmp_path):
    output_dir = tmp_path / "restored"
    restore_files(
        make_csv_lines_df(spark, "header", *map(str, range(50))), str(output_dir), 10
    )
    assert len(list(output_dir.glob("*/part-*"))) == 6
    ids_df = read_invoices(spark, str(output_dir)).select("invoice_id")
    assert_rows(ids_df, [(str(n),) for n in range(50)])


def test_line_numbers_are_consecutive_across_file_splits(
    spark, tmp_path, small_hot_keys
):
    line_counts = {"a b+c.csv": 400, "small.csv": 3}
    for name, count in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"line {n}\n" for n in range(1, count + 1))
        )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        assert_rows(
            add_line_numbers(read_text_lines(spark, str(tmp_path))),
            [
                (name, n, f"line {n}")
                for name, count in line_counts.items()
                for n in range(1, count + 1)
            ],
        )


def test_every_record_is_valid_or_quarantined(spark, store):
    long_name = 'x, \\"y\\" ' * 20_000
    invoice_csv_df = make_csv_lines_df(
        spark,
        "a faulty header",
        "sound,2020-01-05,,,,-1.5E1,A",
        "",
        f'quoted,,,,,"","{long_name}"',
        "short,2020-01-05",
        "long,,,,,1,A,",
        "dates,2020-1-5,2021-02-30,2020-01-05,soon,1,A",
        "nan,,,,,NaN,A",
        "overflow,,,,,1e999,A",
    )
    line_item_csv_df = make_csv_lines_df(
        spark, "header", "i,l,,,10,widget", 'i,l,,,"5,00",widget'
    )
    quarantined_df = cleaning.quarantine_csv_lines(
        store, invoice_csv_df, line_item_csv_df
    ).drop("file_name", "raw_text")
    assert_rows(
        quarantined_df,
        [
            ("invoice_csv", 5, 2, 0, False),
            ("invoice_csv", 6, 8, 0, False),
            ("invoice_csv", 7, 7, 3, False),
            ("invoice_csv", 8, 7, 0, True),
            ("invoice_csv", 9, 7, 0, True),
            ("line_item_csv", 3, 6, 0, True),
        ],
    )
    assert_rows(
        store.read(cleaning.VALID_INVOICES),
        [
            invoice("sound", "2020-01-05", amount=-15.0),
            invoice("quoted", None, long_name.replace("\\", ""), None),
        ],
    )
    assert_rows(store.read(cleaning.VALID_LINE_ITEMS), [line("i")])
