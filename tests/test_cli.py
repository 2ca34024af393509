import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallywatch import Store, read_alerts, schemas
from tallywatch.cli import main
from tallywatch.plans import cleaning, feeds, ledger
from tallywatch.queries import catalog
from tests.helpers import (
    SimulatedCrash,
    make_arrow_table,
    assert_rows,
    invoices_on_dates,
    stop_before_commit,
    void,
)

BILLING_DAYS = ("2020-01-10", "2020-02-10", "2020-03-10", "2020-04-10", "2020-08-10")


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that resolves `./name` in a temp directory of small input files."""
    records = "".join(
        f"A-{billing_date},{billing_date},,,,10,A\n" for billing_date in BILLING_DAYS
    )
    (tmp_path / "csv").mkdir()
    (tmp_path / "line_csv").mkdir()
    (tmp_path / "csv/invoices.csv").write_text(f"header\n{records}")
    (tmp_path / "line_csv/lines.csv").write_text(
        "header\nA-2020-01-10,l,,2020-12-31,10\n"
    )
    tables = {
        "invoices": (invoices_on_dates("A", *BILLING_DAYS), schemas.INVOICES),
        "lines": ([], schemas.LINE_ITEMS),
        "changes": ([void(1, "2025-01-01", "A-2020-08-10")], schemas.INVOICE_CHANGES),
    }
    for name, (rows, schema) in tables.items():
        (tmp_path / f"{name}.parquet").mkdir()
        pq.write_table(
            make_arrow_table(rows, schema), tmp_path / f"{name}.parquet/part.parquet"
        )

    def run_command(command: str) -> Store:
        main(
            [
                str(tmp_path / arg) if arg.startswith(".") else arg
                for arg in command.split()
            ]
        )
        return Store(spark, str(tmp_path / "out"))

    return run_command


def count_csv_feed_rows(store: Store) -> int:
    return read_alerts(store.spark, store.path).count()


def test_csv_feed_is_printed_and_replaced_only_on_commit(run, capsys):
    command = "feed ./csv ./line_csv/lines.csv ./out"
    assert count_csv_feed_rows(run(command)) == 2 + 31
    stdout = capsys.readouterr().out
    assert stdout.count("no_invoice_recieved") == 5 and "accrual_alert" in stdout

    with pytest.raises(SimulatedCrash), stop_before_commit(1):
        run(f"{command} --as-written")
    assert count_csv_feed_rows(run("feed-files ./out")) == 2 + 31
    assert all(Path(file).is_file() for file in capsys.readouterr().out.splitlines())
    assert count_csv_feed_rows(run(f"{command} --as-written")) == 2 + 62
    capsys.readouterr()
    run("superseded ./out")
    assert capsys.readouterr().out.count("/_run-") == 2


def test_store_feed_accepts_thresholds(run):
    command = "store-feed ./invoices.parquet ./lines.parquet ./out"
    assert run(command).read(feeds.ALERTS).count() == 1 + 31
    assert (
        run(f"{command} --min-gap-days 30 --min-run 5").read(feeds.ALERTS).count() == 3
    )


def test_backfill_accepts_month_range(run):
    store = run(
        "backfill ./invoices.parquet ./lines.parquet ./out --first 2020-06 --last 2020-08"
    )
    assert store.tables == ["alert_month=2020-08-01"]


def test_quarantine_and_deduplicate(run):
    quarantined_df = run("quarantine ./csv ./line_csv/lines.csv ./out").read(
        cleaning.QUARANTINE
    )
    assert_rows(
        quarantined_df.select("file_name", "line_no", "field_count"),
        [("lines.csv", 2, 5)],
    )
    assert (
        run("deduplicate ./invoices.parquet ./out")
        .read(cleaning.CLEAN_INVOICES)
        .count()
        == 5
    )


def test_load_and_merge(run):
    run("load ./invoices.parquet ./out --monthly-spend --line-items ./lines.parquet")
    store = run("merge ./changes.parquet ./out --by-month --line-items ./lines.parquet")
    assert store.read(ledger.MONTHLY_SPEND).count() == 4
    assert store.read(ledger.ALERTS).count() == 0


def test_ingest_and_stream(spark, run, tmp_path):
    run("ingest ./csv ./typed")
    assert spark.read.parquet(str(tmp_path / "typed")).count() == 5
    run("ingest ./line_csv ./typed_lines --kind line_items")
    assert (
        run("stream accrual-alerts ./typed ./typed_lines ./out").read("alerts").count()
        == 1
    )
    with pytest.raises(SystemExit, match="2 landing"):
        run("stream accrual-alerts ./typed ./out")


def test_query_accepts_date_and_store_options(run):
    store = run("query lapsed_regular_vendors . --date 2020-06-30 --store ./out")
    assert_rows(store.read("lapsed_regular_vendors").select("silent_days"), [(81,)])
    with pytest.raises(SystemExit, match="takes no date"):
        run("query vendor_gap_alerts . --date 2020-06-30")


def test_every_query_is_listed_with_description(capsys):
    main(["queries"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in entries if description.endswith(".")] == list(
        catalog()
    )


def test_every_query_is_documented():
    page = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    documented = dict(re.findall(r"^\| `(\w+)`[^|]*\| (.*?) \|", page, re.MULTILINE))
    assert documented == {name: query.__doc__ for name, query in catalog().items()}
