from unittest.mock import patch

import pytest

from tallywatch import AS_WRITTEN, Rules, alert_feed, with_alert_id
from tallywatch.operators.feed import vendor_alerts_from_days
from tallywatch.plans.ledger import ALERTS, MONTHLY_SPEND, Ledger
from tallywatch.queries import load_cross_check_sql
from tallywatch.schemas import VENDOR
from tallywatch.sources.tables import read_invoices_and_lines, read_table
from tests.helpers import (
    SimulatedCrash,
    assert_rows,
    invoices_on_dates,
    buckets_read,
    change,
    make_changes_df,
    day,
    connect_duckdb,
    invoice,
    make_invoices_df,
    make_line_items_df,
    reopen_store,
    setting,
    stop_before_commit,
    void,
)

EXTRACT = [invoice("moved", "2020-01-10"), invoice("kept", "2020-01-10", "K")]
CHANGES = [
    change(1, "2025-01-31T23:59:59", invoice("moved", "2020-02-10", "B")),
    change(2, "2025-02-01T00:00:00", invoice("new", "2020-02-11", "B")),
    void(3, "2025-03-05T00:00:00", "moved"),
]


def test_merge_ignores_stale_out_of_order_changes(spark, store):
    ledger = Ledger(store)
    ledger.load(make_invoices_df(spark, EXTRACT))
    for change_row in reversed(CHANGES):
        ledger.merge(make_changes_df(spark, [change_row]))
    ledger.merge(make_changes_df(spark, CHANGES))
    assert_rows(ledger.invoices(), [EXTRACT[1], invoice("new", "2020-02-11", "B")])


def test_batches_commit_atomically_and_restart_skips_committed_batches(spark, store):
    ledger = Ledger(store)
    ledger.load(make_invoices_df(spark, EXTRACT), monthly_spend=True)
    with pytest.raises(SimulatedCrash), stop_before_commit(2):
        ledger.merge_by_month(make_changes_df(spark, CHANGES))

    ledger = Ledger(reopen_store(store))
    unchanged_row = ("K", day("2020-01-01"), 1, 10.0, day("2020-01-10"))
    assert_rows(ledger.invoices(), [EXTRACT[1], invoice("moved", "2020-02-10", "B")])
    assert_rows(
        ledger.store.read(MONTHLY_SPEND),
        [unchanged_row, ("B", day("2020-02-01"), 1, 10.0, day("2020-02-10"))],
    )

    ledger.merge_by_month(make_changes_df(spark, CHANGES))
    assert ledger.store.version == 1 + len(CHANGES)
    monthly_df = ledger.store.read(MONTHLY_SPEND)
    assert_rows(
        monthly_df,
        [unchanged_row, ("B", day("2020-02-01"), 1, 10.0, day("2020-02-11"))],
    )
    all_versions_df = spark.read.parquet(*monthly_df.inputFiles())
    assert all_versions_df.where(f"{VENDOR} = 'K'").count() == 1


def test_month_with_new_changes_is_merged_again(spark, store):
    ledger = Ledger(store)
    ledger.load(make_invoices_df(spark, EXTRACT))
    ledger.merge_by_month(make_changes_df(spark, CHANGES[2:]))
    ledger.merge_by_month(
        make_changes_df(spark, [CHANGES[2], void(4, "2025-03-01", "kept")])
    )
    assert_rows(ledger.invoices(), [])


def test_distinct_batches_with_duplicate_changes_are_both_merged(spark, store):
    ledger = Ledger(store)
    ledger.load(make_invoices_df(spark, EXTRACT), monthly_spend=True)
    for change_row in (void(1, "2025-03-01", "moved"), void(2, "2025-03-02", "kept")):
        ledger.merge_by_month(make_changes_df(spark, [change_row, change_row]))
    assert_rows(store.read(MONTHLY_SPEND), [])


def test_late_arriving_invoice_withdraws_invalidated_alert(spark, store):
    ledger = Ledger(store)
    ledger.load(
        make_invoices_df(spark, invoices_on_dates("A", "2020-01-01", "2020-05-01")),
        make_line_items_df(spark),
    )
    ledger.merge(
        make_changes_df(spark, [change(1, "2025-01-01", invoice("late", "2020-03-01"))])
    )
    alert_changes_df = ledger.alert_changes().select("status", "alert_date")
    assert_rows(alert_changes_df, [("withdrawn", day("2020-05-01"))])
    assert_rows(store.read(ALERTS), [])

    with pytest.raises(ValueError, match="other rules"):
        Ledger(store, AS_WRITTEN).merge(make_changes_df(spark, []))


def test_merge_runs_vendor_rules_once_and_writes_each_alert_once(spark, store):
    ledger = Ledger(store)
    ledger.load(
        make_invoices_df(spark, invoices_on_dates(None, "2020-01-01", "2020-05-01")),
        make_line_items_df(spark),
    )
    date_change = change(
        1, "2025-01-01", invoice("None-2020-05-01", "2020-06-01", None)
    )
    patch_target = "tallywatch.plans.ledger.vendor_alerts_from_days"
    with patch(patch_target, wraps=vendor_alerts_from_days) as vendor_rules_spy:
        ledger.merge(make_changes_df(spark, [date_change]))
    assert vendor_rules_spy.call_count == 1
    assert_rows(store.read(ALERTS).select("alert_date"), [(day("2020-06-01"),)])
    assert spark.read.parquet(*store.read(ALERTS).inputFiles()).count() == 3


def test_failed_load_commits_no_tables(spark, store):
    with pytest.raises(SimulatedCrash), patch(
        "tallywatch.plans.ledger._line_ends", side_effect=SimulatedCrash
    ):
        Ledger(store).load(make_invoices_df(spark, EXTRACT), make_line_items_df(spark))
    assert store.tables == reopen_store(store).tables == []


def test_merge_can_be_retried_on_same_store_after_partial_failure(spark, store):
    extract_df = make_invoices_df(
        spark, invoices_on_dates("A", "2020-01-01", "2020-05-01")
    )
    Ledger(store).load(extract_df, make_line_items_df(spark))
    changes_df = make_changes_df(spark, [void(1, "2025-01-01", "A-2020-05-01")])
    with pytest.raises(ValueError, match="other rules"):
        Ledger(store, AS_WRITTEN).merge_by_month(changes_df)
    Ledger(store).merge_by_month(changes_df)
    assert_rows(reopen_store(store).read(ALERTS), [])


def test_incremental_refresh_matches_full_recompute_and_is_idempotent(
    spark, store, awkward_dir
):
    conn = connect_duckdb(awkward_dir)
    conn.sql(load_cross_check_sql("merge_invoice_changes")).to_table("merged")
    conn.table("merged").create_view("invoices")
    expected = conn.sql(load_cross_check_sql("alert_feed")).fetchall()

    invoices_df, line_items_df = read_invoices_and_lines(spark, awkward_dir)
    ledger = Ledger(store)
    ledger.load(invoices_df, line_items_df)
    for _ in range(2):
        ledger.merge(read_table(spark, awkward_dir, "invoice_changes"))
        assert_rows(reopen_store(store).read(ALERTS), expected)
    assert_rows(ledger.alert_changes(after_version=store.version - 1), [])


def test_custom_rules_and_late_line_items_match_full_recompute(
    spark, store, awkward_dir
):
    invoices_df, line_items_df = read_invoices_and_lines(spark, awkward_dir)
    rules = Rules(min_gap_days=7, baseline="all_history", span="overrun")
    ledger = Ledger(store, rules)
    ledger.load(
        invoices_df, line_items_df.where("hash(line_item_id, period_end_date) % 2 = 0")
    )
    ledger.add_lines(line_items_df)
    ledger.merge(read_table(spark, awkward_dir, "invoice_changes"))
    assert_rows(
        store.read(ALERTS),
        with_alert_id(alert_feed(ledger.invoices(), line_items_df, rules)),
    )


def test_small_batch_reads_only_affected_buckets(spark, store, sample_dir):
    invoices_df, line_items_df = read_invoices_and_lines(spark, sample_dir)
    with setting(spark, "spark.sql.shuffle.partitions", "64"):
        Ledger(store).load(invoices_df, line_items_df, monthly_spend=True)
    changes = [
        change(n, "2025-01-01", invoice(f"late {n}", f"202{n}-01-01"))
        for n in range(10)
    ]
    with buckets_read() as buckets_by_table:
        Ledger(store).merge(make_changes_df(spark, changes))
    assert (
        set(buckets_by_table) == set(store.tables)
        and max(map(len, buckets_by_table.values())) <= 10
    )
    assert Ledger(store).alert_changes().count() == 9
