"""Tests for reruns, date ranges and crash recovery in the feed, backfill and cleaning jobs."""

import math

import pytest

from tallywatch import AS_WRITTEN
from tallywatch.plans import backfill, cleaning, feeds
from tests.helpers import (
    SimulatedCrash,
    assert_rows,
    invoices_on_dates,
    day,
    invoice,
    make_invoices_df,
    make_line_items_df,
    reopen_store,
    stop_before_commit,
)

YEARLY_INVOICES = invoices_on_dates(
    "A", "2019-01-10", "2020-01-10", "2021-02-10", "2022-03-10", "2023-04-10"
)


def run_backfill(store, rows, *months: str, **options) -> None:
    spark = store.spark
    input_dfs = make_invoices_df(spark, rows), make_line_items_df(spark)
    backfill.backfill_alerts(store, *input_dfs, *map(day, months), **options)


def folders_by_month(store) -> dict[str, str]:
    store = reopen_store(store)
    return {name[-10:-3]: store.folder(name) for name in store.tables}


def test_rerun_overwrites_alert_table(spark, store):
    initial_alerts = feeds.publish_feed(
        store, make_invoices_df(spark, YEARLY_INVOICES), make_line_items_df(spark)
    ).collect()
    feeds.publish_feed(
        reopen_store(store),
        make_invoices_df(spark, YEARLY_INVOICES[:3]),
        make_line_items_df(spark),
    )
    expected = [row for row in initial_alerts if row.alert_date.year < 2022]
    assert len(expected) == 2
    assert_rows(reopen_store(store).read(feeds.ALERTS), expected)


def test_adjacent_ranges_match_full_backfill(spark, store):
    run_backfill(store, YEARLY_INVOICES, "2021-02-01", "2030-01-01")
    assert list(folders_by_month(store)) == ["2021-02", "2022-03", "2023-04"]
    run_backfill(store, YEARLY_INVOICES, "2000-01-01", "2021-01-01")
    full_feed_df = feeds.publish_feed(
        store, make_invoices_df(spark, YEARLY_INVOICES), make_line_items_df(spark)
    )
    assert_rows(backfill.read_stored_alerts(store), full_feed_df)


def test_open_ended_backfill_keeps_alerts_with_null_dates(store):
    run_backfill(
        store,
        [YEARLY_INVOICES[0], invoice("undated", None, amount=50_000.0)],
        rules=AS_WRITTEN,
    )
    manifest_df = backfill.build_backfill_manifest(store)
    assert_rows(manifest_df.select("alert_month", "spike_alerts"), [(None, 1)])


def test_range_rerun_overwrites_only_its_partitions_and_drops_empty_ones(store):
    run_backfill(store, YEARLY_INVOICES)
    before = folders_by_month(store)
    run_backfill(
        store, YEARLY_INVOICES[:2] + YEARLY_INVOICES[3:4], "2021-01-01", "2022-12-01"
    )
    after = folders_by_month(store)
    assert list(after) == ["2020-01", "2022-03", "2023-04"]
    assert [month for month in after if after[month] != before[month]] == ["2022-03"]


@pytest.mark.parametrize("earlier_run", [False, True])
def test_resumed_backfill_processes_only_uncommitted_months(store, earlier_run):
    if earlier_run:
        run_backfill(store, YEARLY_INVOICES)
    two_vendor_rows = YEARLY_INVOICES + [(*row[:-1], "B") for row in YEARLY_INVOICES]
    with pytest.raises(SimulatedCrash), stop_before_commit(4):
        run_backfill(store, two_vendor_rows, months_per_step=1)
    committed_paths = {
        month: path for month, path in folders_by_month(store).items() if month < "2022"
    }
    assert len(committed_paths) == 2

    store = reopen_store(store)
    run_backfill(store, two_vendor_rows, resume=True)
    assert folders_by_month(store).items() > committed_paths.items()
    assert_rows(
        backfill.build_backfill_manifest(store).select("alerts", "gap_alerts"),
        [(2, 2)] * 4,
    )


def test_deduplication_stores_discarded_versions_separately(spark, store):
    retained = invoice("i", "2020-01-02", amount=math.nan)
    discarded = [invoice("i", "2020-01-02", amount=1e9), invoice("i", None)]
    null_id_rows = [invoice(None, "2020-01-01"), invoice(None, "2020-01-02")]
    rows = [
        retained,
        retained,
        *discarded,
        discarded[0],
        *null_id_rows,
        null_id_rows[0],
    ]
    deduplicated_df = cleaning.publish_deduplicated(
        store, make_invoices_df(spark, rows)
    )
    assert_rows(
        deduplicated_df,
        [(*retained, 5, 3), (*null_id_rows[0], 2, 1), (*null_id_rows[1], 1, 1)],
    )
    assert_rows(
        reopen_store(store).read(cleaning.DISCARDED_VERSIONS),
        [(*discarded[0], 2), (*discarded[1], 1)],
    )
