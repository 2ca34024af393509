from tallywatch.operators import skew
from tallywatch.operators.lifetimes import alert_lifetimes
from tallywatch.queries import load_cross_check_sql, rules
from tallywatch.schemas import VENDOR
from tests.helpers import (
    assert_rows,
    invoices_on_dates,
    change,
    make_changes_df,
    day,
    connect_duckdb,
    invoice,
    make_invoices_df,
    make_line_items_df,
    void,
)


def test_alert_stays_active_after_text_change_and_can_be_raised_again(spark):
    changes = [
        change(1, "2025-01-01", invoice("late", "2020-02-01", None)),
        change(2, "2025-01-02T09:00", invoice("gone by night", "2020-03-31", None)),
        void(3, "2025-01-02T23:59:59", "gone by night"),
        change(4, "2025-01-03", invoice("late", "2020-03-31", None)),
        void(5, "2025-01-09", "late"),
    ]
    invoices_df = make_invoices_df(
        spark, invoices_on_dates(None, "2020-01-01", "2020-06-01")
    )
    lifetimes_df = alert_lifetimes(
        invoices_df, make_line_items_df(spark), make_changes_df(spark, changes * 2)
    )
    assert_rows(
        lifetimes_df.select("raised_on", "withdrawn_on", "delay_days"),
        [(None, day("2025-01-03"), None), (day("2025-01-09"), None, 1_683)],
    )


def test_partition_count_scales_with_replicated_history_not_input_size(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 10, raising=False)
    days = range(1, 31)
    changes = [
        change(n, f"2025-01-{n:02}", invoice(str(n), f"{1990 + n}-01-01")) for n in days
    ]
    lifetimes_df = alert_lifetimes(
        make_invoices_df(spark, []),
        make_line_items_df(spark),
        make_changes_df(spark, changes),
    )
    assert lifetimes_df.rdd.getNumPartitions() >= len(days) ** 2 / 10
    assert_rows(
        lifetimes_df.select("invoice_id", "raised_on", "withdrawn_on"),
        [(str(n), day(f"2025-01-{n:02}"), None) for n in days[1:]],
    )


def test_lifetimes_match_daily_feed_recompute(spark, awkward_dir, small_hot_keys):
    conn = connect_duckdb(awkward_dir)
    conn.sql("FROM invoice_changes").to_table("all_changes")
    change_dates = conn.sql(
        "SELECT DISTINCT changed_at::DATE FROM all_changes ORDER BY 1"
    ).fetchall()
    feed_sql = f"""SELECT alert_type, {VENDOR}, invoice_id, alert_date
        FROM ({load_cross_check_sql("republish_alert_csv")})"""
    active_since, withdrawn = {}, []
    for (as_of,) in [(None,), *change_dates]:
        predicate = f"changed_at::DATE <= '{as_of}'" if as_of else "false"
        conn.sql(f"FROM all_changes WHERE {predicate}").create_view("invoice_changes")
        alerts = set(conn.sql(feed_sql).fetchall())
        withdrawn += [
            (*alert, active_since[alert], as_of)
            for alert in active_since.keys() - alerts
        ]
        active_since = {alert: active_since.get(alert, as_of) for alert in alerts}
    intervals = withdrawn + [
        (*alert, raised_on, None) for alert, raised_on in active_since.items()
    ]
    assert withdrawn and any(active_since.values())
    assert_rows(
        rules.alert_lifetimes(spark, awkward_dir),
        [(*row, row[4] and (row[4] - row[3]).days) for row in intervals],
    )
