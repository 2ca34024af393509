"""Test the named queries on small inputs against hand-calculated results."""

import math
from datetime import datetime

import pytest

from tallywatch.queries import catalog
from tallywatch.schemas import VENDOR
from tests import awkward_tables
from tests.helpers import (
    assert_rows,
    invoices_on_dates,
    change,
    day,
    invoice,
    line,
    monthly_invoices,
    void,
)

GAP = "vendor_not_seen_in_a_while"
ACCRUAL = "accrual_alert"
SPIKE = "large_month_increase_mtd"
MISSING = "no_invoice_recieved"


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables; all others are empty."""

    def run_query(name: str, invoices: list[tuple] = (), *args, **tables: list[tuple]):
        data_dir = awkward_tables.write(tmp_path, {"invoices": invoices, **tables})
        return catalog()[name](spark, data_dir, *args)

    return run_query


def days(*date_strings: str | None) -> list:
    return list(map(day, date_strings))


def invoices_in_months(vendor: str | None, *months: int) -> list[tuple]:
    """Return invoices dated the 15th of the given months, where month 1 is January 2020."""
    all_invoices = monthly_invoices(vendor, *[10.0] * max(months))
    return [all_invoices[month - 1] for month in months]


def test_calendar_buckets(run):
    rows = [invoice("a", "2020-03-31"), invoice("b", "2020-04-01"), invoice("c", None)]
    assert_rows(
        run("calendar_buckets", rows),
        [
            ("a", "A", *days("2020-03-31", "2020-03-01", "2020-01-01"), 2020, 1, 3),
            ("b", "A", *days("2020-04-01", "2020-04-01", "2020-04-01"), 2020, 2, 4),
            ("c", "A", *[None] * 6),
        ],
    )


def test_latest_line_end(run):
    lines = [
        line("a", end="2020-02-01"),
        line("a", end="2020-02-02"),
        line("a"),
        line("b"),
    ]
    assert_rows(
        run("latest_line_end", line_items=[*lines, line(None, end="2030-01-01")]),
        [("a", 3, day("2020-02-02")), ("b", 1, None)],
    )


def test_coverage_horizon(run):
    rows = [
        invoice(invoice_id, "2020-01-01", end="2020-01-31")
        for invoice_id in ("a", "a", "b", None)
    ]
    lines = [
        line("a", end="2020-02-01"),
        line("b", end="2020-01-30"),
        line(None, end="2030-01-01"),
    ]
    coverage_df = run(
        "coverage_horizon", [*rows, invoice("c", "2020-01-01")], line_items=lines
    )
    assert_rows(
        coverage_df.select("invoice_id", "line_count", "coverage_end", "days_ahead"),
        [
            ("a", 1, day("2020-02-01"), 31),
            ("b", 1, day("2020-01-31"), 30),
            (None, 0, day("2020-01-31"), 30),
            ("c", 0, None, None),
        ],
    )


def test_billing_history(run):
    rows = invoices_on_dates("A", "2020-04-01", "2020-03-31", "2020-03-01") + [
        invoice("x", None, None)
    ]
    months = days("2020-03-01", "2020-04-01")
    quarters = days("2020-01-01", "2020-04-01")
    assert_rows(
        run("billing_history", rows),
        [("A", months, quarters, days("2020-03-31", "2020-04-01")), (None, [], [], [])],
    )


def test_usual_billing_day(run):
    tied_rows = invoices_on_dates(
        "tied", "2020-01-20", "2020-02-05", "2020-03-20", "2020-04-05"
    )
    twice_monthly_rows = invoices_on_dates(
        None, "2020-01-01", "2020-01-09", "2020-02-01", "2020-02-09", "2020-03-01"
    )
    assert_rows(
        run("usual_billing_day", tied_rows + twice_monthly_rows),
        [("tied", 5, 2, 4), (None, 9, 2, 3)],
    )


def test_monthly_billing_runs(run):
    assert_rows(
        run(
            "monthly_billing_runs",
            invoices_in_months("A", 1, 2, 3, 10, 11, 12, 13, 15, 16, 17, 18),
        ),
        [
            ("A", *days("2020-01-01", "2020-03-01"), 3, day("2020-10-01"), False),
            ("A", *days("2020-10-01", "2021-01-01"), 4, day("2021-03-01"), True),
            ("A", *days("2021-03-01", "2021-06-01"), 4, None, False),
        ],
    )


def test_vendors_with_missed_months(run):
    rows = invoices_in_months(None, 1, 2, 3, 4, 7, 8, 9, 10, 12)
    rows += invoices_in_months("too short", 1, 2, 3, 5) + invoices_in_months(
        "never back", 1, 2, 3, 4
    )
    expected = [(None, 2, *days("2020-05-01", "2020-11-01"))]
    assert_rows(run("vendors_with_missed_months", rows), expected)


def test_render_message(run):
    resume_dates = {"A": "2020-03-31", "B": "2020-04-01", None: "2020-04-01"}
    rows = [
        row
        for vendor, date in resume_dates.items()
        for row in invoices_on_dates(vendor, "2020-01-01", date)
    ]
    expected_messages = ["Vendor B billed on 2020-04-01 after 91 days of silence", None]
    assert_rows(
        run("render_message", rows).select("alert_text"), zip(expected_messages)
    )


def test_to_alerts(run):
    due_dates = {"a": "2020-01-31", "b": "2020-01-31", "short": "2020-01-30"}
    expected_message = "Invoice from vendor A is due in 29 days, not the usual 30"
    assert_rows(
        run(
            "to_alerts",
            [
                invoice(invoice_id, "2020-01-01", due=date)
                for invoice_id, date in due_dates.items()
            ],
        ),
        [
            (
                day("2020-01-01"),
                expected_message,
                "shortened_payment_terms",
                "invoice",
                "short",
                "A",
            )
        ],
    )


def test_ordered_monthly_spend(run):
    rows = [
        invoice("i", "2020-04-02", "a", 0.005),
        invoice("i", "2020-04-30", "a", 0.005),
    ]
    rows += [
        invoice("j", "2019-12-31", vendor, math.nan) for vendor in ("a", "B", None)
    ]
    december_values = (
        *days("2019-12-01", "2019-10-01"),
        2019,
        4,
        12,
        1,
        None,
        day("2019-12-31"),
    )
    assert run("ordered_monthly_spend", rows).collect() == [
        (None, *december_values, 1),
        ("B", *december_values, 2),
        ("a", *december_values, 3),
        (
            "a",
            *days("2020-04-01", "2020-04-01"),
            2020,
            2,
            4,
            2,
            0.02,
            day("2020-04-30"),
            4,
        ),
    ]


def test_spend_baselines(run):
    amounts = {
        "2021-01-31": 10,
        "2021-02-27": 20,
        "2022-01-31": 60,
        "2022-02-28": 30,
        None: 80,
    }
    baselines_df = run(
        "spend_baselines", [invoice("i", date, amount=x) for date, x in amounts.items()]
    )
    assert_rows(
        baselines_df.drop(VENDOR, "month_start", "last_invoice_date"),
        [
            (10.0, 10.0, 1, 40.0, 5),
            (20.0, 15.0, 2, 40.0, 5),
            (60.0, 30.0, 3, 40.0, 5),
            (30.0, 45.0, 2, 40.0, 5),
        ],
    )


def test_rule_variant_diff(run):
    rows = monthly_invoices("steps up", 5_000, 15_000, 15_000) + invoices_in_months(
        "A", 2, 3, 4, 5, 7
    )
    rows += monthly_invoices("falls back", 5_000, 15_000, 1_000)
    assert_rows(
        run("rule_variant_diff", rows).drop("intended_text", "as_written_text"),
        [
            (SPIKE, "steps up", day("2020-02-15"), "intended_only"),
            (SPIKE, "falls back", day("2020-02-15"), "text_differs"),
            (MISSING, "A", day("2020-07-01"), "as_written_only"),
        ],
    )


def test_vendor_alert_scorecard(run):
    rows = invoices_in_months("A", 1, 2, 3, 4)
    rows += [invoice("i", "2020-07-15", "A", 2_000.0, end="2021-01-01")]
    assert_rows(
        run("vendor_alert_scorecard", [*rows, invoice("quiet", None, None, None)]),
        [
            ("A", 5, 2_040.0, 1, 1, 1, 1, day("2020-07-15")),
            (None, 1, None, 0, 0, 0, 0, None),
        ],
    )


def test_alert_volume_rollup(run):
    invoice_args = [
        ("a", "2020-03-31", "A"),
        ("b", "2020-04-01", "A"),
        ("c", "2020-04-01", None),
    ]
    periods = [
        ("month", "2020-03-01", 1, 1),
        ("month", "2020-04-01", 2, 2),
        ("quarter", "2020-01-01", 1, 1),
        ("quarter", "2020-04-01", 2, 2),
        ("year", "2020-01-01", 3, 2),
        ("all", None, 3, 2),
    ]
    assert_rows(
        run(
            "alert_volume_rollup",
            [invoice(*args, end="2021-01-01") for args in invoice_args],
        ),
        [
            (grain, day(start), alert_type, *counts)
            for grain, start, *counts in periods
            for alert_type in (ACCRUAL, "all")
        ],
    )


def test_day_limit_sweep(run):
    rows = invoices_on_dates("A", "2020-01-01", "2020-01-31", "2020-03-02")
    sweep_df = run(
        "day_limit_sweep", [*rows, invoice("i", "2020-01-01", "B", end="2020-01-17")]
    )
    assert sweep_df.count() == 2 * 26
    assert_rows(
        sweep_df.where("alerts > 0"),
        [("gap", 15, 2, 1), ("gap", 30, 1, 1), ("accrual", 15, 1, 1)],
    )


def test_spike_tier_sweep(run):
    # The second month starts 91 days after the first, and its spend is exactly 1.5x their mean.
    rows = [
        invoice("a", "2020-01-01", amount=5_000.0),
        invoice("b", "2020-04-01", amount=15_000.0),
    ]
    sweep_df = run("spike_tier_sweep", rows)
    assert sweep_df.count() == 4 * 3 * 6
    assert_rows(
        sweep_df.where("alerts > 0"),
        [
            (lookback, "high", percent, 1, 1)
            for lookback in (180, 365, 730)
            for percent in (125, 150)
        ],
    )


def test_alert_dispute_lift(run):
    rows = [invoice("first", "2020-01-01"), invoice("late", "2020-04-01")]
    outcomes = [
        ("first", False),
        ("first", False),
        ("late", True),
        ("late", False),
        ("late", None),
    ]
    reviews = [
        (n, invoice_id, day("2020-05-01"), disputed)
        for n, (invoice_id, disputed) in enumerate(outcomes)
    ]
    assert_rows(
        run("alert_dispute_lift", rows, invoice_reviews=reviews),
        [
            (GAP, 2, 1, 0.5, 2.0),
            *(
                (alert_type, 0, 0, None, None)
                for alert_type in (ACCRUAL, SPIKE, MISSING)
            ),
        ],
    )


def test_alert_feed_by_firm(run):
    rows = invoices_on_dates("b", "2020-01-01") + invoices_on_dates("c", "2020-04-01")
    rows += invoices_on_dates("x", "2020-01-01", "2020-06-01") + invoices_on_dates(
        "y", "2020-03-31"
    )
    links = [(1, "b", "a"), (2, "a", "c"), (3, "y", "x"), (4, "x", None)]
    feed_df = run("alert_feed_by_firm", rows, vendor_links=links)
    assert_rows(
        feed_df.select("alert_type", VENDOR, "invoice_id"), [(GAP, "a", "c-2020-04-01")]
    )


def test_alerts_as_of(run):
    changes = [
        change(1, "2025-01-31T23:59:59", invoice("in time", "2020-04-01")),
        void(2, "2025-02-01T00:00:00", "in time"),
    ]
    feed_df = run(
        "alerts_as_of", invoices_on_dates("A", "2020-01-01"), invoice_changes=changes
    )
    assert_rows(feed_df.select("alert_type", "invoice_id"), [(GAP, "in time")])


def test_alerts_as_of_rejects_date_before_extract(run):
    with pytest.raises(ValueError, match="before the extract"):
        run("alerts_as_of", [], day("2024-12-30"))


def test_invoice_version_history(run):
    original = invoice("i", "2020-01-01")
    corrected = invoice("i", "2020-01-01", amount=20.0)
    changed_at = datetime(2025, 1, 1, 12)
    changes = [
        change(2, changed_at.isoformat(), corrected),
        void(1, changed_at.isoformat(), "i"),
    ] * 2
    history_df = run("invoice_version_history", [original] * 2, invoice_changes=changes)
    assert_rows(
        history_df,
        [
            (*original, 0, None, False, None, changed_at, False),
            ("i", *[None] * 6, 1, 1, True, changed_at, changed_at, False),
            (*corrected, 2, 2, False, changed_at, None, True),
        ],
    )


def test_monthly_spend_bridge(run):
    rows = monthly_invoices("steady", 100, 130, 120) + invoices_in_months(None, 1, 3)
    assert_rows(
        run("monthly_spend_bridge", rows),
        [
            (day("2020-01-01"), 0.0, 110.0, 0.0, 0.0, 0.0, 0.0, 110.0),
            (day("2020-02-01"), 110.0, 0.0, 0.0, -10.0, 30.0, 0.0, 130.0),
            (day("2020-03-01"), 130.0, 0.0, 10.0, 0.0, 0.0, -10.0, 130.0),
            (day("2020-04-01"), 130.0, 0.0, 0.0, -130.0, 0.0, 0.0, 0.0),
        ],
    )


def test_top_spikes_per_month(run):
    peaks = {f"v{n}": 20_000 for n in range(9)} | {"w": 20_000.02, None: 20_000}
    rows = [
        row
        for vendor, peak in peaks.items()
        for row in monthly_invoices(vendor, 0, peak)
    ]
    assert_rows(
        run("top_spikes_per_month", rows).select("spike_rank", VENDOR, "excess"),
        [(1, "w", 10_000.01), *((n + 2, f"v{n}", 10_000.0) for n in range(9))],
    )


def test_catch_up_spikes(run):
    rows = monthly_invoices("caught up", *[10_000] * 4) + monthly_invoices(
        "no gap", 0, 20_000
    )
    rows += [invoice("i", "2020-06-15", "caught up", 20_000.0)]
    rows += monthly_invoices("too much", 0, 0, 0)
    rows += [invoice("j", "2020-05-15", "too much", 20_000.0)]
    assert_rows(
        run("catch_up_spikes", rows),
        [
            (
                "caught up",
                day("2020-06-15"),
                20_000.0,
                12_000.0,
                1,
                10_000.0,
                False,
                True,
            ),
            (
                "too much",
                day("2020-05-15"),
                20_000.0,
                5_000.0,
                1,
                10_000.0,
                True,
                False,
            ),
        ],
    )


def test_spikes_from_duplicates(run):
    flat_rows = monthly_invoices(None, 5_000, 5_000)
    spike_rows = monthly_invoices("real", 5_000, 15_000)
    assert_rows(
        run(
            "spikes_from_repeats",
            flat_rows + flat_rows[1:] * 2 + spike_rows + spike_rows[1:],
        ),
        [(None, day("2020-02-01"), 15_000.0, 10_000.0, 5_000.0)],
    )


def test_line_item_spend_spikes(run):
    charges = {
        "just": (5_000, 15_000),
        "not quite": (5_000.01, 15_000),
        "falls": (30_000, 10_000),
    }
    lines = [
        line(f"A-{n}", item, x) for item in charges for n, x in enumerate(charges[item])
    ]
    assert_rows(
        run(
            "line_item_spend_spikes",
            monthly_invoices("A", 40_000, 40_000) * 2,
            line_items=lines,
        ),
        [("A", "just", day("2020-02-15"), 15_000.0, 10_000.0)],
    )


def test_new_line_item_alerts(run):
    rows = [
        invoice("0", "2020-01-01"),
        invoice("90", "2020-03-31"),
        invoice("91", "2020-04-01"),
    ]
    lines = [
        line("90", "early"),
        line("91", "early"),
        line("91", "new"),
        line("91", None),
    ]
    alerts_df = run("new_line_item_alerts", rows, line_items=lines)
    assert_rows(alerts_df, [("A", "new", day("2020-04-01"), "91", day("2020-01-01"))])


def test_missing_quarterly_invoice_alerts(run):
    rows = invoices_in_months("quarterly", 1, 4, 7, 13) + invoices_in_months(
        "too short", 4, 7, 13
    )
    rows += invoices_in_months("monthly", *range(1, 10), 13)
    alerts = run("missing_quarterly_invoice_alerts", rows).collect()
    for vendor, first_date, count in (
        ("quarterly", "2020-10-01", 92),
        ("monthly", "2020-11-01", 61),
    ):
        alert_dates = sorted(
            alert.alert_date for alert in alerts if alert[VENDOR] == vendor
        )
        assert (alert_dates[0], alert_dates[-1], len(alert_dates)) == (
            day(first_date),
            day("2020-12-31"),
            count,
        )
    assert len(alerts) == 92 + 61


def test_missed_month_accruals(run):
    rows = monthly_invoices("A", 999, 10, None, 20, 60) + [
        invoice("i", "2020-08-15", amount=90.0)
    ]
    expected = [("A", day("2020-06-01"), 30.0, 2, 60.0, 90.0)]
    assert_rows(run("missed_month_accruals", rows), expected)


def test_input_quality_report(run):
    one_day_period = dict.fromkeys(["start", "end"], "2020-01-01")
    valid_row = invoice(
        "a", "2020-01-01", amount=0.0, due="2020-01-01", **one_day_period
    )
    invalid_row = invoice(
        "b", "2020-01-02", None, -math.inf, due="2020-01-01", **one_day_period
    )
    reversed_line = line("z", amount=-0.01, start="2020-01-02", end="2020-01-01")
    lines = [line("a", **one_day_period), reversed_line]
    report_df = run(
        "input_quality_report", [valid_row, valid_row, invalid_row], line_items=lines
    )
    invoice_checks = f"null_{VENDOR} nonfinite_amount due_before_invoice no_lines"
    invoice_checks += " repeated_row repeated_id"
    line_item_checks = "negative_amount period_reversed repeated_id no_invoice"
    assert_rows(
        report_df.where("failed_rows > 0"),
        [("invoices", check, 1, 3) for check in invoice_checks.split()]
        + [("line_items", check, 1, 2) for check in line_item_checks.split()],
    )


def test_republish_alert_csv_overwrites_previous_feed(run):
    rows = invoices_on_dates("A", "2020-01-01", "2020-05-01")
    changes = [void(1, "2025-01-01", "A-2020-01-01")]
    assert_rows(run("republish_alert_csv", rows, invoice_changes=changes), [])
