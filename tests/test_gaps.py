from datetime import date, timedelta

import pytest

from tallywatch.operators.gaps import invoice_gaps, vendor_gap_alerts
from tests.helpers import assert_rows, day, invoice, make_invoices_df

HISTORY = [
    invoice("first", "2020-01-01"),
    invoice("90 days", "2020-03-31"),
    invoice("91 days", "2020-06-30"),
    invoice(None, "2020-10-13"),
    invoice("b", "2020-10-13"),
    invoice("a", "2020-10-13"),
    invoice("135 days", "2021-02-25"),
    invoice("undated", None),
    invoice("other vendor", "2021-12-01", "B"),
    invoice("n1", "2020-01-01", None),
    invoice("n2", "2020-07-01", None),
]


def test_only_gaps_above_threshold_alert_once_per_day(spark):
    alerts_df = vendor_gap_alerts(make_invoices_df(spark, HISTORY * 2))
    assert_rows(
        alerts_df.select("invoice_id", "gap_days", "alert_text"),
        [
            ("91 days", 91, "First new bill in 3.0 months from vendor A"),
            ("a", 105, "First new bill in 4.0 months from vendor A"),
            ("135 days", 135, "First new bill in 5.0 months from vendor A"),
            ("n2", 182, None),
        ],
    )


@pytest.mark.parametrize("limit", [0, 1, 6, 30])
def test_detects_gaps_for_any_threshold_including_pre_epoch_dates(spark, limit):
    gaps = [1, 2, 7, 6, 31, 30, 1, 1, 45, 8] * 3
    dates = [
        date(1969, 6, 1) + timedelta(days=sum(gaps[:n])) for n in range(len(gaps) + 1)
    ]
    alerts_df = vendor_gap_alerts(
        make_invoices_df(spark, [invoice("i", d) for d in dates]), limit
    )
    expected = [(d, gap) for d, gap in zip(dates[1:], gaps) if gap > limit]
    assert_rows(alerts_df.select("alert_date", "gap_days"), expected)


def test_gap_is_assigned_to_only_one_duplicate_invoice(spark, small_hot_keys):
    rows = (
        [invoice("x", "2020-01-01")]
        + [invoice("y", "2020-01-16")] * 40
        + [invoice("z", None)]
    )
    assert_rows(
        invoice_gaps(make_invoices_df(spark, rows)).select(
            "invoice_id", "previous_date", "gap_months"
        ),
        [("x", None, None), ("y", day("2020-01-01"), 1), ("z", None, None)]
        + [("y", day("2020-01-16"), 0)] * 39,
    )
