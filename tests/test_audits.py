import math

from tallywatch.operators import audits, quality
from tests.helpers import (
    assert_rows,
    day,
    invoice,
    make_invoices_df,
    line,
    make_line_items_df,
    monthly_invoices,
)


def test_flags_duplicate_invoices_within_six_day_lookback(spark):
    rows = [
        invoice("a", "2020-01-01"),
        invoice("a", "2020-01-03"),
        invoice("b", "2020-01-01", amount=10.004),
        invoice("c", "2020-01-07"),
        invoice("d", "2020-01-08"),
        invoice("a week later", "2020-01-15"),
        invoice("a cent more", "2020-01-01", amount=10.01),
        invoice("other vendor", "2020-01-01", "B"),
        invoice("credit 1", "2020-01-01", amount=-10.0),
        invoice("credit 2", "2020-01-01", amount=-10.0),
    ]
    suspects = audits.duplicate_invoice_suspects(make_invoices_df(spark, rows))
    assert_rows(
        suspects.select("invoice_id", "earlier_matches", "first_match_id"),
        [("b", 1, "a"), ("c", 2, "a"), ("d", 1, "c")],
    )


def test_duplicate_rows_do_not_affect_typical_payment_terms(spark):
    due_dates = {
        "a": "2020-01-31",
        "b": "2020-01-31",
        "c": "2020-03-01",
        "d": "2020-03-01",
    }
    rows = [
        invoice(invoice_id, "2020-01-01", due=due)
        for invoice_id, due in due_dates.items()
    ]
    rows += [invoice("short", "2020-01-01", due="2019-12-31")] * 5
    shortened_terms = audits.shortened_payment_terms(make_invoices_df(spark, rows))
    assert_rows(
        shortened_terms, [("short", "A", day("2020-01-01"), day("2019-12-31"), -1, 30)]
    )


def test_decimal_error_detection_requires_frequent_baseline_amount(spark):
    rows = monthly_invoices("steady", 14.69, 14.69, 1469.0, 14.69)
    rows += monthly_invoices("varied", 14.69, 14.69, 1469.0, *range(20, 40))
    assert_rows(
        audits.decimal_slip_suspects(make_invoices_df(spark, rows)),
        [("steady", "steady-2", day("2020-03-15"), 1469.0, 14.69, 100)],
    )


def test_flags_each_decimal_error_once_for_null_vendor(spark):
    error_rows = [
        invoice(invoice_id, "2020-09-01", None, 1469.0)
        for invoice_id in ("one", "two", "two")
    ]
    rows = monthly_invoices(None, 14.69, 14.69, 146.9, 146.9) + error_rows
    assert_rows(
        audits.decimal_slip_suspects(make_invoices_df(spark, rows)),
        [
            (None, invoice_id, day("2020-09-01"), 1469.0, 146.9, 10)
            for invoice_id in ("one", "two")
        ],
    )


def test_reconciliation_assigns_each_status(spark):
    header_amounts = {
        "balanced": [0.3, 0.3],
        "mismatch": [0.31],
        "no_amount": [math.nan],
        "no_lines": [0.3],
        "conflicting_headers": [0.3, 0.4],
    }
    invoices = [
        invoice(status, None, amount=x)
        for status, amounts in header_amounts.items()
        for x in amounts
    ]
    statuses_with_lines = ("balanced", "mismatch", "no_amount", "no_header")
    lines = [
        line(status, amount=x)
        for status in statuses_with_lines
        for x in (0.1, 0.2, 0.2)
    ]
    tables = make_invoices_df(spark, invoices), make_line_items_df(spark, lines)
    reconciled = quality.invoice_line_reconciliation(*tables)
    expected = [(status, status) for status in (*header_amounts, "no_header")]
    assert_rows(reconciled.select("invoice_id", "status"), expected)
