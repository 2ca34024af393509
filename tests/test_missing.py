from datetime import date

import pytest
from pyspark.sql import functions as F

from tallywatch.operators import cadence, missing
from tallywatch.operators.spend import billed_months
from tallywatch.schemas import VENDOR
from tests.helpers import assert_rows, invoices_on_dates, day, make_df, make_invoices_df

FOUR_MONTHS = ("2020-01-10", "2020-02-10", "2020-03-10", "2020-04-10")
HISTORIES = [
    *invoices_on_dates("four", *FOUR_MONTHS, "2020-08-10"),
    *invoices_on_dates("three", *FOUR_MONTHS[:3], "2020-05-10"),
    *invoices_on_dates("stopped", *FOUR_MONTHS),
    *invoices_on_dates(
        None, "2019-10-05", "2019-11-05", "2019-12-20", "2020-01-20", "2020-03-09"
    ),
    *invoices_on_dates(
        "false run",
        "2019-01-10",
        "2019-02-10",
        "2019-03-10",
        "2020-04-10",
        "2020-06-10",
    ),
    *invoices_on_dates("hidden gap", *FOUR_MONTHS, "2021-05-10"),
]


def get_alert_spans(spark, **options):
    alerts_df = missing.missing_invoice_alerts(
        make_invoices_df(spark, HISTORIES), **options
    )
    return alerts_df.groupBy(VENDOR, "usual_day").agg(F.min("alert_date"), F.count("*"))


def test_alerts_on_every_day_of_first_missed_month(spark):
    assert_rows(
        get_alert_spans(spark),
        [
            ("four", 10, day("2020-05-01"), 31),
            (None, 5, day("2020-02-01"), 29),
            ("hidden gap", 10, day("2020-05-01"), 31),
        ],
    )


def test_month_of_year_adjacency_causes_false_positive_and_false_negative(spark):
    assert_rows(
        get_alert_spans(spark, adjacency="month_of_year", span="overrun"),
        [
            ("four", 10, day("2020-05-01"), 62),
            (None, 5, day("2020-02-01"), 30),
            ("false run", 10, day("2020-05-01"), 62),
        ],
    )


def test_lower_min_run_treats_shorter_run_as_regular(spark):
    assert "three" in {row[0] for row in get_alert_spans(spark, min_run=3).collect()}


@pytest.mark.parametrize("option", ["adjacency", "span"])
def test_rejects_unknown_option_value(spark, option):
    with pytest.raises(ValueError, match=option):
        get_alert_spans(spark, **{option: "other"})


def test_null_vendor_is_rendered_as_none_in_alert_text(spark):
    alerts_df = missing.missing_invoice_alerts(make_invoices_df(spark, HISTORIES))
    expected_text = (
        "None generally charges on 5 of the each month invoices are sent. "
        "On 2020-02-29 , an invoice from None was not recieved"
    )
    assert_rows(
        alerts_df.where("alert_date = '2020-02-29'"),
        [
            (
                day("2020-02-29"),
                expected_text,
                "no_invoice_recieved",
                "vendor",
                "None",
                None,
                5,
            )
        ],
    )


def test_overrun_span_length_for_each_month(spark):
    months_df = make_df(
        spark, [(date(2021, n, 1),) for n in range(1, 13)], "missed_month date"
    )
    spans = sorted(missing.alert_span_end(months_df, "overrun").collect())
    lengths = [(end - start).days + 1 for start, end in spans]
    assert lengths == [60, 29, 62, 31, 62, 31, 32, 62, 31, 62, 31, 32]


def test_reversed_or_open_ended_span_expands_to_no_rows(spark):
    start, end = day("2020-01-01"), day("2020-01-02")
    spans_df = make_df(
        spark, [(end, start), (start, None), (start, start)], "a date, b date"
    )
    assert_rows(
        missing.expand_days(spans_df, spans_df.a, spans_df.b), [(start, start, start)]
    )


def test_two_billed_months_in_same_quarter_do_not_break_run(spark):
    rows = [
        *invoices_on_dates(
            "three", "2020-01-15", "2020-04-15", "2020-07-15", "2021-01-15"
        ),
        *invoices_on_dates(
            "two", "2020-01-15", "2020-04-15", "2020-05-15", "2020-10-15"
        ),
        *invoices_on_dates(
            "repeat",
            "2020-01-15",
            "2020-04-15",
            "2020-07-15",
            "2020-08-15",
            "2020-10-15",
        ),
    ]
    breaks_df = cadence.quarterly_run_breaks(
        billed_months(make_invoices_df(spark, rows))
    )
    missed_quarters_df = cadence.missed_quarters(breaks_df).select(
        VENDOR, "missed_quarter"
    )
    assert_rows(missed_quarters_df, [("three", day("2020-10-01"))])


@pytest.mark.parametrize(
    ("as_of", "expected"),
    [
        ("2020-05-09", []),
        ("2020-05-12", [(day("2020-05-10"), None, 3)]),
        ("2020-05-31", [(day("2020-05-10"), day("2020-05-20"), 10)]),
    ],
)
def test_overdue_alerts_ignore_invoices_after_as_of_date(spark, as_of, expected):
    invoices_df = make_invoices_df(
        spark, invoices_on_dates("A", *FOUR_MONTHS, "2020-05-20")
    )
    assert_rows(
        missing.overdue_invoice_alerts(invoices_df, day(as_of)).drop(VENDOR), expected
    )
