"""Tests for product-level and service-period rules."""

from tallywatch.operators import items, periods
from tallywatch.operators.lines import billed_lines
from tallywatch.schemas import ITEM, VENDOR
from tests.helpers import (
    assert_rows,
    day,
    invoice,
    make_invoices_df,
    line,
    make_line_items_df,
    monthly_invoices,
)


def tables(spark, invoices: list[tuple], lines: list[tuple]):
    return make_invoices_df(spark, invoices), make_line_items_df(spark, lines)


def test_line_joins_earliest_header_with_ties_broken_by_lowest_non_null_vendor(spark):
    headers = [
        (None, "A"),
        ("2020-01-02", "B"),
        *(("2020-01-01", v) for v in (None, "D", "C")),
    ]
    lines = billed_lines(
        *tables(spark, [invoice("i", *header) for header in headers], [line("i")])
    )
    assert_rows(lines.select("invoice_date", VENDOR), [(day("2020-01-01"), "C")])


def test_spike_drivers_are_ranked_by_increase_since_last_billed_month(spark):
    invoices = [
        invoice("before", "2020-01-15"),
        invoice("spike", "2020-04-15", amount=2e4),
    ]
    previous_charges = {"shrank": 50.0, "b": 10.0, "dropped": 5.0}
    spike_charges = {"shrank": 40.0, "b": 30.0, "a": 20.0, None: 20.0, "largest": 500.0}
    lines = [line("before", *charge) for charge in previous_charges.items()]
    lines += [line("spike", *charge) for charge in spike_charges.items()]
    drivers = items.spike_line_item_drivers(*tables(spark, invoices, lines))
    assert_rows(
        drivers.select("driver_rank", ITEM, "increase"),
        [(1, "largest", 500.0), (2, "a", 20.0), (3, "b", 20.0)],
    )


def test_price_alert_requires_sustained_increase_after_stable_price(spark):
    prices = {
        "lasting": [8, 8, 8, 10, 10],
        "blip": [8, 8, 8, 10, 8],
        "unsteady": [7, 8, 8, 10, 10],
    }
    prices["falls back"] = [10, 10, 10, 12, 12, 10, 10, 10]
    lines = [
        line(f"A-{n}", item, price)
        for item in prices
        for n, price in enumerate(prices[item])
    ]
    assert_rows(
        items.price_increase_alerts(
            *tables(spark, monthly_invoices("A", *[1] * 8), lines)
        ),
        [
            ("A", "lasting", day("2020-04-01"), 8.0, 10.0, 25.0, 10.0),
            ("A", "falls back", day("2020-04-01"), 10.0, 12.0, 20.0, 10.0),
        ],
    )


SERVICE_PERIODS = {
    "long": ("2020-01-01", "2020-01-31"),
    "nested": ("2020-01-05", "2020-01-06"),
    "straddling": ("2020-01-30", "2020-02-10"),
    "adjoining": ("2020-02-11", "2020-02-27"),
    "after a gap": ("2020-03-01", "2020-03-31"),
    "reversed": ("2020-02-29", "2020-01-01"),
}


def make_service_period_tables(spark):
    lines = [
        line(name, start=start, end=end)
        for name, (start, end) in SERVICE_PERIODS.items()
    ]
    return tables(
        spark, [invoice(name, "2020-01-01") for name in SERVICE_PERIODS], lines
    )


def test_overlaps_count_only_shared_days(spark):
    overlaps = periods.overlapping_service_periods(*make_service_period_tables(spark))
    assert_rows(
        overlaps.select("invoice_id", "overlap_days"),
        [("nested", 2), ("straddling", 2)],
    )


def test_coverage_gaps_count_only_uncovered_days_between_periods(spark):
    gaps = periods.service_coverage_gaps(*make_service_period_tables(spark))
    assert_rows(gaps, [("A", day("2020-02-28"), day("2020-02-29"), 2)])


def test_renewal_counts_only_if_billed_by_as_of_date(spark):
    dates = {"first": "2020-02-01", "early": "2020-12-31", "late": "2021-01-01"}
    lines = [line("first", item, end="2021-01-31") for item in ("renewed", "not yet")]
    lines += [
        line("early", "renewed", end="2022-01-31"),
        line("late", "not yet", end="2022-01-31"),
    ]
    lines.append(line("early", "monthly", end="2021-01-31"))
    inputs = tables(spark, [invoice(*header) for header in dates.items()], lines)
    upcoming = periods.upcoming_renewals(*inputs, as_of=day("2020-12-31"))
    assert_rows(upcoming.select(ITEM, "days_left"), [("not yet", 31)])
