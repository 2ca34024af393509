"""Property-based tests of the three vendor rules against a Python reference implementation."""

from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate, pairwise

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tallywatch import alert_feed
from tallywatch.operators.alerts import GAP, MISSING, SPIKE
from tallywatch.schemas import VENDOR
from tests.helpers import assert_rows, invoice, make_invoices_df, make_line_items_df

waits = st.sampled_from([30, 31, 30, 31, 28, 0, 1, 61, 90, 91, 365, 366, 396])
cents = st.sampled_from(
    [100, 9_999, 10_000, 100_000, 500_000, 1_000_000, 1_500_000, -10_000, None]
)
histories = st.lists(st.tuples(waits, cents), min_size=10, max_size=30)


def month_index(day: date) -> int:
    return day.year * 12 + day.month


def gap_days(bills: list[tuple]) -> list[date]:
    return [
        later
        for (earlier, _), (later, _) in pairwise(bills)
        if (later - earlier).days > 90
    ]


def spike_days(bills: list[tuple]) -> list[date]:
    last_invoice_dates = {month_index(day): day for day, _ in bills}
    monthly_spend = defaultdict(Fraction)
    for day, amount in bills:
        if amount is not None:
            monthly_spend[last_invoice_dates[month_index(day)]] += Fraction(amount, 100)
    alert_dates = []
    for day, dollars in monthly_spend.items():
        window = [
            spend
            for other_day, spend in monthly_spend.items()
            if 0 <= (day - other_day).days <= 365
        ]
        multiplier = (
            Fraction(3, 2) if dollars >= 10_000 else 3 if dollars >= 1_000 else 6
        )
        if dollars >= 100 and dollars >= multiplier * sum(window) / len(window):
            alert_dates.append(day)
    return alert_dates


def missing_days(bills: list[tuple]) -> list[date]:
    billed_months = {month_index(day) for day, _ in bills}
    first_date, last_date = bills[0][0], bills[-1][0]
    return [
        day
        for day in (
            first_date + timedelta(days=n) for n in range((last_date - first_date).days)
        )
        if month_index(day) not in billed_months
        and all(month_index(day) - n in billed_months for n in (1, 2, 3, 4))
    ]


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(histories, min_size=25, max_size=25))
def test_alert_feed_dates_match_reference_implementation(spark, vendor_histories):
    rows, expected = [], []
    for vendor_id, history in enumerate(vendor_histories):
        offsets = accumulate(interval for interval, _ in history)
        days = [date(2019, 1, 31) + timedelta(days=offset) for offset in offsets]
        bills = [(day, amount) for day, (_, amount) in zip(days, history)]
        rows += [
            invoice("i", day, str(vendor_id), amount and amount / 100)
            for day, amount in bills
        ]
        for kind, rule in (
            (GAP, gap_days),
            (SPIKE, spike_days),
            (MISSING, missing_days),
        ):
            expected += [(str(vendor_id), kind.alert_type, day) for day in rule(bills)]
    alerts = alert_feed(make_invoices_df(spark, rows), make_line_items_df(spark))
    assert_rows(alerts.select(VENDOR, "alert_type", "alert_date"), expected)
