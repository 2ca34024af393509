import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tallywatch import spend_spike_alerts
from tallywatch.functions.money import Cents, divide_rounded, round_to_cents
from tallywatch.operators.accruals import prepaid_amortization
from tallywatch.operators.spend import (
    baseline_dollars,
    billed_months,
    with_trailing_baseline,
)
from tests.helpers import (
    assert_rows,
    make_df,
    invoice,
    make_invoices_df,
    make_line_items_df,
    monthly_invoices,
)


def test_cents_round_decimal_representation_half_away_from_zero(spark):
    rng = random.Random(1)
    amounts = [0.0, 0.004, 0.005, -0.005, 1.005, 2.675, -2.675, 1e11 + 0.015]
    amounts += [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(14), 3) for _ in range(3000)
    ]
    expected = [
        (amount, (Decimal(repr(amount)) * 100).quantize(1, ROUND_HALF_UP) + 0)
        for amount in amounts
    ]
    df = make_df(spark, [(amount,) for amount in amounts], "total_amount double")
    assert dict(
        df.select("total_amount", Cents.from_dollars().exact).collect()
    ) == dict(expected)


def test_large_amounts_preserve_precision(spark):
    amounts = [3e17, -9.9e21, 1e22, -1e300, 1.7e308]
    df = make_df(spark, zip(amounts), "total_amount double")
    assert df.select(Cents.from_dollars().dollars(), round_to_cents()).collect() == [
        (amount, amount) for amount in amounts
    ]


def test_null_and_non_finite_amounts_have_unknown_cents(spark):
    df = make_df(
        spark, zip([None, math.nan, math.inf, -math.inf]), "total_amount double"
    )
    assert_rows(
        df.select(Cents.from_dollars().is_known(), round_to_cents()),
        [(False, None)] * 4,
    )


def test_extreme_monthly_spend_triggers_spike_alert(spark):
    rows = [
        *monthly_invoices("at the limit", 5_000, 1e22),
        *monthly_invoices("just enough", 2.0**1020, 3 * 2.0**1020),
        *monthly_invoices("too little", 2.0**1020, 2.99 * 2.0**1020),
    ]
    alerts = spend_spike_alerts(make_invoices_df(spark, rows))
    assert_rows(
        alerts.select("spend", "baseline"), [(1e22, 5e21), (3 * 2.0**1020, 2.0**1021)]
    )
    assert f"${5 * 10**21}.00 (100.0%)" in alerts.orderBy("spend").first().alert_text


def test_baseline_preserves_precision_when_extreme_amounts_cancel_or_leave_window(
    spark,
):
    amounts_by_date = {
        "2018-01-01": [1e300],
        "2020-01-01": [1e22],
        "2022-01-01": [1e30, 0.07, -1e30],
    }
    rows = [
        invoice("i", day, amount=amount)
        for day, amounts in amounts_by_date.items()
        for amount in amounts
    ]
    baselines = with_trailing_baseline(billed_months(make_invoices_df(spark, rows)))
    assert_rows(baselines.select(baseline_dollars()), [(1e300,), (1e22,), (0.07,)])


@pytest.mark.parametrize("amount", [1e22, -1.7e308])
def test_amortized_expenses_sum_to_extreme_invoice_amount(spark, amount):
    prepaid = make_invoices_df(
        spark, [invoice("i", "2020-01-01", amount=amount, end="2020-12-31")]
    )
    months = (
        prepaid_amortization(prepaid, make_line_items_df(spark))
        .orderBy("month_start")
        .collect()
    )
    assert sum(month.expense for month in months) == pytest.approx(amount, rel=1e-15)
    assert (months[0].expense, months[-1].remaining) == (
        pytest.approx(amount / 366 * 31),
        0,
    )


def test_division_rounds_half_away_from_zero(spark):
    cases = [
        (5, 2, 3),
        (-5, 2, -3),
        (5, -2, -3),
        (-5, -2, 3),
        (4, 3, 1),
        (0, -7, 0),
        (1, 0, None),
    ]
    cases.append((10**30 + 1, 2, 5 * 10**29 + 1))
    df = make_df(
        spark, cases, "a decimal(38,0), b decimal(38,0), expected decimal(38,0)"
    )
    assert df.where(~divide_rounded(df.a, df.b).eqNullSafe(df.expected)).collect() == []


def test_cents_are_formatted_without_exponent_or_separators(spark):
    df = make_df(spark, [(5,), (100,), (10**12,)], "cents decimal(38,0)")
    expected = [("0.05",), ("1.00",), ("10000000000.00",)]
    assert_rows(df.select(Cents(F.col("cents"), F.lit(0.0)).text()), expected)
