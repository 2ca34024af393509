from tallywatch import HotKeys, alert_feed
from tallywatch.operators.accruals import accrual_alerts, prepaid_amortization
from tallywatch.operators.lines import join_line_items
from tests.helpers import (
    assert_rows,
    day,
    invoice,
    make_invoices_df,
    line,
    make_line_items_df,
)


def test_alerts_when_latest_header_or_line_end_date_exceeds_horizon(spark):
    invoices = [
        invoice("90 days", "2020-01-01", end="2020-03-31"),
        invoice("91 days", "2020-01-01", end="2020-04-01"),
        invoice("91 days", "2020-01-01", amount=99.0, end="2020-04-01"),
        invoice("line wins", "2020-01-01"),
        invoice("header wins", "2020-01-01", end="2020-06-30"),
        invoice("no end", "2020-01-01"),
        invoice("undated", None, end="2030-01-01"),
        invoice(None, "2020-01-01"),
    ]
    lines = [
        line("line wins", end="2020-02-01"),
        line("line wins", end="2020-12-31"),
        line("header wins", end="2020-05-01"),
        line("header wins"),
        line("NO END", end="2030-01-01"),
        line(None, end="2030-01-01"),
    ]
    alerts = accrual_alerts(
        make_invoices_df(spark, invoices), make_line_items_df(spark, lines)
    )
    template = (
        "Line items from vendor A in this invoice cover future periods (through {} )"
    )
    assert_rows(
        alerts.select("invoice_id", "days_ahead", "alert_text"),
        [
            ("91 days", 91, template.format("2020-04-01")),
            ("line wins", 365, template.format("2020-12-31")),
            ("header wins", 181, template.format("2020-06-30")),
        ],
    )


def test_keeps_identical_alerts_from_headers_with_different_end_dates(spark):
    invoices = [invoice("i", "2020-01-01", end=end) for end in ("2020-01-31", None)]
    lines = [line("i", end="2021-01-01")]
    first, second = accrual_alerts(
        make_invoices_df(spark, invoices), make_line_items_df(spark, lines)
    ).collect()
    assert first == second


def test_amortization_of_credit_sums_to_invoice_amount(spark):
    credit = invoice(
        "i", "2021-01-20", amount=-1.01, start="2021-06-01", end="2021-04-29"
    )
    schedule = prepaid_amortization(
        make_invoices_df(spark, [credit] * 2), make_line_items_df(spark)
    )
    assert_rows(
        schedule.select("month_start", "service_days", "expense", "remaining"),
        [
            (day("2021-01-01"), 12, -0.12, -0.89),
            (day("2021-02-01"), 28, -0.28, -0.61),
            (day("2021-03-01"), 31, -0.32, -0.29),
            (day("2021-04-01"), 29, -0.29, 0.0),
        ],
    )


def test_join_with_hot_key_on_both_sides_emits_each_pair_once(spark, small_hot_keys):
    invoices = [invoice("both", None, amount=float(n)) for n in range(9)]
    invoices += [invoice("no lines", None)] * 9 + [invoice(None, None)] * 9
    lines = [line("both", amount=float(n)) for n in range(11)] + [line(None)] * 9
    joined = join_line_items(
        make_invoices_df(spark, invoices), make_line_items_df(spark, lines)
    )
    assert_rows(
        joined.select("invoice_id", "total_amount", "line_total_amount"),
        [("both", float(a), float(b)) for a in range(9) for b in range(11)]
        + [("no lines", 10.0, None), (None, 10.0, None)] * 9,
    )


def test_rules_are_lazy_with_precomputed_hot_ids(spark, small_hot_keys):
    invoices = make_invoices_df(
        spark, [invoice("hot", "2020-01-01", end="2020-12-31")] * 20
    )
    hot_ids = HotKeys.of(invoices, ["invoice_id"])
    sc = spark.sparkContext
    sc.setJobGroup("building rules", "")
    try:
        lines = make_line_items_df(spark)
        alert_dfs = [
            rule(invoices, lines, hot_ids=hot_ids)
            for rule in (accrual_alerts, alert_feed)
        ]
        assert hot_ids and not sc.statusTracker().getJobIdsForGroup("building rules")
        assert [alerts.count() for alerts in alert_dfs] == [1, 1]
        assert sc.statusTracker().getJobIdsForGroup("building rules")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
