from collections import Counter
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallywatch import (
    AS_WRITTEN,
    Rules,
    Tier,
    accrual_alerts,
    alert_feed,
    missing_invoice_alerts,
    spend_spike_alerts,
    vendor_gap_alerts,
    with_alert_id,
)
from tallywatch.operators.feed_reports import alert_notifications, alert_review_sample
from tallywatch.queries import load_cross_check_sql, rules
from tallywatch.schemas import ALERTS, VENDOR
from tallywatch.sources.tables import read_invoices_and_lines
from tests.helpers import assert_rows, day, connect_duckdb, make_df, setting


def alert(alert_date, vendor="A", invoice_id="i", text="text") -> tuple:
    return (day(alert_date), text, "rule", "invoice", invoice_id, vendor)


@pytest.fixture(scope="module")
def expected_feed(awkward_dir) -> list[tuple]:
    return connect_duckdb(awkward_dir).sql(load_cross_check_sql("feed_rows")).fetchall()


def test_feed_is_independent_of_partitioning_and_ansi_mode(
    spark, awkward_dir, expected_feed
):
    with setting(spark, "spark.sql.ansi.enabled", "false"):
        input_dfs = read_invoices_and_lines(spark, awkward_dir)
        repartitioned_dfs = [df.repartition(13, "total_amount") for df in input_dfs]
        assert_rows(alert_feed(*repartitioned_dfs), expected_feed)


def test_vendor_alerts_are_independent_of_other_vendors(
    spark, awkward_dir, expected_feed
):
    invoices_df, line_items_df = read_invoices_and_lines(spark, awkward_dir)
    vendor_alerts_df = alert_feed(
        invoices_df.where(F.col(VENDOR) == "acme"), line_items_df
    )
    assert_rows(vendor_alerts_df, [row for row in expected_feed if row[-1] == "acme"])


@pytest.mark.parametrize(
    "chosen",
    [
        Rules(min_gap_days=30, horizon_days=6, tiers=[Tier("any", 1, 100)], min_run=2),
        replace(AS_WRITTEN, min_gap_days=8, min_run=1),
    ],
)
def test_feed_equals_union_of_rules_with_custom_thresholds(spark, awkward_dir, chosen):
    invoices_df, line_items_df = read_invoices_and_lines(spark, awkward_dir)
    per_rule_dfs = [
        vendor_gap_alerts(invoices_df, chosen.min_gap_days),
        accrual_alerts(invoices_df, line_items_df, chosen.horizon_days),
        spend_spike_alerts(invoices_df, chosen.baseline, chosen.tiers),
        missing_invoice_alerts(
            invoices_df, chosen.min_run, chosen.adjacency, chosen.span
        ),
    ]
    expected = [
        row for df in per_rule_dfs for row in df.select(*ALERTS.names).collect()
    ]
    assert_rows(alert_feed(invoices_df, line_items_df, chosen), expected)


@pytest.mark.parametrize(
    "thresholds", [{"min_gap_days": -1}, {"min_run": 0}, {"tiers": []}]
)
def test_rejects_invalid_thresholds(thresholds):
    with pytest.raises(ValueError):
        Rules(**thresholds)


def test_alert_ids_avoid_concatenation_collisions(spark):
    keys = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("-", "a"),
        ("1:a", ""),
        ("a", "b"),
        ("ab", ""),
    ]
    rows = [alert("2020-01-01", *key, text) for key in keys for text in ("one", "two")]
    id_counts_df = (
        with_alert_id(make_df(spark, rows, ALERTS)).groupBy("alert_id").count()
    )
    assert_rows(id_counts_df.select("count"), [(2,)] * len(keys))


def test_suppressed_alerts_do_not_extend_cooldown(spark):
    rows = [alert(date(2020, 1, n)) for n in range(1, 32)]
    rows += [alert("2020-02-04"), alert("2020-02-06")]
    notifications_df = alert_notifications(make_df(spark, rows, ALERTS))
    assert_rows(
        notifications_df.select(
            "notification_no", F.dayofyear("notified_on"), "alerts_covered"
        ),
        [(1, 1, 7), (2, 8, 7), (3, 15, 7), (4, 22, 7), (5, 29, 4), (6, 37, 1)],
    )


def test_review_sample_has_exact_size_per_stratum(spark, awkward_dir, expected_feed):
    population = set(expected_feed)
    stratum_sizes = Counter((row[2], row[0].year) for row in population)
    sample = rules.alert_review_sample(spark, awkward_dir).collect()
    sampled_alerts = [tuple(row[name] for name in ALERTS.names) for row in sample]
    assert len(set(sampled_alerts)) == len(sampled_alerts) and population.issuperset(
        sampled_alerts
    )
    assert_rows(
        [(row.alert_type, *row[:4]) for row in sample],
        [
            (*stratum, index + 1, size, size / min(size, 25))
            for stratum, size in stratum_sizes.items()
            for index in range(min(size, 25))
        ],
    )


def test_review_sample_is_deterministic_and_unbiased(spark):
    dates = [date(2021, 1, 1) + timedelta(days=n) for n in range(365)]
    rows = [alert(d, "once") for d in dates] + [alert(d, "repeated") for d in dates] * 5
    alerts_df = make_df(spark, rows, ALERTS)
    sample = alert_review_sample(alerts_df, size=300).collect()
    assert_rows(
        alert_review_sample(make_df(spark, rows[::-1], ALERTS), size=300), sample
    )
    assert set(alert_review_sample(alerts_df, size=300, seed=1).collect()) != set(
        sample
    )
    assert sum(row[VENDOR] == "once" for row in sample) == pytest.approx(150, abs=25)
    assert sum(row.alert_date.month <= 6 for row in sample) == pytest.approx(
        150, abs=25
    )
