"""Tests for model accuracy on held-out data and for the absence of data leakage."""

import math
from datetime import date, timedelta
from itertools import combinations, permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallywatch.models import anomalies, vendor_links
from tallywatch.models.dispute_risk import invoice_dispute_risk
from tallywatch.models.history import split_histories
from tallywatch.models.missing_vendors import infer_missing_vendors
from tallywatch.models.next_invoice import predict_next_invoice_date
from tallywatch.models.segments import refine_centroids, vendor_billing_segments
from tallywatch.models.skipped_month import predict_skipped_month
from tallywatch.models.spend_forecast import forecast_vendor_spend
from tallywatch.operators.skew import HOT_KEY_ROWS
from tallywatch.queries import load_cross_check_sql, predictions
from tallywatch.queries.predictions import LAST_QUARTER_START, LAST_YEAR_START
from tallywatch.schemas import ITEM, VENDOR, VENDOR_LINKS
from tallywatch.sources.scratch import materialize
from tallywatch.sources.tables import read_invoices_and_lines, invoices_in, read_table
from tests.helpers import (
    assert_rows,
    invoices_on_dates,
    day,
    connect_duckdb,
    make_df,
    invoice,
    make_invoices_df,
    line,
    make_line_items_df,
    monthly_invoices,
    setting,
)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas(date_as_object=False)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def filter_before_cutoff(invoices, cutoff: date):
    return invoices.where(F.col("invoice_date") < F.lit(cutoff)).repartition(
        5, "invoice_id"
    )


def test_spend_forecast_beats_naive_average(spark, large_dir):
    pdf = to_pandas(predictions.forecast_vendor_spend(spark, large_dir))
    log_spend = np.log1p(
        pdf[["forecast_spend", "naive_spend", "actual_spend"]].clip(lower=0)
    )
    errors = log_spend.sub(log_spend.actual_spend, axis=0).abs().mean()
    assert errors.forecast_spend <= 0.5 * errors.naive_spend


def test_spend_forecast_handles_edge_cases_without_leakage(spark, awkward_dir):
    invoices = invoices_in(spark, awkward_dir)
    forecast = forecast_vendor_spend(invoices, LAST_QUARTER_START)
    sql = f"""
        SELECT vendor, target, coalesce(sum(cents) FILTER (is_recent), 0) / 1200,
               coalesce(sum(cents) FILTER (month_start = target), 0) / 100
        FROM (SELECT *, month_start BETWEEN '2023-10-01' AND '2024-09-01' AS is_recent,
                     unnest(['2024-10-01', '2024-11-01', '2024-12-01'])::DATE AS target
              FROM ({load_cross_check_sql("vendor_months")}))
        GROUP BY vendor, target
        HAVING bool_or(is_recent)"""
    assert_rows(
        forecast.drop("forecast_spend"), connect_duckdb(awkward_dir).sql(sql).fetchall()
    )
    assert all(0 <= row.forecast_spend < math.inf for row in forecast.collect())
    past_only = forecast_vendor_spend(
        filter_before_cutoff(invoices, LAST_QUARTER_START), LAST_QUARTER_START
    )
    assert_rows(past_only.drop("actual_spend"), forecast.drop("actual_spend"))


def test_next_invoice_date_beats_thirty_day_baseline(spark, large_dir):
    pdf = to_pandas(predictions.predict_next_invoice_date(spark, large_dir))
    pdf = pdf.dropna(subset="actual_date")
    baseline = (pdf.last_invoice_date + pd.Timedelta(days=30)).clip(
        lower=pd.Timestamp(LAST_YEAR_START)
    )
    model_error, baseline_error = (
        (predicted - pdf.actual_date).dt.days.abs().clip(upper=90).mean()
        for predicted in (pdf.predicted_date, baseline)
    )
    assert model_error <= 0.6 * baseline_error


def test_next_invoice_date_handles_edge_cases_without_leakage(spark, awkward_dir):
    invoices = invoices_in(spark, awkward_dir)
    rows = predict_next_invoice_date(invoices, LAST_YEAR_START).collect()
    sql = f"""
        SELECT {VENDOR}, max(invoice_date) FILTER (year(invoice_date) < 2024),
               min(invoice_date) FILTER (year(invoice_date) >= 2024)
        FROM invoices
        GROUP BY 1
        HAVING count(DISTINCT invoice_date) FILTER (year(invoice_date) < 2024) >= 3"""
    assert_rows(
        [(*row[:2], row[3]) for row in rows],
        connect_duckdb(awkward_dir).sql(sql).fetchall(),
    )
    assert all(row.predicted_date >= LAST_YEAR_START for row in rows)
    past_only = predict_next_invoice_date(
        filter_before_cutoff(invoices, LAST_YEAR_START), LAST_YEAR_START
    )
    assert_rows(past_only.drop("actual_date"), [row[:3] for row in rows])


def test_next_invoice_date_is_exact_for_fixed_schedules(spark):
    rows = [
        invoice("i", date(2023, 1, 3) + timedelta(weeks=n), "weekly") for n in range(60)
    ]
    rows += [
        invoice("i", date(2023 + n // 12, n % 12 + 1, 9), "monthly") for n in range(14)
    ]
    rows += invoices_on_dates(
        "quarterly", "2023-05-20", "2023-08-20", "2023-11-20", "2024-02-20"
    )
    predicted = predict_next_invoice_date(
        make_invoices_df(spark, rows), date(2024, 1, 15)
    ).collect()
    assert [row.predicted_date - row.actual_date for row in predicted] == [
        timedelta(0)
    ] * 3


def test_skip_probability_meets_auc_and_calibration_targets(spark, large_dir):
    pdf = to_pandas(predictions.predict_skipped_month(spark, large_dir))
    assert area_under_roc(pdf.skipped, pdf.skip_probability) >= 0.68
    assert pdf.skip_probability.mean() == pytest.approx(pdf.skipped.mean(), abs=0.02)


def test_skip_probability_handles_edge_cases_without_leakage(spark, awkward_dir):
    invoices = invoices_in(spark, awkward_dir)
    scored = predict_skipped_month(invoices, LAST_YEAR_START)
    sql = f"""
        SELECT vendor, (month_start + INTERVAL 1 MONTH)::DATE AS due, NOT list_contains(months, due)
        FROM ({load_cross_check_sql("vendor_calendars")})
        WHERE year(due) = 2024
          AND list_has_all(months, [(due - INTERVAL (n) MONTH)::DATE FOR n IN [2, 3, 4]])"""
    assert_rows(
        scored.drop("skip_probability"), connect_duckdb(awkward_dir).sql(sql).fetchall()
    )
    past_only = predict_skipped_month(
        filter_before_cutoff(invoices, date(2024, 6, 1)), LAST_YEAR_START
    )
    assert_rows(
        past_only.drop("skipped"),
        scored.where("month_start <= '2024-06-01'").drop("skipped"),
    )


def test_dispute_risk_meets_auc_and_calibration_targets(spark, large_dir):
    pdf = to_pandas(predictions.invoice_dispute_risk(spark, large_dir)).dropna(
        subset="disputed"
    )
    assert area_under_roc(pdf.disputed, pdf.risk) >= 0.74
    assert pdf.risk.mean() == pytest.approx(pdf.disputed.mean(), abs=0.02)


def test_dispute_risk_handles_edge_cases_without_leakage(
    spark, awkward_dir, small_hot_keys
):
    tables = read_invoices_and_lines(spark, awkward_dir)
    reviews = read_table(spark, awkward_dir, "invoice_reviews")
    is_holdout = F.col("reviewed_on") >= F.lit(LAST_YEAR_START)
    scored = invoice_dispute_risk(reviews, *tables, LAST_YEAR_START).collect()
    assert_rows(
        [(*row[:2], row[3]) for row in scored],
        reviews.where(is_holdout).drop("reviewed_on"),
    )
    assert all(0 <= row.risk <= 1 for row in scored)
    flipped_reviews = reviews.withColumn("disputed", F.col("disputed") != is_holdout)
    rescored = invoice_dispute_risk(flipped_reviews, *tables, LAST_YEAR_START)
    assert_rows(rescored.drop("disputed"), [row[:3] for row in scored])


def test_segments_are_compact_and_deterministic(spark, sample_dir):
    segmented = predictions.vendor_billing_segments(spark, sample_dir)
    pdf = to_pandas(segmented)
    log_months = np.log(pdf.billed_months)
    log_spend = np.log1p(pdf.mean_spend.clip(lower=0))
    points = np.column_stack([log_months, pdf.regularity, log_spend, pdf.prepaid_share])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert distances[pdf.index, pdf.segment].sum() <= 0.5 * (points**2).sum()
    repartitioned = invoices_in(spark, sample_dir).repartition(7, "invoice_id")
    assert_rows(vendor_billing_segments(repartitioned), segmented)


def test_segment_profiles_handle_edge_cases(spark, awkward_dir):
    sql = f"""
        SELECT vendor, count(DISTINCT month_start) AS months,
               months / (date_diff('month', min(month_start), max(month_start)) + 1),
               coalesce(sum(cents), 0) / 100 / months,
               count(*) FILTER (period_end_date - invoice_date > 90) / count(*)
        FROM ({load_cross_check_sql("priced_invoices")})
        WHERE invoice_date IS NOT NULL
        GROUP BY vendor"""
    profiles = predictions.vendor_billing_segments(spark, awkward_dir).drop("segment")
    assert_rows(profiles, connect_duckdb(awkward_dir).sql(sql).fetchall())


def test_fewer_vendors_than_segments(spark):
    rows = invoices_on_dates("A", "2020-01-01") + invoices_on_dates(
        "B", "2020-01-01", "2020-02-01"
    )
    segments = vendor_billing_segments(make_invoices_df(spark, rows)).select(
        VENDOR, "segment"
    )
    assert_rows(segments, [("A", 0), ("B", 1)])


def test_injected_anomalies_are_detected_with_correct_reason(spark, small_hot_keys):
    def make_bill(
        invoice_id: str,
        invoice_date: date,
        amount=500.0,
        terms=30,
        line_count=2,
        line_total=None,
    ):
        header = invoice(
            invoice_id,
            invoice_date,
            amount=amount,
            due=invoice_date + timedelta(days=terms),
        )
        return (
            header,
            [line(invoice_id, amount=(line_total or amount) / line_count)] * line_count,
        )

    dates = [date(2020, 1, 1) + timedelta(days=30 * n) for n in range(40)]
    bills = [
        make_bill(f"usual {n}", invoice_date, 500.0 + n)
        for n, invoice_date in enumerate(dates[4:])
    ] + [
        make_bill("amount", dates[0], amount=5000.0),
        make_bill("terms", dates[1], terms=0),
        make_bill("line_count", dates[2], line_count=60),
        make_bill("line_total", dates[3], line_total=100.0),
        make_bill("timing", dates[-1] + timedelta(days=1)),
    ]
    scored = anomalies.invoice_anomaly_scores(
        make_invoices_df(spark, [header for header, _ in bills]),
        make_line_items_df(spark, [row for _, lines in bills for row in lines]),
    )
    flagged = scored.dropna(subset="main_reason").select("invoice_id", "main_reason")
    assert_rows(flagged, [(header[0], header[0]) for header, _ in bills[-5:]])


def test_more_extreme_amounts_get_higher_anomaly_scores(spark):
    outliers = [500.0, 1e9, 1e22]
    invoices = make_invoices_df(spark, monthly_invoices("A", *[100] * 30, *outliers))
    scored = anomalies.invoice_anomaly_scores(
        invoices, make_line_items_df(spark)
    ).collect()
    scores = {row.total_amount: row.anomaly_score for row in scored}
    assert scores[100] < scores[500] < scores[1e9] < scores[1e22]


def test_forecast_origins_cover_history_and_skip_long_gaps(spark):
    rows = [
        ("A", day(iso_date))
        for iso_date in ("1970-01-01", "2010-03-31", "2024-04-01", "2044-01-01")
    ]
    periods = make_df(spark, rows, f"{VENDOR} string, day date")
    origins = """1970-04 1970-07 1970-10 1971-01 2010-04 2010-07 2010-10 2011-01 2024-07 2024-10"""
    assert_rows(
        split_histories(periods, F.lit(day("2024-10-01"))).select("origin"),
        [(day(f"{month}-01"),) for month in origins.split()],
    )


def test_centroids_are_refined_until_convergence(spark):
    points = make_df(spark, zip([0.0, 1.0, 2.0, 10.0, 11.0, 12.0]), "x double")
    (low,), (high,) = refine_centroids(points, [F.col("x")], [[0.0], [1.0]])
    assert 2 < (low + high) / 2 < 10


def test_every_edge_case_invoice_gets_finite_anomaly_score(spark, awkward_dir):
    scored = predictions.invoice_anomaly_scores(spark, awkward_dir)
    columns = ("invoice_id", VENDOR, "invoice_date", "total_amount")
    assert_rows(
        scored.select(*columns), invoices_in(spark, awkward_dir).select(*columns)
    )
    assert all(0 <= row.anomaly_score < math.inf for row in scored.collect())


def test_predicted_successions_meet_precision_and_recall_targets(spark, large_dir):
    scored = vendor_links.score_successions(*read_invoices_and_lines(spark, large_dir))
    predicted = {
        frozenset(row[:2])
        for row in scored.collect()
        if row.score >= vendor_links.MIN_SCORE
    }
    known = {
        frozenset(row[1:])
        for row in read_table(spark, large_dir, "vendor_links").collect()
    }
    assert len(predicted & known) >= max(0.7 * len(predicted), 0.2 * len(known))


def test_blocking_has_high_recall_against_brute_force_matching(spark, sample_dir):
    tables = read_invoices_and_lines(spark, sample_dir)
    profiles = vendor_links.vendor_profiles(*tables)
    chronological_pairs = [
        (new[VENDOR], old[VENDOR])
        for new, old in permutations(profiles.collect(), 2)
        if old.last_date < new.first_date
    ]
    pairs = make_df(spark, chronological_pairs, "new string, old string")
    exact = vendor_links.select_best_predecessors(pairs, profiles)
    expected = set(exact.where(F.col("score") >= vendor_links.MIN_SCORE).collect())
    found = expected.intersection(vendor_links.score_successions(*tables).collect())
    assert len(found) >= 0.95 * len(expected) > 0


def test_renamed_vendor_is_suggested_unless_already_linked(spark, small_hot_keys):
    schedules = {
        "old": (range(1, 7), 300.0, "rent"),
        "new": (range(7, 13), 310.0, "rent"),
        "other products": (range(7, 13), 300.0, "paper"),
        "still billing": (range(1, 13), 300.0, "rent"),
    }
    invoices, lines = [], []
    for vendor, (months, amount, item) in schedules.items():
        for month in months:
            invoice_date = date(2020, month, 5)
            invoices.append(
                invoice(
                    f"{vendor} {month}", invoice_date, vendor, amount, due=invoice_date
                )
            )
            lines.append(line(f"{vendor} {month}", item))

    def get_suggestions(*links: tuple):
        tables = make_invoices_df(spark, invoices), make_line_items_df(spark, lines)
        suggestions = vendor_links.suggest_vendor_links(
            *tables, make_df(spark, links, VENDOR_LINKS)
        )
        return suggestions.select(VENDOR, "same_as_vendor_id", "started_on")

    assert_rows(
        get_suggestions((1, "old", "elsewhere")), [("new", "old", day("2020-07-05"))]
    )
    assert_rows(get_suggestions((1, "old", "between"), (2, "new", "between")), [])


def test_successions_are_valid_and_unique_per_vendor_on_edge_cases(spark, awkward_dir):
    rows = vendor_links.score_successions(
        *read_invoices_and_lines(spark, awkward_dir)
    ).collect()
    assert len({row[VENDOR] for row in rows}) == len(rows)
    assert all(0 <= row.score <= 1 and row.stopped_on < row.started_on for row in rows)


def make_renamed_vendors(spark, num_pairs: int):
    """Generate invoices and line items for vendors whose ID changes.

    Each vendor has three invoices under its old ID and three under its new ID,
    and sells one of 25 shared products.
    """

    def hash_to_int(seed: int, upper_bound: int):
        return F.pmod(F.xxhash64("id", F.lit(seed)), upper_bound).cast("int")

    first_date = F.add_months(
        F.date_add(F.lit(date(2020, 1, 1)), hash_to_int(1, 28)), hash_to_int(2, 48)
    )
    invoice_date = F.add_months(first_date, "n")
    prefix = F.when(F.col("n") < 3, "old ").otherwise("new ")
    invoices = (
        spark.range(num_pairs)
        .withColumn("n", F.explode(F.lit(list(range(6)))))
        .select(
            F.concat_ws("/", "id", "n").alias("invoice_id"),
            invoice_date.alias("invoice_date"),
            F.date_add(invoice_date, 15 * hash_to_int(3, 4)).alias("due_date"),
            (50 + hash_to_int(4, 500_000) / 100).alias("total_amount"),
            F.concat(prefix, "id").alias(VENDOR),
            hash_to_int(5, 25).cast("string").alias(ITEM),
        )
    )
    return invoices.drop(ITEM), invoices.select("invoice_id", ITEM)


@pytest.mark.parametrize("pairs", [200, 100_000])
def test_exact_renames_are_detected_at_small_and_large_scale(spark, pairs):
    scored = vendor_links.score_successions(*make_renamed_vendors(spark, pairs))
    suggestions = scored.where(F.col("score") >= vendor_links.MIN_SCORE)
    is_correct = F.replace(VENDOR, F.lit("new"), F.lit("old")) == F.col(
        "same_as_vendor_id"
    )
    num_correct, num_suggested = suggestions.agg(
        F.count_if(is_correct), F.count("*")
    ).first()
    assert num_correct >= 0.99 * max(pairs, num_suggested)


def test_simultaneous_renames_are_disambiguated_by_product_set(spark):
    """All vendors have the same billing pattern, and each product is sold by half of them."""
    item_sets = map(list, combinations("abcdefghij", 5))
    vendor_items = make_df(spark, enumerate(item_sets), "firm int, items array<string>")
    template, _ = make_renamed_vendors(spark, 1)
    invoices = template.crossJoin(vendor_items).withColumns(
        {name: F.concat_ws("/", name, "firm") for name in ("invoice_id", VENDOR)}
    )
    tables = invoices.drop("firm", "items"), invoices.select(
        "invoice_id", F.explode("items").alias(ITEM)
    )
    by_signature = vendor_links.vendor_profiles(*tables).groupBy("closing")
    vendor_groups = by_signature.agg(F.sort_array(F.collect_list(VENDOR))).collect()
    unambiguous_pairs = {
        tuple(vendors) for _, vendors in vendor_groups if len(vendors) == 2
    }
    assert len(unambiguous_pairs) > 100
    assert unambiguous_pairs <= {
        row[:2] for row in vendor_links.score_successions(*tables).collect()
    }


def test_rename_with_price_change_is_detected_among_vendors_of_same_product(spark):
    """Due dates are null, and all 30 other vendors of the product appear to stop in the last month."""
    schedules = {
        f"v{n}": (range(1, 7), 1 + n % 12, 10.0 + n / 10, n % 25) for n in range(750)
    }
    schedules |= {"old": (range(1, 6), 25, 900.0, 0), "new": ([6], 25, 910.0, 0)}
    invoices, lines = [], []
    for vendor, (months, billing_day, amount, item) in schedules.items():
        for month in months:
            invoice_date = date(2020, month, billing_day)
            invoices.append(
                invoice(f"{vendor} {month}", invoice_date, vendor, amount, due=None)
            )
            lines.append(line(f"{vendor} {month}", f"product {item}"))
    tables = make_invoices_df(spark, invoices), make_line_items_df(spark, lines)
    suggestions = vendor_links.suggest_vendor_links(
        *tables, make_df(spark, [], VENDOR_LINKS)
    )
    assert_rows(suggestions.select(VENDOR, "same_as_vendor_id"), [("new", "old")])


@pytest.mark.parametrize("min_score", [0.0, vendor_links.MIN_SCORE])
def test_suggestions_match_brute_force_results(spark, sample_dir, min_score):
    def should_nullify(column: str):
        return F.xxhash64(VENDOR, F.lit(column)) % 7 == 0

    invoices, lines = read_invoices_and_lines(spark, sample_dir)
    columns = ("invoice_id", "due_date", "total_amount")
    invoices = invoices.withColumns(
        {name: F.when(~should_nullify(name), F.col(name)) for name in columns}
    )
    profiles = materialize(vendor_links.vendor_profiles(invoices, lines))
    ids = profiles.select(VENDOR)
    exact = vendor_links.select_best_predecessors(
        ids.toDF("new").crossJoin(ids.toDF("old")), profiles
    )
    expected = exact.where(F.col("score") >= min_score).collect()
    no_links = make_df(spark, [], VENDOR_LINKS)
    with setting(spark, HOT_KEY_ROWS, "100"):
        suggestions = vendor_links.suggest_vendor_links(
            invoices, lines, no_links, min_score
        )
    assert expected
    assert_rows(suggestions, expected)


def test_vendors_without_lines_can_be_suggested(spark):
    invoices, _ = make_renamed_vendors(spark, 1)
    no_links = make_df(spark, [], VENDOR_LINKS)
    suggestions = vendor_links.suggest_vendor_links(
        invoices, make_line_items_df(spark), no_links
    )
    assert_rows(suggestions.select(VENDOR, "same_as_vendor_id"), [("new 0", "old 0")])


def test_missing_vendor_inference_meets_precision_and_recall_targets(spark, large_dir):
    inferred = to_pandas(predictions.infer_missing_vendors(spark, large_dir))
    invoices = to_pandas(invoices_in(spark, large_dir))
    by_id = invoices.groupby("invoice_id")
    is_target = (by_id[VENDOR].count() == 0) | (
        by_id.invoice_date.max() >= str(LAST_QUARTER_START)
    )
    assert sorted(inferred.invoice_id) == sorted(is_target[is_target].index)

    known_vendors = set(
        invoices[~invoices.invoice_id.isin(inferred.invoice_id)][VENDOR].dropna()
    )
    assert set(inferred.suggested_vendor_id.dropna()) <= known_vendors
    labeled = inferred.dropna(subset="actual_vendor_id")
    is_correct = labeled.suggested_vendor_id == labeled.actual_vendor_id
    is_minority_class = labeled.actual_vendor_id.isin(
        known_vendors - {invoices[VENDOR].mode()[0]}
    )
    assert is_correct[labeled.suggested_vendor_id.notna()].mean() >= 0.9
    assert is_correct[is_minority_class].mean() >= 0.5


def test_holdout_vendor_labels_are_excluded_from_training(spark, small_hot_keys):
    rows = invoices_on_dates("A", "2024-08-01", "2024-09-30") + [
        invoice("nameless", None, None)
    ]
    rows += [invoice(f"new {n}", LAST_QUARTER_START, "B") for n in range(9)]
    lines = make_line_items_df(spark, [line(row[0], "rent") for row in rows])
    invoices = make_invoices_df(spark, [*rows, invoice("no clue", None, None)])
    assert_rows(
        infer_missing_vendors(invoices, lines, LAST_QUARTER_START),
        [("nameless", "A", None), ("no clue", None, None)]
        + [(f"new {n}", "A", "B") for n in range(9)],
    )
