"""Check that sketch estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tallywatch.operators import sketches
from tallywatch.operators.sketches import approx_frequent_line_items
from tallywatch.queries import load_cross_check_sql, jobs, spending, timing
from tallywatch.schemas import ITEM
from tests.helpers import connect_duckdb


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, data_root, awkward_dir, empty_dir) -> str:
    data_dirs = {
        "large": str(data_root / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def assert_quantiles(row, values: list) -> None:
    values = sorted(values)
    for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert lower_rank < upper_rank
        assert lower_rank <= (quantile + 0.01) * len(values)
        assert upper_rank >= (quantile - 0.01) * len(values)


def test_line_amount_quantiles(spark, data_dir):
    sql = f"""
        SELECT {ITEM}, list(total_amount) FROM line_items WHERE isfinite(total_amount) GROUP BY 1"""
    amounts = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    rows = spending.approx_line_amount_quantiles(spark, data_dir).collect()
    assert {row[0]: row.line_count for row in rows} == {
        k: len(v) for k, v in amounts.items()
    }
    for row in rows:
        assert_quantiles(row, amounts[row[0]])


def test_gap_quantiles(spark, data_dir):
    sql = f"""
        SELECT year(invoice_date), list(gap_days)
        FROM ({load_cross_check_sql("gap_months")})
        GROUP BY 1"""
    gaps = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    rows = timing.approx_gap_quantiles(spark, data_dir).collect()
    exact = {
        (year, len(days), sum(n > 90 for n in days)) for year, days in gaps.items()
    }
    assert {row[:3] for row in rows} == exact
    for row in rows:
        assert_quantiles(row, gaps[row.invoice_year])


def test_active_vendors(spark, data_dir):
    sql = """
        SELECT grain, if(grain = 'all', NULL, date_trunc(grain, invoice_date)::DATE), count(*),
               count(DISTINCT canonical_vendor_id), count(DISTINCT invoice_id)
        FROM (SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain FROM invoices)
        WHERE invoice_date IS NOT NULL
        GROUP BY ALL"""
    exact = {row[:2]: row[2:] for row in connect_duckdb(data_dir).sql(sql).fetchall()}
    estimated = {
        row[:2]: row[2:]
        for row in jobs.approx_active_vendors(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for period, (row_count, *distinct_counts) in estimated.items():
        assert row_count == exact[period][0]
        assert distinct_counts == pytest.approx(exact[period][1:], rel=0.05, abs=2)


def assert_frequent(rows, counts: dict[str, int]) -> None:
    total = sum(counts.values())
    assert {item for item, n in counts.items() if n >= 0.005 * total} <= {
        row[0] for row in rows
    }
    for item, estimate, total_lines in rows:
        assert total_lines == total
        assert counts[item] >= 0.004 * total
        assert abs(estimate - counts[item]) <= 0.001 * total


def test_frequent_items(spark, data_dir):
    sql = f"SELECT {ITEM}, count(*) FROM line_items WHERE {ITEM} IS NOT NULL GROUP BY 1"
    counts = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    assert_frequent(
        spending.approx_frequent_line_items(spark, data_dir).collect(), counts
    )


def test_early_frequent_items_are_not_evicted_by_rare_items(spark):
    n = F.col("id")
    item = (
        F.when(n < 2000, "on the line")
        .when(n < 3599, "too rare")
        .otherwise(n.cast("string"))
    )
    lines = spark.range(400_000, numPartitions=3).select(item.alias(ITEM))
    (row,) = approx_frequent_line_items(lines).collect()
    assert row[0] == "on the line"
    assert row.approx_lines == pytest.approx(2000, abs=400)


def test_partition_sketches_are_merged_with_bounded_fan_in(spark, monkeypatch, capsys):
    monkeypatch.setattr(sketches, "MERGE_FAN_IN", 3)
    n = F.col("id")
    item = F.when(n % 200 == 0, "on the line").otherwise(n.cast("string"))
    frequent = approx_frequent_line_items(
        spark.range(0, 400_000, 1, 28).select(item.alias(ITEM))
    )
    frequent.explain()
    # Tree aggregation reduces 28 sketches to 10, then 4, then 2 before the final merge.
    assert capsys.readouterr().out.count("partial_approx_top_k_combine") == 4
    assert frequent.collect() == [
        ("on the line", pytest.approx(2000, abs=400), 400_000)
    ]
