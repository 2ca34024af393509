"""Check query plans for performance problems that would not show up on small inputs."""

import re
from collections import defaultdict
from unittest.mock import patch

import pytest

from tallywatch.operators.skew import HOT_KEY_ROWS
from tallywatch.queries import catalog, jobs, rules, streams
from tallywatch.sources.scratch import Scratch
from tests.helpers import setting, started_together

# Jobs and streams only return a scan of their output; the other queries cover their operators.
PLAN_CHECKED_QUERIES = [
    name
    for name, query in catalog().items()
    if query.__module__ not in (jobs.__name__, streams.__name__)
]
SALTED_QUERIES = {
    "invoice_anomaly_scores",
    "join_line_items",
    "shortened_payment_terms",
}


def capture_plan(df, capsys, mode: str = "simple") -> str:
    df.explain(mode=mode)
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def built(request, spark, awkward_dir):
    """Capture plans for each query's result and materialized intermediates on skewed data."""
    plans_by_session = defaultdict(str)
    original_materialize = Scratch.materialize

    def record_plan(df) -> None:
        plans_by_session[df.sparkSession] += (
            df._jdf.queryExecution().executedPlan().toString()
        )

    def record_and_materialize(scratch, df):
        record_plan(df)
        return original_materialize(scratch, df)

    def collect_plans(name: str) -> str:
        session = spark.newSession()
        session.conf.set(HOT_KEY_ROWS, "6")
        record_plan(catalog()[name](session, awkward_dir))
        return plans_by_session[session]

    with (
        patch.object(Scratch, "materialize", record_and_materialize),
        started_together(
            request, test_no_python_product_or_global_window, collect_plans
        ) as get_plan,
    ):
        yield get_plan


@pytest.mark.parametrize("name", PLAN_CHECKED_QUERIES)
def test_no_python_product_or_global_window(built, name):
    plan = built(name=name)
    assert "_salt" in plan or name not in SALTED_QUERIES
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    ("rule", "columns"),
    [
        (
            rules.vendor_gap_alerts,
            ["invoice_id", "invoice_date", "canonical_vendor_id"],
        ),
        (
            rules.spend_spike_alerts,
            ["invoice_date", "total_amount", "canonical_vendor_id"],
        ),
        (rules.missing_invoice_alerts, ["invoice_date", "canonical_vendor_id"]),
    ],
)
def test_vendor_rule_has_one_pruned_scan_and_two_shuffles(
    spark, sample_dir, capsys, rule, columns
):
    plan = capture_plan(rule(spark, sample_dir), capsys, "formatted")
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == columns
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2


def test_accrual_rule_preaggregates_line_items_before_shuffle(
    spark, sample_dir, capsys
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = capture_plan(rules.accrual_alerts(spark, sample_dir), capsys)
    assert re.search(
        r"Join.*Exchange.*partial_max\(period_end_date.*line_items", plan, re.DOTALL
    )
    assert "IsNotNull(period_end_date)" in plan
