"""Cross-check every query that has an exact result against its reference SQL."""

from importlib.resources import files

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tallywatch.operators.skew import HOT_KEY_ROWS
from tallywatch.queries import catalog, load_cross_check_sql
from tests.helpers import assert_rows, connect_duckdb, started_together

CROSS_CHECKED_QUERIES = [
    name
    for name in catalog()
    if (files("tallywatch.queries") / f"sql/{name}.sql").is_file()
]

# The edge-case dataset also exercises salting, in a time zone where DST skips midnight.
SETTINGS = {
    "sample_dir": {},
    "awkward_dir": {
        HOT_KEY_ROWS: "6",
        "spark.sql.session.timeZone": "America/Santiago",
    },
    "empty_dir": {},
}


def assert_matches_sql(
    spark, spark_conf: dict[str, str], data_dir: str, query_name: str
) -> int:
    """Assert that Spark and DuckDB produce the same schema and rows, and return the row count."""
    session = spark.newSession()
    for conf_entry in spark_conf.items():
        session.conf.set(*conf_entry)
    actual_df = catalog()[query_name](session, data_dir)
    expected_table = (
        connect_duckdb(data_dir).sql(load_cross_check_sql(query_name)).to_arrow_table()
    )
    expected_schema = from_arrow_schema(
        expected_table.schema, prefer_timestamp_ntz=True
    )
    assert actual_df.schema.simpleString() == expected_schema.simpleString()
    assert_rows(actual_df, [row.values() for row in expected_table.to_pylist()])
    return expected_table.num_rows


@pytest.fixture(scope="module")
def compared(request, spark):
    data_dirs = {tables: request.getfixturevalue(tables) for tables in SETTINGS}

    def run_cross_check(tables: str, name: str) -> int:
        return assert_matches_sql(spark, SETTINGS[tables], data_dirs[tables], name)

    with started_together(
        request, test_query_matches_its_sql, run_cross_check
    ) as get_row_count:
        yield get_row_count


@pytest.mark.parametrize("name", CROSS_CHECKED_QUERIES)
@pytest.mark.parametrize("tables", SETTINGS)
def test_query_matches_its_sql(compared, tables, name):
    row_count = compared(tables=tables, name=name)
    assert row_count > 0 or tables == "empty_dir"
