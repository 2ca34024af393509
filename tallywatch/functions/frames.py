"""DataFrame join, union and aggregation helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how="inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's join key columns.

    Invoices with a null vendor are treated as one vendor, and a plain equi-join would drop them.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def append(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_rows(df: DataFrame, *agg_structs: Column) -> DataFrame:
    """Compute one row per struct of aggregates in a single pass, even if `df` is empty."""
    return df.agg(F.array(*agg_structs).alias("rows")).select(F.inline("rows"))
