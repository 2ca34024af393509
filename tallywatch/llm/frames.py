"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.skew import salted_join
from tallywatch.sources.scratch import Scratch

# Session config key for the maximum number of narrow rows to broadcast.
BROADCAST_ROWS = "spark.tallywatch.llm.broadcastRows"

_DEFAULT_BROADCAST_ROWS = 200_000


def sanitize_text(column: str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def digest(*columns: Column | str) -> Column:
    """Return a fast 128-bit hash, wide enough to use as a key across trillions of rows."""
    halves = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *columns)), 16, "0") for seed in (0, 1)
    )
    return F.unhex(F.concat(*halves))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` reads it in a loop."""
    return F.transform(F.array(value), body)[0]


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    scratch: Scratch,
    how: str = "inner",
    width: Column | None = None,
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table with one narrow row per key.

    `lookup` is materialized and counted eagerly; a row holding an array counts as `width` rows. Up
    to the broadcast threshold (200,000 rows by default), it is broadcast to avoid shuffling `df`.
    Above that, both sides are shuffled and hot keys are salted.
    """
    lookup, row_count = scratch.materialize_counted(lookup, width)
    broadcast_threshold = int(
        df.sparkSession.conf.get(BROADCAST_ROWS, None) or _DEFAULT_BROADCAST_ROWS
    )
    if row_count <= broadcast_threshold:
        return df.join(F.broadcast(lookup), key, how)
    return salted_join(df, lookup, [key], how)
