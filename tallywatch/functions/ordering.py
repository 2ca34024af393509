"""Select the first row per group with an aggregate, allowing map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_in_order(*col_names: str) -> Column:
    """Return a struct of the given columns from the first row when sorted by them, nulls last."""
    fields = []
    for name in col_names:
        fields += [F.col(name).isNull().alias(f"{name}_is_null"), F.col(name)]
    return F.min(F.struct(*fields))
