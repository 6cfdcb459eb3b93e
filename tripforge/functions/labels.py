"""Label rows with the names of the conditions they match."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_matching_labels(conditions: Mapping[str, str]) -> Column:
    """Return an array of labels whose SQL condition is true, in input order; empty if none match."""
    label_exprs = ", ".join(
        f"IF({condition}, {label!r}, NULL)" for label, condition in conditions.items()
    )
    return F.expr(f"array_compact(array({label_exprs}))")
