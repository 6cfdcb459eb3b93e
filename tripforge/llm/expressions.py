"""Helpers for building array expressions whose cost stays linear in the text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNROLL_LIMIT = 64
_UNROLL_GROUP_SIZE = 16


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Otherwise Spark inlines a column into any lambda that uses it and re-evaluates it per element.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def indices(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def windows(values: Column, width: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` elements in ``values``."""
    return let(
        values,
        lambda arr: F.transform(
            indices(F.size(arr) - (width - 1)),
            lambda start: combine(*(arr[start + offset] for offset in range(width))),
        ),
    )


def count_below(sorted_values: Column, value: Column) -> Column:
    """Count the elements of ``sorted_values`` that are less than ``value``, using binary search.

    Both arguments are evaluated at every step, so they must be literals, materialized columns or
    bound with ``let``.
    """

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_values, candidate - 1) < value, candidate).otherwise(
            count
        )

    top_bit = F.log2(F.size(sorted_values) + 1).cast("int")
    return F.aggregate(F.sequence(top_bit, F.lit(0), F.lit(-1)), F.lit(0), search_step)


def parity_bitmap(col_name: str) -> Column:
    """Build a 64-bit bitmap by toggling bit ``x mod 64`` for each ``x`` in the array ``col_name``.

    Spark interprets lambdas but generates code for plain expressions, so the leading elements are
    unrolled in groups that short arrays can skip. Only the remaining elements use a lambda.
    """
    tail = f"slice({col_name}, {_UNROLL_LIMIT + 1}, size({col_name}))"
    bitmap = f"aggregate({tail}, 0L, (bits, value) -> bits ^ shiftleft(1L, value))"
    for stop in range(_UNROLL_LIMIT, 0, -_UNROLL_GROUP_SIZE):
        group = range(stop - _UNROLL_GROUP_SIZE, stop)
        bits = " ^ ".join(
            f"coalesce(shiftleft(1L, get({col_name}, {i})), 0L)" for i in group
        )
        bitmap = f"{bits} ^ if(size({col_name}) > {stop}, {bitmap}, 0L)"
    return F.expr(bitmap)
