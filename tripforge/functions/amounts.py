"""Exact sums and means of decimal amounts that are stored as doubles.

Floating-point sums depend on row order, so a rerun could change a total by a cent. Decimal sums are
deterministic, but no decimal type has the range of a double. A total is therefore split into two
parts: integer multiples of 2^20, which sum exactly as doubles up to about 10^22, and a decimal
remainder. Every finite amount is included in the total, which is rounded only once.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tripforge.schema import quoted

_UNIT = 2**20
# Doubles of this magnitude or larger are integers, so a total has no cents to round.
_CENT_PRECISION_LIMIT = 1e16
# One digit below the maximum precision, because Spark would otherwise reduce scale to widen a sum.
_DECIMAL_TYPE = "decimal(37, 20)"


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    return F.expr(f"IF(abs({quoted(column)}) < double('inf'), {quoted(column)}, NULL)")


class Total:
    """An exact sum represented as ``bulk + rest``. Both are null if there were no finite inputs."""

    def __init__(self, bulk: Column, rest: Column):
        self.bulk = bulk
        self.rest = rest.cast(_DECIMAL_TYPE)

    @classmethod
    def of(cls, column: str) -> "Total":
        """Sum the column's finite amounts, using the shortest decimal representation of each."""
        amount = quoted(column)
        bulk = f"(rint({amount} / {_UNIT}) * {_UNIT})"
        # Fast path: small amounts in whole cents skip the slow double-to-decimal cast.
        is_fast_path = f"abs({amount}) < 1e5 AND rint({amount} * 100) / 100 = {amount}"
        fast_sum = f"sum(IF({is_fast_path}, bigint(rint({amount} * 100)), 0))"
        fast_sum = f"CAST({fast_sum} * 0.01BD AS decimal(19, 2))"
        fallback_sum = f"""sum(CASE
            WHEN {is_fast_path} OR NOT abs({amount}) < double('inf') THEN NULL
            WHEN abs({amount}) < {_CENT_PRECISION_LIMIT}
                THEN CAST({amount} AS {_DECIMAL_TYPE}) - CAST(bigint({bulk}) AS decimal(17, 0))
            ELSE int({amount} - {bulk}) END)"""
        fallback_sum = f"CAST(coalesce({fallback_sum}, 0) AS {_DECIMAL_TYPE})"
        bulk_sum = f"sum(IF(abs({amount}) < double('inf'), {bulk}, NULL))"
        remainder_sum = f"IF({bulk_sum} IS NULL, NULL, {fast_sum} + {fallback_sum})"
        return cls(F.expr(bulk_sum), F.expr(remainder_sum))

    @classmethod
    def stored(cls, column: str) -> "Total":
        """Read a total from a struct column created by ``alias``."""
        return cls(F.col(column)["bulk"], F.col(column)["rest"])

    def alias(self, name: str) -> Column:
        """Pack the unrounded total into a struct column for further aggregation."""
        return F.struct(self.bulk.alias("bulk"), self.rest.alias("rest")).alias(name)

    def summed(self, window: WindowSpec | None = None) -> "Total":
        """Sum partial totals, as a group aggregate or over ``window``."""
        sums = F.sum(self.bulk), F.sum(self.rest)
        return Total(
            *(sums if window is None else (part.over(window) for part in sums))
        )

    def or_zero(self) -> "Total":
        """Return the total, or zero if it is null."""
        return Total(F.zeroifnull(self.bulk), F.zeroifnull(self.rest))

    def __add__(self, other: "Total") -> "Total":
        return Total(self.bulk + other.bulk, self.rest + other.rest)

    def __sub__(self, other: "Total") -> "Total":
        return Total(self.bulk - other.bulk, self.rest - other.rest)

    def money(self, divided_by: Column | None = None) -> Column:
        """Return the total, optionally divided, as a double rounded half up to two decimals."""
        exact = self.bulk.try_cast("decimal(17, 0)") + self.rest
        approx = self.as_double()
        if divided_by is not None:
            exact = F.try_divide(exact, divided_by)
            approx = F.try_divide(approx, divided_by)
        return F.when(
            F.abs(self.bulk) < _CENT_PRECISION_LIMIT, F.round(exact, 2)
        ).otherwise(F.round(approx, 2))

    def as_double(self) -> Column:
        """Return the total as a double without rounding to cents."""
        return self.bulk + self.rest.cast("double")


def money_sum(column: str) -> Column:
    """Return the exact sum of finite amounts, rounded half up to two decimals, or null if none."""
    return Total.of(column).money()


def rounded_mean(column: str) -> Column:
    """Return the exact mean of finite amounts, rounded half up to two decimals."""
    return Total.of(column).money(divided_by=F.count(finite_or_null(column)))
