"""SQL expressions that compute statistics from additive aggregates.

Unlike built-in ``stddev`` and ``regr_slope`` results, sums can be merged in any order across
partitions and batches. The expressions are SQL strings because a wide profile needs hundreds of
operators, and each ``Column`` operator is a call into the JVM.
"""

from __future__ import annotations

from typing import NamedTuple


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 when undefined."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def f1_score(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> str:
    """Return SQL for F1 from true positives, false positives and false negatives; 0 if undefined."""
    return ratio(f"2 * ({tp})", f"2 * ({tp}) + ({fp}) + ({fn})")


class Moments(NamedTuple):
    """Mean and standard deviation of an integer column, from its count, sum and sum of squares."""

    column: str

    def sums(self) -> dict[str, str]:
        """Return the aggregates required by :meth:`mean` and :meth:`stddev`, keyed by alias."""
        column = self.column
        return {
            f"{column}_count": f"count({column})",
            f"{column}_sum": f"sum(double({column}))",
            f"{column}_squares": f"sum(double({column}) * {column})",
        }

    def mean(self) -> str:
        """Return SQL for the mean; 0 when there are no values."""
        count, total, _ = self.sums()
        return ratio(total, count)

    def stddev(self) -> str:
        """Return SQL for the sample standard deviation; 0 with fewer than two values.

        The sums are first centred on the integer nearest the mean. This shift is exact and avoids
        catastrophic cancellation in the final subtraction.
        """
        count, total, sum_squares = self.sums()
        shift = f"rint(try_divide({total}, {count}))"
        shifted_total = f"({total} - {count} * {shift})"
        shifted_sum_squares = f"({sum_squares} - {shift} * ({total} + {shifted_total}))"
        sum_squared_deviations = (
            f"{shifted_sum_squares} - try_divide(pow({shifted_total}, 2), {count})"
        )
        return f"sqrt(greatest(0D, try_divide({sum_squared_deviations}, {count} - 1)))"


class LinearFit(NamedTuple):
    """Least-squares linear fit of ``n`` points, from the sums of x, x^2, y and xy."""

    n: str
    x: str
    xx: str
    y: str
    xy: str

    def slope(self) -> str:
        """Return SQL for the slope; null with fewer than two points."""
        return (
            f"try_divide({self.n} * {self.xy} - {self.x} * {self.y}, {self._spread()})"
        )

    def intercept(self) -> str:
        """Return SQL for the y-intercept; null with fewer than two points."""
        return (
            f"try_divide({self.y} * {self.xx} - {self.x} * {self.xy}, {self._spread()})"
        )

    def _spread(self) -> str:
        return f"{self.n} * {self.xx} - {self.x} * {self.x}"


def to_select_exprs(exprs_by_alias: dict[str, str]) -> list[str]:
    """Convert an alias-to-expression mapping into arguments for ``selectExpr``."""
    return [f"{expr} AS {alias}" for alias, expr in exprs_by_alias.items()]
