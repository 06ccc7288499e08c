"""Lag-based expressions over a cumulative time series stored as rows or as an array."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    get,
    greatest,
    lag,
    least,
    lit,
    row_number,
    transform,
    when,
)

from tallygrid.functions.arithmetic import floor_at
from tallygrid.functions.columns import ColumnOrName, sum_columns, all_of, column

# A total that jumps by more than this factor is treated as a data entry error, unless it is very small.
SLIP_FACTOR = 4


@dataclass(frozen=True)
class History:
    """Access to the lagged values of a cumulative series, relative to the current step.

    `position` is the zero-based step index. `back(k)` is the total at lag `k`, or null before the series starts.
    """

    position: Column
    back: Callable[[int], Column]

    @classmethod
    def in_window(cls, value: ColumnOrName, window: WindowSpec) -> Self:
        """Create a history from a column over an ordered window, with one step per row."""
        return cls(
            row_number().over(window) - 1,
            lambda k: lag(value, k).over(window) if k else column(value),
        )

    @classmethod
    def in_array(cls, values: ColumnOrName, position: ColumnOrName) -> Self:
        """Create a history at the given array index. Lag lookups need no shuffle or sort."""
        return cls(
            column(position),
            lambda k: get(values, column(position) - k if k else position),
        )

    @classmethod
    def at_each(cls, values: ColumnOrName, func: Callable[[Self], Column]) -> Column:
        """Apply `func` to the history at each index of `values` and return the results as an array."""
        return transform(
            values, lambda _, position: func(cls.in_array(values, position))
        )

    @property
    def now(self) -> Column:
        """The total at the current step."""
        return self.back(0)

    def change(self, steps: int = 1, ago: int = 0) -> Column:
        """Return the difference over `steps` steps ending at lag `ago`, or null if either endpoint is null."""
        return self.back(ago) - self.back(ago + steps)

    def steady_change(self, steps: int, ago: int = 0) -> Column:
        """Return a non-negative `change` for use in models, robust to a single missing value or outlier spike.

        A missing or outlier total is replaced with the minimum of the previous two.
        """

        def cleaned_total(k: int) -> Column:
            total = self.back(k)
            prev_min = least(self.back(k + 1), self.back(k + 2))
            return when(
                total <= SLIP_FACTOR * (prev_min + SLIP_FACTOR), total
            ).otherwise(coalesce(prev_min, total))

        return floor_at(cleaned_total(ago) - cleaned_total(ago + steps))

    def settled_change(self, steps: int, ago: int = 0) -> Column:
        """Like `steady_change`, with lookahead: a spike is an outlier only if one of the next two totals reverts."""

        def cleaned_total(k: int) -> Column:
            total = self.back(k)
            prev_min, next_min = (
                least(self.back(k + step), self.back(k + 2 * step)) for step in (1, -1)
            )
            is_outlier = (total > SLIP_FACTOR * (prev_min + SLIP_FACTOR)) & (
                2 * next_min < total
            )
            return when(is_outlier | total.isNull(), prev_min).otherwise(total)

        return floor_at(cleaned_total(ago) - cleaned_total(ago + steps))

    def increment(self) -> Column:
        """Return the change since the previous step. At the first step, this is the total itself."""
        return self.now - self._back_from_zero(1)

    def smoothed_increment(self, n: int = 7, floor: float | None = 0) -> Column:
        """Return the moving average of the last `n` increments (0 if any is missing), clamped to at least `floor`."""
        has_no_gaps = all_of(self.back(k).isNotNull() for k in range(1, n))
        mean = (
            coalesce(when(has_no_gaps, self.now - self._back_from_zero(n)), lit(0)) / n
        )
        return mean if floor is None else greatest(mean, lit(float(floor)))

    def trailing_mean(self, n: int = 7) -> Column:
        """Return the mean of the `n` totals before the current step, or 0 if any is missing."""
        lagged_totals = [self.back(k) for k in range(1, n)] + [self._back_from_zero(n)]
        return coalesce(sum_columns(lagged_totals) / n, lit(0.0))

    def _back_from_zero(self, k: int) -> Column:
        """Like `back`, but return 0 for the step immediately before the series starts."""
        return when(self.position == k - 1, 0).otherwise(self.back(k))
