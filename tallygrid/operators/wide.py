"""Wide-format feeds with one column per day or month, and their compact array representation."""

import calendar
import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, datediff, explode, expr, lit

from tallygrid.functions import History
from tallygrid.functions.columns import ColumnOrName, quoted
from tallygrid.operators.checks import FeedError
from tallygrid.operators.reshape import conform, stack

# Date formats of day and month headers: this library's own format first, then those used in source files.
DAY_HEADER_FORMATS = ("d%m_%d_%y", "%m/%d/%y", "%m/%d/%Y", "%Y-%m-%d")
MONTH_HEADER_FORMATS = ("m%Y_%m", "%Y-%m", "%Y-%m-%d")


def day_columns(names: Iterable[str]) -> dict[dt.date, str]:
    """Return the day column names, keyed and sorted by date."""
    return _map_dates_to_columns(names, DAY_HEADER_FORMATS, lambda day: day)


def month_columns(names: Iterable[str]) -> dict[dt.date, str]:
    """Return the month column names, keyed and sorted by month-end date."""
    return _map_dates_to_columns(names, MONTH_HEADER_FORMATS, _last_day_of_month)


def is_period_header(name: str) -> bool:
    """Return whether a header parses as a day or a month."""
    return (
        _parse_header_date(name, DAY_HEADER_FORMATS + MONTH_HEADER_FORMATS) is not None
    )


def _last_day_of_month(day: dt.date) -> dt.date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def _map_dates_to_columns(
    names: Iterable[str],
    formats: Sequence[str],
    to_period: Callable[[dt.date], dt.date],
) -> dict[dt.date, str]:
    columns = {}
    for name in names:
        day = _parse_header_date(name, formats)
        if day and columns.setdefault(to_period(day), name) != name:
            raise FeedError(
                f"The columns {columns[to_period(day)]} and {name} stand for the same period"
            )
    return dict(sorted(columns.items()))


def _parse_header_date(name: str, formats: Sequence[str]) -> dt.date | None:
    for fmt in formats:
        with suppress(ValueError):
            return dt.datetime.strptime(name, fmt).date()
    return None


def stack_months(df: DataFrame, id_cols: Sequence[str], value_name: str) -> DataFrame:
    """Unpivot the month columns to one row per non-null value, with the month-end date as `date`."""
    renames = {name: day.isoformat() for day, name in month_columns(df.columns).items()}
    if not renames:
        raise FeedError("The feed has no month columns for the requested period")
    long_df = stack(
        conform(df, keep=[*id_cols, *renames], rename=renames),
        id_cols,
        "date",
        value_name,
    )
    return long_df.withColumn("date", col("date").cast("date"))


@dataclass(frozen=True)
class DayArrays:
    """A DataFrame with one row per entity, whose array columns hold one element per calendar day.

    Deduplicating and joining in this form shuffles one row per entity instead of one per day, and a lag
    is an array lookup instead of a window function. `by_day` explodes it to daily rows as the last step.
    """

    frame: DataFrame
    dates: tuple[dt.date, ...]

    @classmethod
    def pack(
        cls,
        df: DataFrame,
        id_cols: Sequence[str],
        into: str,
        start: dt.date | None = None,
        end: dt.date | None = None,
    ) -> Self:
        """Pack the day columns from `start` through `end` into an array. Other day columns are never read."""
        columns = day_columns(df.columns)
        dates = tuple(day for day in columns if (start or day) <= day <= (end or day))
        if not dates:
            raise FeedError("The feed has no day columns for the requested period")
        date_range = (
            dates[0] + dt.timedelta(offset)
            for offset in range((dates[-1] - dates[0]).days + 1)
        )
        elements_sql = ", ".join(
            quoted(columns[day]) if day in columns else "NULL" for day in date_range
        )
        return cls(
            df.select(*id_cols, expr(f"array({elements_sql})").alias(into)), dates
        )

    @property
    def sundays(self) -> list[dt.date]:
        """The dates that end a week."""
        return [date for date in self.dates if date.weekday() == calendar.SUNDAY]

    @property
    def month_ends(self) -> list[dt.date]:
        """The dates that end a month."""
        return [date for date in self.dates if date == _last_day_of_month(date)]

    def transform(self, func: Callable[..., DataFrame], *args: object) -> Self:
        """Apply a DataFrame transformation, such as a filter or a join, to the entity rows."""
        return replace(self, frame=func(self.frame, *args))

    def day_of(self, date: ColumnOrName) -> Column:
        """Return the array index of a date."""
        return datediff(date, lit(self.dates[0]))

    def date_of(self, day: ColumnOrName) -> Column:
        """Return the date at an array index."""
        return date_add(lit(self.dates[0]), day)

    def by_day(self, dates: Iterable[dt.date] | None = None) -> DataFrame:
        """Explode to one row per entity and `date`, with the array index as `day`. Defaults to all dates."""
        indices_sql = ", ".join(
            str((date - self.dates[0]).days)
            for date in (self.dates if dates is None else dates)
        )
        exploded_df = self.frame.withColumn(
            "day", explode(expr(f"CAST(array({indices_sql}) AS ARRAY<INT>)"))
        )
        return exploded_df.withColumn("date", self.date_of("day"))

    def history(self, array_col: str) -> History:
        """Return a `History` that reads lagged values from `array_col`, for use on the output of `by_day`."""

        def lag(days: int) -> Column:
            # Unlike `day - days`, `datediff` needs no overflow check, which would dominate the cost of the lookup.
            return expr(
                f"get({quoted(array_col)}, datediff(date, DATE '{self.dates[0] + dt.timedelta(days)}'))"
            )

        return History(col("day"), lag)
