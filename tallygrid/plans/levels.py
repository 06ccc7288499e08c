"""The three geographic levels at which panels are published: country, state and county."""

import datetime as dt
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallygrid.operators.reshape import union_panels
from tallygrid.sources.sinks import write_table
from tallygrid.workspace import stage

COUNTRY = "US"

# The first date in the published tables.
START_DATE = dt.date(2020, 2, 15)


class Levels(NamedTuple):
    """One DataFrame per level. `region` is the country code, a state abbreviation or a padded county code."""

    country: DataFrame
    state: DataFrame
    county: DataFrame | None = None

    @classmethod
    def split(cls, df: DataFrame) -> Self:
        """Split a DataFrame by its `level` column."""
        return cls(
            *[df.filter(col("level") == level).drop("level") for level in cls._fields]
        )

    def stacked(self) -> DataFrame:
        """Union all levels into one DataFrame with a `level` column. Columns missing from a level are null."""
        level_dfs = [
            (level, df)
            for level, df in reversed(self._asdict().items())
            if df is not None
        ]
        return union_panels(
            df.select(lit(level).alias("level"), "*") for level, df in level_dfs
        )

    def with_staged_totals(self) -> Self:
        """Return a copy with the state and country rollups materialized, for jobs that read them repeatedly."""
        country, state, _ = self.split(stage(self._replace(county=None).stacked()))
        return self._replace(
            country=country.select(*self.country.columns),
            state=state.select(*self.state.columns),
        )


def write_levels(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """If `out_dir` is set, write `df` in one pass, partitioned by level as `<out_dir>/<name>/level=<level>`."""
    return write_table(df, f"{out_dir}/{name}", partition_by="level") if out_dir else df
