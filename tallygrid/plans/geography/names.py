"""Resolve state and county names to codes."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tallygrid.functions import place_key, strip_token
from tallygrid.operators.joins import join_skewed


def build_place_key(state_col: str, county_col: str) -> Column:
    """Build the `place` join key for a feed row, stripping the " County" suffix that the lookup's names omit."""
    return place_key(strip_token(county_col), state_col)


def build_place_lookup(
    states: DataFrame, counties: DataFrame | None = None
) -> DataFrame:
    """Build a lookup with one row per state and county: its `place` key, `state` and any other county columns."""
    states = states.withColumnRenamed("abbreviation", "state")
    state_lookup = states.select(
        place_key(lit(None).cast("string"), "state_name").alias("place"), "state"
    )
    if counties is None:
        return state_lookup
    county_lookup = join_skewed(counties, states, ["state"]).withColumn(
        "place", place_key("county_name", "state_name")
    )
    return state_lookup.unionByName(
        county_lookup.drop("state_name", "county_name"), allowMissingColumns=True
    )


def resolve_names(
    df: DataFrame,
    states: DataFrame,
    counties: DataFrame | None = None,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Add `state` and `fips` to rows with a `place` key.

    Names must match exactly, and a county name duplicated within a state yields one row per matching county.
    The join key is the full place rather than the state alone, so large states do not cause skew.
    """
    return df.join(build_place_lookup(states, counties), "place", how)
