"""Find mobility places whose names do not resolve to exactly one county, and suggest fuzzy matches."""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    pandas_udf,
    regexp_replace,
    when,
)

from tallygrid.operators.aggregate import keep_first
from tallygrid.operators.fuzzy import join_by_edit_distance
from tallygrid.operators.impute import fill_constant
from tallygrid.operators.joins import attach_dimension, join_skewed, lookup
from tallygrid.operators.reshape import filter_entities, require_values
from tallygrid.plans.geography.names import build_place_key, build_place_lookup
from tallygrid.plans.levels import COUNTRY
from tallygrid.plans.mobility.reports import PLACE_COLUMNS
from tallygrid.sources.tables import read_tables
from tallygrid.workspace import checkpoint

MAX_EDITS = 2

# Generic county designations, ignored in matching because they do not identify a county.
COUNTY_STOP_WORDS = ("county", "parish", "borough")


def unmatched_mobility_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places whose exact name matches no county or several counties, with their report counts."""
    reports, states, counties = read_tables(
        spark, data_dir, "mobility_reports", "state_codes", "county_codes"
    )
    places = (
        filter_county_reports(reports)
        .groupBy(*PLACE_COLUMNS)
        .agg(count_distinct("report_no").alias("reports"))
    )
    match_counts = (
        build_place_lookup(states, counties)
        .groupBy("place")
        .agg(count("*").alias("matches"))
    )
    with_match_counts = lookup(
        places.withColumn("place", build_place_key(*PLACE_COLUMNS)),
        match_counts,
        ["place"],
        "matches",
        default=0,
    )
    unmatched = checkpoint(with_match_counts.filter(col("matches") != 1))

    known_states = (
        states.select(col("state_name").alias("sub_region_1"))
        .distinct()
        .withColumn("known_state", lit(True))
    )
    flagged = join_skewed(unmatched, known_states, ["sub_region_1"], "left")
    reason = (
        when(col("known_state").isNull(), "unknown_state")
        .when(col("matches") == 0, "unknown_county")
        .otherwise("ambiguous")
    )
    return flagged.select(*PLACE_COLUMNS, reason.alias("reason"), "matches", "reports")


def fuzzy_place_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a county for each place that has a known state but no exact name match.

    Matching ignores case, accents, punctuation and stop words like "County". The suggestion is the closest county
    name in the state within an edit distance of two, or null if there is none. Ties are counted in `tied` and
    broken by the lowest FIPS code.
    """
    reports, states, counties = read_tables(
        spark, data_dir, "mobility_reports", "state_codes", "county_codes"
    )
    places = (
        filter_county_reports(reports)
        .select(*PLACE_COLUMNS)
        .distinct()
        .withColumn("place", build_place_key(*PLACE_COLUMNS))
    )
    unmatched = checkpoint(
        places.join(build_place_lookup(states, counties), "place", "left_anti")
    )
    state_codes = states.select(
        col("state_name").alias("sub_region_1"), col("abbreviation").alias("state")
    )
    suggestions = fuzzy_match_counties(
        join_skewed(unmatched, state_codes, ["sub_region_1"]), "sub_region_2", counties
    )
    return suggestions.select(*PLACE_COLUMNS, "fips", "distance", "tied")


def fuzzy_match_counties(
    places: DataFrame, name_col: str, counties: DataFrame
) -> DataFrame:
    """Add the `fips`, edit `distance` and `tied` count of the closest county name in each row's `state`.

    Both sides are deduplicated by name before the join, so that common names do not multiply the candidate pairs.
    """
    normalized_places = checkpoint(
        places.withColumn("plain_name", normalize_name(name_col))
    )
    county_names = (
        counties.withColumn("known_name", normalize_name("county_name"))
        .groupBy("state", "known_name")
        .agg(F.min("fips").alias("fips"), count("*").alias("counties"))
    )
    join_keys = ["state", "plain_name"]
    best_matches = (
        join_by_edit_distance(
            normalized_places.select(*join_keys).distinct(),
            county_names,
            ["state"],
            ("plain_name", "known_name"),
            MAX_EDITS,
        )
        .groupBy(*join_keys, "distance")
        .agg(F.min("fips").alias("fips"), F.sum("counties").alias("tied"))
        .transform(keep_first, join_keys, "distance")
    )
    return fill_constant(
        attach_dimension(normalized_places, best_matches, join_keys), ["tied"]
    ).drop("plain_name")


def normalize_name(name_col: str) -> Column:
    """Normalize a name to lowercase ASCII letters and digits, with county stop words removed."""

    @pandas_udf("string")
    def to_nfkd_lowercase(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKD").str.lower()

    return regexp_replace(
        regexp_replace(to_nfkd_lowercase(name_col), "|".join(COUNTY_STOP_WORDS), ""),
        "[^a-z0-9]",
        "",
    )


def filter_county_reports(reports: DataFrame) -> DataFrame:
    """Return the domestic county-level reports, regardless of date."""
    return require_values(
        filter_entities(reports, "country_region_code", include=[COUNTRY]),
        PLACE_COLUMNS,
    )
