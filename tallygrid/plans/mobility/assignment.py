"""One-to-one matching of mobility place names to counties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, least, lit

from tallygrid.operators.assignment import solve_min_cost_assignment, assign_members
from tallygrid.operators.fuzzy import join_by_edit_distance
from tallygrid.operators.joins import join_skewed, lookup
from tallygrid.plans.mobility.matching import (
    MAX_EDITS,
    filter_county_reports,
    normalize_name,
)
from tallygrid.plans.mobility.reports import PLACE_COLUMNS
from tallygrid.session import run_concurrently
from tallygrid.sources.tables import read_tables
from tallygrid.workspace import stage

# The penalty for an unmatched place: just above the cost of the worst possible candidate.
UNMATCHED_COST = MAX_EDITS + 1


def place_county_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match places in known states to counties one-to-one, minimizing the total edit distance.

    Exact matching maps a place to every county with its name, and nearest-name matching may map several places to one
    county, so both can double count reports. Names are compared as in `fuzzy_place_matching`. A place's cost is its
    edit distance, or 3 if none of its `candidates` is assigned. `state_cost` is the minimum total cost for its state.
    """
    reports, states, counties = read_tables(
        spark, data_dir, "mobility_reports", "state_codes", "county_codes"
    )
    state_names = states.select(
        col("state_name").alias("sub_region_1"), col("abbreviation").alias("state")
    )
    places = stage(filter_county_reports(reports).select(*PLACE_COLUMNS).distinct())
    valid_places = join_skewed(
        places, state_names.select("sub_region_1").distinct(), ["sub_region_1"]
    )
    return assign_counties(valid_places, join_skewed(counties, state_names, ["state"]))


def assign_counties(places: DataFrame, counties: DataFrame) -> DataFrame:
    """Assign `counties`, which must have their state name in `sub_region_1`, to distinct `places`.

    Both sides are grouped by normalized name first, so that a common name does not cause candidate fan-out.
    """
    normalized = [
        places.select(*PLACE_COLUMNS, normalize_name("sub_region_2").alias("wanted")),
        counties.select(
            "sub_region_1", "fips", normalize_name("county_name").alias("known")
        ),
    ]
    place_names, county_names = run_concurrently(places.sparkSession, stage, normalized)
    place_names = place_names.withColumn(
        "source", concat_ws("/", "sub_region_1", "wanted")
    )
    sources = place_names.groupBy("sub_region_1", "wanted", "source").agg(
        count("*").alias("sources")
    )
    counties_by_name = county_names.groupBy("sub_region_1", "known")
    targets = stage(
        counties_by_name.agg(F.min("fips").alias("target"), count("*").alias("targets"))
    )
    candidate_pairs = join_by_edit_distance(
        sources, targets, ["sub_region_1"], ("wanted", "known"), MAX_EDITS
    )
    edges = stage(
        candidate_pairs.select(
            "source", "target", "sources", "targets", col("distance").alias("cost")
        )
    )
    matches = stage(_assign_exact_matches(edges))

    target_members = county_names.join(targets, ["sub_region_1", "known"]).select(
        "target", "fips"
    )
    place_matches = assign_members(
        matches, place_names.select("source", *PLACE_COLUMNS), target_members
    )
    candidate_counts = edges.groupBy("source").agg(F.sum("targets").alias("candidates"))
    with_counts = lookup(
        place_matches, candidate_counts, ["source"], "candidates", default=0
    )
    assigned = stage(
        with_counts.select(
            *PLACE_COLUMNS, "candidates", "fips", col("cost").alias("distance")
        )
    )
    costs = assigned.groupBy("sub_region_1").agg(
        F.sum(coalesce("distance", lit(UNMATCHED_COST))).alias("state_cost")
    )
    return join_skewed(assigned, costs, ["sub_region_1"])


def _assign_exact_matches(edges: DataFrame) -> DataFrame:
    """Assign exact matches first, then solve a min-cost assignment for the names with remaining capacity.

    By the triangle inequality, fixing the exact matches never increases the total cost.
    """
    capacity = least("sources", "targets").alias("matches")
    exact = edges.filter(col("cost") == 0).select("source", "target", "cost", capacity)
    residual = edges
    for key_col, count_col in (("source", "sources"), ("target", "targets")):
        with_matches = lookup(residual, exact, [key_col], "matches", default=0)
        residual = with_matches.withColumn(
            count_col, col(count_col) - col("matches")
        ).drop("matches")
    return exact.union(
        solve_min_cost_assignment(residual.filter(capacity > 0), UNMATCHED_COST)
    )
