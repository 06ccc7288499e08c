"""Nearest-neighbor search and clustering of counties by demographics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from tallygrid.operators.nearest import find_nearest_neighbors
from tallygrid.operators.regression import standardize
from tallygrid.operators.reshape import require_values
from tallygrid.sources.sinks import write_report
from tallygrid.sources.tables import read_table
from tallygrid.workspace import checkpoint, resolve_output_folder

# Census attributes used to measure similarity between counties.
PROFILE_FEATURES = (
    "white",
    "income_per_cap",
    "poverty",
    "child_poverty",
    "service",
    "production",
)

NUM_PEERS = 5
NUM_CLUSTERS = 5
COUNTIES_PER_TASK = 100_000


def county_peer_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five demographically similar peers for each county, for like-for-like comparisons.

    The search is approximate: a few percent of the peers are not among the true five nearest neighbors.
    Distances are exact and measured in standard deviations of the six features.
    """
    return find_nearest_neighbors(
        _read_profiles(spark, data_dir), NUM_PEERS
    ).withColumnRenamed("neighbor", "peer_id")


def county_profile_clusters(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Group counties into five demographic clusters with k-means, and return each county's distance to its centroid.

    Clusters are numbered in order of their lowest FIPS code. Their sizes and feature means, in original units,
    are written to `cluster_profiles`.
    """
    out_dir = resolve_output_folder(spark, out_dir, "county_profile_clusters")
    assignments = checkpoint(
        _assign_clusters(checkpoint(_read_profiles(spark, data_dir)))
    )
    clusters = checkpoint(_summarize_clusters(assignments))
    write_report(
        clusters.select("cluster", "counties", *PROFILE_FEATURES),
        out_dir,
        "cluster_profiles",
    )
    members = assignments.select("id", "group", "point").join(
        broadcast(clusters), "group"
    )
    return members.select(
        "id", "cluster", _distance_to(col("center")).alias("distance")
    )


def _summarize_clusters(assignments: DataFrame) -> DataFrame:
    """Return one row per k-means group with its `cluster` number, size, feature means and standardized `center`."""
    summary = struct(
        F.min("id").alias("lowest_id"),
        "group",
        count("*").alias("counties"),
        *[avg(name).alias(name) for name in PROFILE_FEATURES],
        array(*[avg(col("point")[i]) for i in range(len(PROFILE_FEATURES))]).alias(
            "center"
        ),
    )
    summaries = assignments.groupBy("group").agg(summary.alias("description"))
    sorted_summaries = summaries.agg(
        sort_array(collect_list("description")).alias("descriptions")
    )
    indexed = sorted_summaries.select(
        posexplode("descriptions").alias("index", "description")
    )
    return indexed.select((col("index") + 1).alias("cluster"), "description.*")


def _assign_clusters(profiles: DataFrame) -> DataFrame:
    """Add each profile's k-means `group`. Extra initialization steps find rare profiles among many duplicates."""
    num_counties = profiles.count()
    if not num_counties:
        return profiles.withColumn("group", lit(0))
    # Initialization samples per partition, so partition and sort deterministically to make reruns reproducible.
    partitioned = profiles.repartition(
        max(4, num_counties // COUNTIES_PER_TASK), "id"
    ).sortWithinPartitions("id")
    vectors = partitioned.select(array_to_vector("point").alias("features"))
    # The default solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(
        k=NUM_CLUSTERS,
        seed=0,
        initSteps=NUM_CLUSTERS,
        maxIter=100,
        tol=0.01,
        solver="row",
    ).fit(vectors)
    distances = array(
        *[_distance_to(lit(center.tolist())) for center in model.clusterCenters()]
    )
    return profiles.withColumn("group", array_position(distances, array_min(distances)))


def _distance_to(center: Column) -> Column:
    squared_diffs = zip_with("point", center, lambda x, y: (x - y) ** 2)
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the counties that have all six features, and add the standardized feature vector as `point`."""
    complete = require_values(
        read_table(spark, data_dir, "county_demographics"), PROFILE_FEATURES
    )
    return standardize(
        complete.select("id", *PROFILE_FEATURES), PROFILE_FEATURES, "point"
    )
