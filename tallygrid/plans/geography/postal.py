"""The many-to-many relationship between postal codes and counties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from tallygrid.operators.graph import connected_components
from tallygrid.operators.joins import attach_dimension, join_skewed
from tallygrid.sources.tables import read_table
from tallygrid.workspace import checkpoint


def zip_county_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group counties that share postal codes into connected components, identified by their lowest county code.

    Every postal code belongs to exactly one component (area), so its values can be summed without double counting.
    """
    crosswalk = read_table(spark, data_dir, "zip_counties").distinct()
    # Linking each county to its postal code's lowest county code gives the same components as linking every pair.
    hubs = crosswalk.groupBy("zip").agg(F.min("fips").alias("hub"))
    edges = checkpoint(
        join_skewed(crosswalk, hubs, ["zip"])
        .groupBy("fips", "hub")
        .agg(count("*").alias("zips"))
    )
    is_hub = col("fips") == col("hub")
    components = connected_components(
        edges.filter(~is_hub).select(col("hub").alias("a"), col("fips").alias("b"))
    )

    counties = edges.groupBy("fips").agg(
        F.sum(when(is_hub, col("zips")).otherwise(0)).alias("zips")
    )
    labelled = attach_dimension(
        counties, components.toDF("fips", "component"), ["fips"]
    )
    members = checkpoint(
        labelled.withColumn("component", coalesce("component", "fips"))
    )
    areas = members.groupBy("component").agg(
        F.min("fips").alias("area_id"),
        count("*").alias("area_counties"),
        F.sum("zips").alias("area_zips"),
    )
    return join_skewed(members.select("fips", "component"), areas, ["component"]).drop(
        "component"
    )
