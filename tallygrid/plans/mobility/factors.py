"""Common factors in mobility: a fixed-effects national trend and PCA weights for the six measures."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    date_from_unix_date,
    inline,
    lit,
    pandas_udf,
    posexplode,
    size,
    sqrt,
    struct,
    unix_date,
)

from tallygrid.operators.regression import compute_moments
from tallygrid.operators.reshape import require_values
from tallygrid.plans.mobility.reports import PLACE_COLUMNS, read_place_days
from tallygrid.sources.schemas import MOBILITY_MEASURES, WORKPLACES_COLUMN
from tallygrid.workspace import checkpoint


def mobility_two_way_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the national trend in workplace mobility, controlling for which places report on each date."""
    return fit_two_way_fixed_effects(
        read_place_days(spark, data_dir, value=col(WORKPLACES_COLUMN))
    )


def fit_two_way_fixed_effects(place_days: DataFrame) -> DataFrame:
    """Fit `value` as a place effect plus a date effect by least squares, and return each date's adjusted mean.

    The place effects are eliminated analytically, which leaves one equation per date. No iteration is needed, and
    the final system, solved in a single task, scales with the number of dates rather than the number of places.
    """
    series = (
        require_values(place_days, ["value"])
        .groupBy(*PLACE_COLUMNS)
        .agg(
            collect_list(struct(unix_date("date").alias("day"), "value")).alias(
                "reports"
            ),
            avg("value").alias("place_mean"),
        )
    )
    places = checkpoint(series.drop(*PLACE_COLUMNS))
    overlaps = (
        places.select(col("reports.day").alias("days"))
        .mapInArrow(_compute_date_overlaps, "day int, other_day int, overlap double")
        .groupBy("day", "other_day")
        .agg(F.sum("overlap").alias("overlap"))
    )
    schema = "day int, places bigint, raw_mean double, adjusted_mean double"
    trend = (
        _aggregate_by_date(places)
        .join(overlaps, "day")
        .groupBy()
        .applyInPandas(_solve_date_effects, schema)
    )
    return trend.select(
        date_from_unix_date("day").alias("date"), "places", "raw_mean", "adjusted_mean"
    )


def _aggregate_by_date(places: DataFrame) -> DataFrame:
    """Compute each date's right-hand side (`centered`) and the two sums needed to recover the mean place effect.

    In those sums, each report is weighted by `share`, the reciprocal of its place's report count.
    """
    share = col("share")
    return (
        places.select(
            "place_mean", (1 / size("reports")).alias("share"), inline("reports")
        )
        .groupBy("day")
        .agg(
            count("*").alias("places"),
            avg("value").alias("raw_mean"),
            F.sum(col("value") - col("place_mean")).alias("centered"),
            F.sum(share).alias("place_shares"),
            F.sum(share * col("value")).alias("shared_value"),
        )
    )


def _compute_date_overlaps(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each date pair, sum 1 / report count over the places reporting on both, with one matrix product per batch."""
    for batch in batches:
        days, day_idx = np.unique(
            batch["days"].flatten().to_numpy(), return_inverse=True
        )
        incidence = np.zeros((batch.num_rows, len(days)))
        incidence[batch["days"].value_parent_indices().to_numpy(), day_idx] = 1
        overlap = incidence.T @ (incidence / incidence.sum(axis=1, keepdims=True))
        rows, cols = np.nonzero(overlap)
        yield pa.record_batch(
            {"day": days[rows], "other_day": days[cols], "overlap": overlap[rows, cols]}
        )


def _solve_date_effects(system: pd.DataFrame) -> pd.DataFrame:
    """Solve the date effects of each connected component of dates, then add the component's mean place effect."""
    dates = system.drop_duplicates("day").sort_values("day", ignore_index=True)
    overlap = (
        system.pivot(index="day", columns="other_day", values="overlap")
        .fillna(0)
        .to_numpy()
    )
    normal_matrix = np.diag(dates["places"]) - overlap
    reachable = overlap > 0
    for _ in range(len(dates).bit_length()):
        reachable = reachable.astype(float) @ reachable > 0

    adjusted_means = np.zeros(len(dates))
    for _, component in dates.groupby(reachable.argmax(axis=1)):
        free_idx = component.index[1:]
        effects = np.append(
            0,
            np.linalg.solve(
                normal_matrix[np.ix_(free_idx, free_idx)], dates["centered"][free_idx]
            ),
        )
        place_effect_sum = (
            component["shared_value"].sum() - component["place_shares"] @ effects
        )
        adjusted_means[component.index] = (
            effects + place_effect_sum / component["place_shares"].sum()
        )
    return dates[["day", "places", "raw_mean"]].assign(adjusted_mean=adjusted_means)


def mobility_principal_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PCA weights for the six measures, as an alternative to their unweighted mean.

    The loadings are the first principal component of the correlation matrix over complete reports, signed so
    that the workplaces loading is positive. They are null if any measure has zero variance.
    """

    @pandas_udf("loadings array<double>, explained_share double")
    def pca_udf(covariances: pd.Series) -> pd.DataFrame:
        components = [
            _first_principal_component(np.stack(matrix)) for matrix in covariances
        ]
        return pd.DataFrame(components, columns=["loadings", "explained_share"])

    complete_reports = require_values(
        read_place_days(spark, data_dir), MOBILITY_MEASURES
    )
    summary = compute_moments(complete_reports, [], MOBILITY_MEASURES).withColumn(
        "component", pca_udf("covariances")
    )
    i = col("index")
    return summary.select(
        "*", posexplode(lit(list(MOBILITY_MEASURES))).alias("index", "measure")
    ).select(
        "measure",
        col("rows").alias("reports"),
        col("means")[i].alias("mean"),
        sqrt(col("covariances")[i][i]).alias("deviation"),
        col("component.loadings")[i].alias("loading"),
        "component.explained_share",
    )


def _first_principal_component(covariances: np.ndarray) -> tuple:
    variances = np.diag(covariances)
    if not (variances > 0).all():
        return None, None
    eigvals, eigvecs = np.linalg.eigh(
        covariances / np.sqrt(np.outer(variances, variances))
    )
    loadings = eigvecs[:, -1]
    return loadings * np.copysign(
        1, loadings[MOBILITY_MEASURES.index(WORKPLACES_COLUMN)]
    ), eigvals[-1] / len(eigvals)
