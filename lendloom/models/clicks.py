"""Correlations, PCA, anomaly detection and customer segmentation on the 20 clickstream measures."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    desc,
    lit,
    pandas_udf,
    sqrt,
    struct,
)

from lendloom.functions.features import all_zero_flag, row_sum
from lendloom.layouts import CUSTOMER_COL, KEY_COLS, MEASURE_COLS
from lendloom.operators.moments import PairwiseMoments
from lendloom.operators.rows import with_all, zero_fill
from lendloom.session import map_in_parallel
from lendloom.sources.scratch import checkpoint, create_small_df, stage

# The 99.9th percentile of squared Mahalanobis distance, assuming 20 normally distributed measures.
ANOMALY_THRESHOLD = 45.315

_TOLERANCE = 1e-10
_KMEANS_STARTS = 3


def compute_correlations(clicks: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures over rows where both are non-null."""
    moments = PairwiseMoments.of(clicks, MEASURE_COLS)
    rows = [
        (
            MEASURE_COLS[a],
            MEASURE_COLS[b],
            moments.rows[a, b],
            moments.correlation(a, b),
        )
        for a, b in combinations(range(len(MEASURE_COLS)), 2)
    ]
    schema = "feature_a string, feature_b string, pair_count bigint, correlation double"
    return create_small_df(clicks.sparkSession, rows, schema)


def compute_principal_components(
    clicks: DataFrame, num_components: int = 3
) -> DataFrame:
    """Compute the top principal components, each signed so that its largest loading is positive."""
    covariance = PairwiseMoments.of(
        zero_fill(clicks, MEASURE_COLS), MEASURE_COLS
    ).covariance()
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    rows = []
    for component in range(1, num_components + 1 if covariance.any() else 1):
        loadings = eigenvectors[:, -component]
        largest_idx = np.argmax(np.abs(loadings) > np.abs(loadings).max() - _TOLERANCE)
        variance_ratio = max(eigenvalues[-component], 0.0) / covariance.trace()
        signed_loadings = loadings * np.sign(loadings[largest_idx])
        rows += [
            (component, name, loading, variance_ratio)
            for name, loading in zip(MEASURE_COLS, signed_loadings)
        ]
    schema = (
        "component int, feature_name string, loading double, explained_share double"
    )
    return create_small_df(clicks.sparkSession, rows, schema)


def detect_anomalies(
    clicks: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the rows whose squared Mahalanobis distance exceeds ``threshold``.

    Rows with a null measure or with all measures zero are excluded.
    """
    active_df = with_all(clicks, MEASURE_COLS).where(all_zero_flag(MEASURE_COLS) == 0)
    measures_df = stage(active_df.select(*KEY_COLS, *MEASURE_COLS))
    moments = PairwiseMoments.of(measures_df, MEASURE_COLS)
    mean = moments.mean()
    whitening = _compute_whitening_matrix(moments.covariance())

    @pandas_udf("double")
    def squared_distance(measures: pd.DataFrame) -> pd.Series:
        return pd.Series(
            (((measures.to_numpy(float) - mean) @ whitening) ** 2).sum(axis=1)
        )

    # Mark the UDF nondeterministic, or Spark evaluates it for the filter and again for the result.
    distance = squared_distance.asNondeterministic()(struct(*MEASURE_COLS)).alias(
        "squared_distance"
    )
    scored_df = measures_df.select(
        *KEY_COLS, row_sum(MEASURE_COLS).alias("session_sum"), distance
    )
    return scored_df.where(col("squared_distance") > threshold)


def build_customer_profiles(clicks: DataFrame) -> DataFrame:
    """Return each customer's row count and the mean of every measure, treating nulls as 0."""
    filled_df = zero_fill(with_all(clicks, [CUSTOMER_COL]), MEASURE_COLS)
    profile = array(*map(avg, MEASURE_COLS)).alias("profile")
    return checkpoint(
        filled_df.groupBy(CUSTOMER_COL).agg(count("*").alias("row_count"), profile)
    )


def segment_customers(
    profiles: DataFrame, num_segments: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Cluster customer profiles with k-means and return the segment assignments and centroids.

    Segments are numbered in descending order of size. The best of several initialisations is used,
    because a single run can converge to a poor local optimum.
    """
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    if profiles.isEmpty():
        clustered_df = features_df.withColumn("prediction", lit(0))
    else:
        clustered_df = _fit_best_kmeans(features_df, num_segments).transform(
            features_df
        )
    centroid = array(
        *(avg(col("profile")[index]) for index in range(len(MEASURE_COLS)))
    )
    summary_df = clustered_df.groupBy("prediction").agg(
        count("*").alias("customers"),
        F.min(CUSTOMER_COL).alias("first"),
        centroid.alias("centre"),
    )
    clusters_by_size = (
        summary_df.orderBy(desc("customers"), "first").limit(num_segments).collect()
    )
    centroids = create_small_df(
        profiles.sparkSession,
        [
            (row.prediction, n, row.customers, row.centre)
            for n, row in enumerate(clusters_by_size)
        ],
        "prediction int, segment int, customers bigint, centre array<double>",
    )
    squared_diffs = [
        (col("profile")[n] - col("centre")[n]) ** 2 for n in range(len(MEASURE_COLS))
    ]
    assignments = clustered_df.join(broadcast(centroids), "prediction").select(
        CUSTOMER_COL, "row_count", "segment", sqrt(sum(squared_diffs)).alias("distance")
    )
    return assignments, centroids.drop("prediction")


def _fit_best_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        # The measures are integers, so a centroid shift of 0.01 is small enough to count as converged.
        return KMeans(
            k=num_clusters, seed=seed, initSteps=num_clusters, tol=0.01, maxIter=300
        ).fit(features_df)

    def empty_clusters_and_cost(model: KMeansModel) -> tuple[int, float]:
        return (
            num_clusters - np.count_nonzero(model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    return min(
        map_in_parallel(features_df.sparkSession, fit, range(_KMEANS_STARTS)),
        key=empty_clusters_and_cost,
    )


def _compute_whitening_matrix(covariance: np.ndarray) -> np.ndarray:
    """Return a transform to uncorrelated, unit-variance coordinates, dropping zero-variance directions."""
    # Standardise first so that one large-scale measure does not make the others look negligible.
    std = np.sqrt(covariance.diagonal())
    std[std == 0] = 1.0
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(std, std))
    has_variance = eigenvalues > _TOLERANCE
    return (
        eigenvectors[:, has_variance]
        / np.sqrt(eigenvalues[has_variance])
        / std[:, None]
    )
