"""Test the clickstream models against brute-force NumPy implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from lendloom.layouts import MEASURE_COLS
from lendloom.models import clicks, jobs
from lendloom.operators.neighbours import nearest_neighbours
from lendloom.sources.scratch import create_small_df
from tests.support import compute_expected


def load_click_rows(data_dir: str) -> pd.DataFrame:
    return (
        compute_expected(data_dir, "distinct_clicks")
        .to_pandas()
        .astype(dict.fromkeys(MEASURE_COLS, float))
    )


def compute_click_profiles(data_dir: str) -> pd.DataFrame:
    rows = load_click_rows(data_dir)
    return rows[MEASURE_COLS].fillna(0).groupby(rows.customer_id).mean()


def assert_close_neighbours(actual: pd.DataFrame, points: pd.DataFrame) -> None:
    actual = actual.sort_values(["customer_id", "neighbour_rank"])
    k = min(5, len(points) - 1)
    assert actual.neighbour_rank.tolist() == list(range(1, k + 1)) * len(points)
    assert (actual.customer_id != actual.neighbour_id).all()
    assert not actual.duplicated(["customer_id", "neighbour_id"]).any()
    assert actual.equals(
        actual.sort_values(["customer_id", "distance", "neighbour_id"])
    )
    diffs = (
        points.loc[actual.customer_id].to_numpy()
        - points.loc[actual.neighbour_id].to_numpy()
    )
    assert actual.distance.to_numpy() == pytest.approx(np.linalg.norm(diffs, axis=1))
    kth_distances = actual.groupby("customer_id").distance.last()[points.index]
    vectors = points.to_numpy()
    exact_distances = [
        np.sort(np.linalg.norm(vectors - vector, axis=1))[k] for vector in vectors
    ]
    assert (kth_distances <= 1.2 * np.array(exact_distances)).mean() >= 0.9


def test_principal_components_match_svd(spark, sample_dir):
    matrix = load_click_rows(sample_dir)[MEASURE_COLS].fillna(0).to_numpy()
    _, singular_values, components = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    actual = jobs.click_components(spark, sample_dir).toPandas()
    assert len(actual) == 60
    for component, group in actual.groupby("component"):
        expected = components[component - 1]
        expected = expected * np.sign(expected[np.abs(expected).argmax()])
        assert group.set_index("feature_name").loading[
            MEASURE_COLS
        ].to_numpy() == pytest.approx(expected)
        assert group.explained_share.to_numpy() == pytest.approx(
            variance_ratios[component - 1]
        )


def test_anomalies_match_brute_force_mahalanobis(spark, sample_dir):
    rows = load_click_rows(sample_dir).dropna(subset=MEASURE_COLS)
    rows = rows[rows[MEASURE_COLS].any(axis=1)]
    centred = rows[MEASURE_COLS] - rows[MEASURE_COLS].mean()
    squared_distances = (
        centred.to_numpy() @ np.linalg.inv(centred.cov()) * centred.to_numpy()
    ).sum(axis=1)
    is_anomaly = squared_distances > 45.315
    actual = jobs.click_anomalies(spark, sample_dir).toPandas()
    assert is_anomaly.any()
    assert sorted(actual.squared_distance) == pytest.approx(
        sorted(squared_distances[is_anomaly])
    )
    assert sorted(actual.session_sum) == sorted(
        rows[MEASURE_COLS][is_anomaly].sum(axis=1)
    )


def test_anomaly_detection_ignores_zero_variance_components(spark):
    values = [*range(1, 200), 5_000]
    rows = [("k", None, value, 2 * value, *[7] * 18) for value in values]
    schema = "customer_id string, snapshot_date date, " + ", ".join(
        f"{n} int" for n in MEASURE_COLS
    )
    (anomaly,) = clicks.detect_anomalies(create_small_df(spark, rows, schema)).collect()
    squared_z_score = (5_000 - np.mean(values)) ** 2 / np.var(values, ddof=1)
    assert anomaly.squared_distance == pytest.approx(squared_z_score)


def test_segmentation_converges(spark, data_dir, tmp_path):
    actual = (
        jobs.click_segments(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("customer_id")
    )
    points = compute_click_profiles(data_dir)
    segments = actual.segment[points.index].to_numpy()
    centroids = points.groupby(segments).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), segments]
    assert len(actual) == len(points) and len(centroids) == 5
    assert (np.diff(np.bincount(segments)) <= 0).all()
    assert actual.distance[points.index].to_numpy() == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99
    saved_centroids = pd.read_parquet(tmp_path / "segment_centres").sort_values(
        "segment"
    )
    assert np.stack(saved_centroids.centre) == pytest.approx(centroids)


@pytest.mark.parametrize("different", [1, 3, 5])
def test_few_distinct_profiles_get_one_segment_each(spark, different):
    rows = [
        (f"c{n}", 1, [float(max(0, different - n - 1) ** 4)] * 20) for n in range(300)
    ]
    schema = "customer_id string, row_count long, profile array<double>"
    assignments_df, _ = clicks.segment_customers(create_small_df(spark, rows, schema))
    actual = {(row.segment, row.distance) for row in assignments_df.collect()}
    assert actual == {(segment, 0) for segment in range(different)}


def test_similar_customers(spark, data_dir):
    assert_close_neighbours(
        jobs.similar_customers(spark, data_dir).toPandas(),
        compute_click_profiles(data_dir),
    )


@pytest.mark.parametrize("size", [1, 3, 3_000])
def test_nearest_neighbours_across_blocks_with_duplicate_points(spark, size):
    vectors = np.random.default_rng(0).normal(size=(size, 20)) * np.geomspace(
        100, 10, 20
    )
    vectors[: size // 3] = 0
    points = pd.DataFrame(vectors, index=[f"c{n}" for n in range(size)])
    rows = list(zip(points.index, vectors.tolist()))
    df = create_small_df(spark, rows, "customer_id string, v array<double>")
    actual = nearest_neighbours(df, "customer_id", "v", 5, block_size=128).toPandas()
    if size == 1:
        assert actual.empty
    else:
        assert_close_neighbours(actual, points)
