"""Validate sketches and models against exact results and holdout data."""

import statistics
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from statharbor.plans import models, notifications, profiles
from statharbor.plans.series import load_latest_observations
from statharbor.plans.series_sql import WITH_CLEAN_INPUTS
from tests.brute_force import queue
from tests.support import assert_rows


def exact(data, query):
    return data.sql(WITH_CLEAN_INPUTS + query)[1]


def test_series_per_year_is_exact_below_sketch_capacity(spark, data):
    query = """SELECT year, count(*), count(DISTINCT series_id) FROM typed
               WHERE year IS NOT NULL AND series_id <> '' GROUP BY year"""
    assert_rows(profiles.approx_series_per_year(spark, data.path), exact(data, query))


def test_series_estimate_is_within_tolerance_and_ignores_duplicates_and_partitioning(
    spark,
):
    df = spark.range(300_000).select(
        lit(2020).alias("year"), col("id").cast("string").alias("series_id")
    )
    estimate = profiles.estimate_series_coverage(df.coalesce(1)).first().series_estimate
    assert estimate == pytest.approx(300_000, rel=0.03)
    assert (
        profiles.estimate_series_coverage(df.union(df).repartition(5))
        .first()
        .series_estimate
        == estimate
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    query = """SELECT year, period, list(value ORDER BY value) FROM typed
               WHERE year IS NOT NULL AND value IS NOT NULL AND period <> '' GROUP BY ALL"""
    groups = {(year, period): values for year, period, values in exact(data, query)}
    rows = profiles.approx_value_quantiles(spark, data.path).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[row.year, row.period]
        assert row.value_count == len(values) and row.p05 <= row.p50 <= row.p95
        tolerance = 0.01 * len(values) + 1
        for name, quantile in profiles.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_finds_all_heavy_hitter_folders_with_exact_counts(spark, data):
    counts = queue.events_per_folder(data)
    heavy_hitters = [
        (folder, n) for folder, n in counts.items() if n >= 0.0015 * counts.total()
    ]
    assert_rows(notifications.approx_busy_folders(spark, data.path), heavy_hitters)


def test_forecast_covers_every_series_with_three_complete_years(spark, data):
    query = """SELECT a.series_id, a.period, b.value, a.value
               FROM quarters a LEFT JOIN quarters b ON b.series_id = a.series_id AND b.q = a.q + 4
               WHERE a.year = 2023 AND a.series_id IN (
                   SELECT series_id FROM quarters WHERE year BETWEEN 2021 AND 2023 GROUP BY ALL HAVING count(*) = 12)"""
    assert_rows(
        models.series_forecast(spark, data.path).drop("forecast"), exact(data, query)
    )


def test_forecast_beats_baseline_on_holdout_year(spark, generated):
    rows = (
        models.series_forecast(spark, generated.path)
        .dropna(subset=["actual"])
        .collect()
    )
    forecast_error = statistics.median(abs(row.forecast - row.actual) for row in rows)
    assert forecast_error <= 0.8 * statistics.median(
        abs(row.baseline - row.actual) for row in rows
    )


def test_forecast_has_no_leakage_from_holdout_year(spark, generated):
    observations_df = load_latest_observations(spark, generated.path)
    expected_df = models.forecast_year(
        observations_df.filter("year < 2024"), 2024
    ).drop("actual")
    assert_rows(
        models.forecast_year(observations_df, 2024).drop("actual"),
        expected_df.collect(),
    )


def test_forecast_uses_history_beyond_required_three_years(spark, generated):
    observations_df = load_latest_observations(spark, generated.path)
    assert (
        not models.forecast_year(observations_df, 2024)
        .exceptAll(models.forecast_year(observations_df.filter("year > 2020"), 2024))
        .isEmpty()
    )


def test_forecast_extrapolates_seasonal_trend_despite_outlier(spark):
    def seasonal_value(step):
        return 100 + 0.5 * step + (3, -1, 0, -2)[step % 4]

    rows = [
        (
            "S",
            2021 + step // 4,
            f"Q0{step % 4 + 1}",
            seasonal_value(step) * (10 if step == 11 else 1),
        )
        for step in range(12)
    ]
    observations_df = spark.createDataFrame(
        rows, "series_id string, year int, period string, value double"
    )
    forecast_df = models.forecast_year(observations_df, 2024).select(
        "period", "forecast"
    )
    assert_rows(
        forecast_df,
        [(f"Q0{offset + 1}", seasonal_value(12 + offset)) for offset in range(4)],
    )


def clustered_shapes(spark, data):
    query = """SELECT series_id, list(value ORDER BY year) FROM figures
               WHERE period = 'Q05' AND year BETWEEN 2015 AND 2024
               GROUP BY ALL HAVING count(value) = 10 AND min(value) < max(value)"""
    values_by_series = dict(exact(data, query))
    rows = models.series_shape_clusters(spark, data.path).collect()
    assert sorted(row.series_id for row in rows) == sorted(values_by_series)
    raw_values = np.array([values_by_series[row.series_id] for row in rows]).reshape(
        -1, 10
    )
    z_scores = (raw_values - raw_values.mean(axis=1, keepdims=True)) / raw_values.std(
        axis=1, ddof=1, keepdims=True
    )
    return (
        z_scores,
        np.array([row.cluster for row in rows]),
        np.array([row.distance for row in rows]),
    )


def test_cluster_distances_are_to_nearest_centroid(spark, data):
    z_scores, clusters, distances = clustered_shapes(spark, data)
    assert set(clusters) <= set(range(8))
    misassigned = np.zeros(len(z_scores), bool)
    for cluster in set(clusters):
        centroid_distances = np.linalg.norm(
            z_scores - z_scores[clusters == cluster].mean(axis=0), axis=1
        )
        assert np.allclose(
            centroid_distances[clusters == cluster], distances[clusters == cluster]
        )
        misassigned |= centroid_distances < distances - 1e-9
    assert misassigned.sum() <= 0.05 * len(z_scores)


def test_clusters_explain_most_of_the_variance(spark, generated):
    z_scores, _, distances = clustered_shapes(spark, generated)
    assert (distances**2).sum() <= 0.35 * (
        (z_scores - z_scores.mean(axis=0)) ** 2
    ).sum()
