"""Linear trends, forecasts and shape clustering on the latest observations of each series."""

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    floor,
    forall,
    hypot,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    regr_intercept,
    regr_slope,
    sort_array,
    sqrt,
    transform,
    try_divide,
    var_pop,
    when,
    zip_with,
)

from statharbor.functions.numbers import snap_to_zero
from statharbor.functions.times import ANNUAL_PERIOD, QUARTERS
from statharbor.plans.observations import (
    get_latest_observations,
    load_clean_observations,
)
from statharbor.plans.series import (
    filter_non_null_values,
    load_latest_observations,
    get_quarterly_values,
    is_non_constant,
)
from statharbor.sources.published import publish
from statharbor.sources.workspace import materialize, scratch_path

log = logging.getLogger(__name__)

# Years of complete quarterly data that a series needs immediately before the forecast year.
COMPLETE_YEARS = 3
LEVEL_QUARTERS = 3
# Weights decay by this factor per year of age, with a floor of one millionth of the latest year's weight.
# The two preceding years together outweigh the latest, so an outlier in it cannot dominate a weighted median.
YEARLY_DECAY = 0.7
_LATEST_YEAR_WEIGHT = 1_000_000


def _pivot_to_array(
    df: DataFrame, pivot_col: str, pivot_values: Sequence[int]
) -> DataFrame:
    """Pivot each series into a `values` array with one element per pivot value, null where missing."""
    elements = [
        F.max(when(col(pivot_col) == pivot_value, col("value")))
        for pivot_value in pivot_values
    ]
    return df.groupBy("series_id").agg(array(*elements).alias("values"))


def _all_not_null(values: Column) -> Column:
    return forall(values, lambda value: value.isNotNull())


def _array_median(values: Sequence[Column]) -> Column:
    sorted_values = sort_array(array(*values))
    mid = len(values) // 2
    return (
        sorted_values[mid]
        if len(values) % 2
        else (sorted_values[mid - 1] + sorted_values[mid]) / 2
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def fit_linear_trends(
    latest_df: DataFrame, origin_year: int = 2018, min_points: int = 8
) -> DataFrame:
    """Fit a least-squares line per series: slope per year, intercept at the start of `origin_year`, and R-squared."""
    points_df = get_quarterly_values(latest_df).withColumn(
        "x", col("quarter") / 4 - origin_year
    )
    r_squared = try_divide(
        covar_pop("value", "x") ** 2, var_pop("value") * var_pop("x")
    )
    trends_df = points_df.groupBy("series_id").agg(
        count("*").alias("point_count"),
        snap_to_zero(regr_slope("value", "x")).alias("slope"),
        snap_to_zero(regr_intercept("value", "x")).alias("intercept"),
        snap_to_zero(when(is_non_constant("value"), r_squared)).alias("r_squared"),
    )
    return trends_df.filter(col("point_count") >= min_points)


def _fit_drift_and_seasonality(quarterly_df: DataFrame, year: int) -> DataFrame:
    """Estimate each series' quarterly `drift` and seasonal offsets from the annual mean (`lead`) from prior years.

    The `values` array holds the quarterly values of the preceding `COMPLETE_YEARS` years, followed by those of `year`.
    """
    value = col("value")
    age = year - col("year").cast("bigint")
    year_window = Window.partitionBy("series_id", "year")
    year_lag_window = (
        Window.partitionBy("series_id").orderBy("quarter").rangeBetween(-4, -4)
    )
    deltas_df = quarterly_df.withColumn(
        "step", (value - F.max(value).over(year_lag_window)) / 4
    ).withColumn(
        "lead",
        when(count(value).over(year_window) == 4, value - avg(value).over(year_window)),
    )

    def weighted_median(column: Column) -> Column:
        weight = when(
            age > 0, floor(_LATEST_YEAR_WEIGHT * F.pow(YEARLY_DECAY, age - 1)) + 1
        ).otherwise(0)
        return percentile(column, 0.5, weight)

    seasonal_offsets = [
        weighted_median(when(col("period") == period, col("lead")))
        for period in QUARTERS
    ]
    recent_quarters = range((year - COMPLETE_YEARS) * 4, (year + 1) * 4)
    return deltas_df.groupBy("series_id").agg(
        weighted_median(col("step")).alias("drift"),
        array(*seasonal_offsets).alias("lead"),
        array(
            *[
                F.max(when(col("quarter") == quarter, value))
                for quarter in recent_quarters
            ]
        ).alias("values"),
    )


def forecast_year(latest_df: DataFrame, year: int) -> DataFrame:
    """Forecast the quarters of `year` for each series with complete quarterly data for the previous three years.

    The model is additive: level + drift + seasonality. Drift and seasonality are recency-weighted medians over the
    full history, making them robust to a single outlier. Each row has the `forecast`, the held-out `actual` value,
    and a seasonal naive `baseline` that repeats the previous year.
    """
    history_length = COMPLETE_YEARS * 4
    values = col("values")
    drift = col("drift")

    def trend_and_season(index: Column | int) -> Column:
        return drift * (index - index % 4) + col("lead")[index % 4]

    level = _array_median(
        [
            values[i] - trend_and_season(i)
            for i in range(history_length - LEVEL_QUARTERS, history_length)
        ]
    )
    fitted_df = (
        _fit_drift_and_seasonality(
            get_quarterly_values(latest_df.filter(col("year") <= year)), year
        )
        .filter(_all_not_null(F.slice(values, 1, history_length)))
        .select(
            "*",
            level.alias("level"),
            posexplode(lit(list(QUARTERS))).alias("ahead", "period"),
        )
    )
    forecast_index = col("ahead") + history_length
    prediction = col("level") + trend_and_season(forecast_index)
    return fitted_df.select(
        "series_id",
        "period",
        when(F.abs(prediction) < float("inf"), prediction)
        .otherwise(values[forecast_index - 4])
        .alias("forecast"),
        values[forecast_index].alias("actual"),
        values[forecast_index - 4].alias("baseline"),
    )


def compute_forecast_errors(forecasts_df: DataFrame) -> DataFrame:
    """Return one row with the count of forecasts that have actuals and their approximate median absolute errors."""
    error_cols = [
        percentile_approx(F.abs(col(name) - col("actual")), 0.5).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    ]
    return forecasts_df.agg(count("actual").alias("compared"), *error_cols)


def publish_forecast(latest_df: DataFrame, year: int, output_path: str) -> DataFrame:
    """Publish forecasts to `<output_path>/forecasts` and errors to `<output_path>/errors`, and return the forecasts."""
    forecasts_df = publish(forecast_year(latest_df, year), f"{output_path}/forecasts")
    errors_df = publish(compute_forecast_errors(forecasts_df), f"{output_path}/errors")
    log.info("forecast of %d: %s", year, errors_df.first().asDict())
    return forecasts_df


def standardize_annual_averages(
    latest_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return the z-scored annual averages as `shape` for each non-constant series with a value for every year."""
    years = range(first_year, last_year + 1)
    annual_df = filter_non_null_values(
        latest_df.filter(col("year").between(first_year, last_year)), [ANNUAL_PERIOD]
    )
    values = col("values")
    return (
        _pivot_to_array(annual_df, "year", years)
        .filter(_all_not_null(values) & (array_min(values) < array_max(values)))
        .withColumn("mean", _array_sum(values) / len(years))
        .withColumn("centred", transform(values, lambda value: value - col("mean")))
        .withColumn(
            "norm",
            aggregate("centred", lit(0.0), lambda norm, value: hypot(norm, value)),
        )
        .withColumn("deviation", col("norm") / (len(years) - 1) ** 0.5)
        .select(
            "series_id",
            transform("centred", lambda value: value / col("deviation")).alias("shape"),
        )
    )


def cluster_shapes(
    shapes_df: DataFrame, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster shapes with k-means and return each series' `cluster` and Euclidean `distance` to its centroid."""
    shapes_df = materialize(shapes_df, "shapes")
    first_row = shapes_df.first()
    # K-means requires at least two distinct points.
    if (
        first_row is None
        or shapes_df.filter(col("shape") != lit(first_row.shape)).isEmpty()
    ):
        return shapes_df.select(
            "series_id", lit(0).alias("cluster"), lit(0.0).alias("distance")
        )
    features_df = shapes_df.withColumn("features", array_to_vector("shape"))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster"
    ).fit(features_df)
    clustered_df = model.transform(features_df).drop("features")
    centroid = array(*[avg(col("shape")[i]) for i in range(len(first_row.shape))])
    # One row per cluster, so it is small enough to broadcast.
    centroids_df = broadcast(
        clustered_df.groupBy("cluster").agg(centroid.alias("mean"))
    )
    squared_diffs = zip_with("shape", "mean", lambda value, mean: (value - mean) ** 2)
    return clustered_df.join(centroids_df, "cluster").select(
        "series_id", "cluster", sqrt(_array_sum(squared_diffs)).alias("distance")
    )


def series_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series."""
    return fit_linear_trends(load_latest_observations(spark, data_dir))


def series_forecast(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Forecast a held-out year from prior years and log the forecast and baseline errors."""
    return publish_forecast(
        load_latest_observations(spark, data_dir), year, scratch_path(spark, "forecast")
    )


def series_shape_clusters(
    spark: SparkSession, data_dir: str, year_range: tuple[int, int] = (2015, 2024)
) -> DataFrame:
    """Cluster series with similar patterns over time, regardless of their level."""
    return cluster_shapes(
        standardize_annual_averages(
            get_latest_observations(load_clean_observations(spark, data_dir)),
            *year_range,
        )
    )
