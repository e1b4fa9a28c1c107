"""Single-pass, sketch-based data profiling for sanity-checking large loads of observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from statharbor.plans.observations import load_clean_observations

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_series_coverage(
    observations: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Return the exact row count and approximate distinct series count for each year.

    A theta sketch counts exactly up to 2**sketch_bits series. Beyond that its standard error is 2**(-sketch_bits / 2),
    0.8% by default. Row order and duplicate rows do not affect the estimate.
    """
    valid_rows = observations.filter(col("year").isNotNull() & (col("series_id") != ""))
    estimate = theta_sketch_estimate(theta_sketch_agg("series_id", sketch_bits))
    return valid_rows.groupBy("year").agg(
        count("*").alias("row_count"), estimate.alias("series_estimate")
    )


def estimate_value_quantiles(
    observations: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Return the value count and approximate `QUANTILES` per year and period, with rank error at most 1/accuracy."""
    valid_rows = observations.filter(col("period") != "").dropna(
        subset=["year", "value"]
    )
    period_stats = valid_rows.groupBy("year", "period").agg(
        count("*").alias("value_count"),
        percentile_approx("value", list(QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantile_columns = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return period_stats.select("year", "period", "value_count", *quantile_columns)


def approx_series_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct series in each year."""
    return estimate_series_coverage(load_clean_observations(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value distribution per year and period to help detect unit changes and bad loads."""
    return estimate_value_quantiles(load_clean_observations(spark, data_dir))
