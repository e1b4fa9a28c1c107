"""Data quality checks and metrics for quarterly time series, computed on the latest observations.

The latest observations are deduplicated to one row per series and period. The number of calendar periods therefore
bounds the row count of a series, and with it the size of every window partition and median in this module.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    desc,
    get,
    lag,
    lit,
    median,
    pmod,
    stddev_pop,
    try_divide,
    when,
)

from statharbor.functions.numbers import EPSILON, round_metric, snap_to_zero
from statharbor.functions.times import (
    ANNUAL_PERIOD,
    QUARTERS,
    quarter_index,
    quarter_period,
    quarter_year,
)
from statharbor.operators.ranking import top_k_per_group
from statharbor.plans.observations import (
    OBSERVATION_KEY,
    get_latest_by_series,
    load_clean_observations,
)
from statharbor.plans.population import load_national, yearly_population
from statharbor.plans.reports import best_first, yearly_totals

# Maximum difference between an annual average and its quarterly mean caused by rounding to one decimal place.
ROUNDING_TOLERANCE = 0.1
# Scale factor and outlier threshold for the modified z-score of Iglewicz and Hoaglin.
MAD_SCALE = 0.6745
OUTLIER_THRESHOLD = 3.5


def filter_non_null_values(
    observations: DataFrame, periods: Sequence[str]
) -> DataFrame:
    """Return the observations in `periods` that have a non-null value."""
    return observations.filter(
        col("period").isin(*periods) & col("value").isNotNull()
    ).select(*OBSERVATION_KEY, "value")


def get_quarterly_values(observations: DataFrame) -> DataFrame:
    """Return the non-null quarterly observations with a sequential `quarter` index."""
    return filter_non_null_values(observations, QUARTERS).withColumn(
        "quarter", quarter_index(col("year"), col("period"))
    )


def is_non_constant(column: str) -> Column:
    """Return an aggregate expression that is true if the column has more than one distinct value."""
    return F.min(column) < F.max(column)


def _series_window() -> WindowSpec:
    return Window.partitionBy("series_id")


def _quarter_range_window(start: int, end: int) -> WindowSpec:
    """Return a range window over quarter offsets `start` to `end`. Missing quarters do not shift the frame."""
    return _series_window().orderBy("quarter").rangeBetween(start, end)


def _sum_if_complete(start: int, end: int) -> Column:
    """Sum the values over `_quarter_range_window`, returning null if any quarter is missing."""
    window = _quarter_range_window(start, end)
    return when(
        count("value").over(window) == end - start + 1, F.sum("value").over(window)
    )


def find_best_complete_year(
    observations: DataFrame, population: DataFrame
) -> DataFrame:
    """Return each series' highest-total year among those with all four quarters, joined to that year's population."""
    complete_years = yearly_totals(
        filter_non_null_values(observations, QUARTERS)
    ).filter(col("value_count") == len(QUARTERS))
    best_years = top_k_per_group(complete_years, ["series_id"], best_first())
    return best_years.join(yearly_population(population), "year", "left").select(
        "series_id", "year", "total", "population"
    )


def find_annual_average_mismatches(
    observations: DataFrame, tolerance: float = ROUNDING_TOLERANCE
) -> DataFrame:
    """Return complete years whose published annual average differs from the quarterly mean by more than `tolerance`."""
    is_annual = col("period") == ANNUAL_PERIOD
    value = col("value")
    yearly_stats = (
        filter_non_null_values(observations, (*QUARTERS, ANNUAL_PERIOD))
        .groupBy("series_id", "year")
        .agg(
            count("*").alias("periods"),
            F.max(when(is_annual, value)).alias("annual_value"),
            round_metric(avg(when(~is_annual, value))).alias("quarter_mean"),
        )
        .withColumn(
            "difference", round_metric(col("annual_value") - col("quarter_mean"))
        )
    )
    return yearly_stats.filter(
        (col("periods") == len(QUARTERS) + 1) & (F.abs("difference") > tolerance)
    ).drop("periods")


def find_quarter_gaps(observations: DataFrame) -> DataFrame:
    """Return each range of consecutive missing quarters between two non-null quarters of a series."""
    gap_start = lag("quarter").over(_series_window().orderBy("quarter")) + 1
    gaps = get_quarterly_values(observations).select(
        "series_id", gap_start.alias("first"), (col("quarter") - 1).alias("last")
    )
    gap_start, gap_end = col("first"), col("last")
    return gaps.filter(gap_start <= gap_end).select(
        "series_id",
        quarter_year(gap_start).alias("first_year"),
        quarter_period(gap_start).alias("first_period"),
        quarter_year(gap_end).alias("last_year"),
        quarter_period(gap_end).alias("last_period"),
        (gap_end - gap_start + 1).alias("missing_quarters"),
    )


def compute_growth_rates(observations: DataFrame) -> DataFrame:
    """Compute the quarter-over-quarter change, trailing four-quarter total and year-over-year growth."""
    value = col("value")
    prior_year_value = F.max("value").over(_quarter_range_window(-4, -4))
    return get_quarterly_values(observations).select(
        *OBSERVATION_KEY,
        "value",
        round_metric(value - F.max("value").over(_quarter_range_window(-1, -1))).alias(
            "quarter_change"
        ),
        round_metric(_sum_if_complete(-3, 0)).alias("trailing_total"),
        try_divide(100 * (value - prior_year_value), F.abs(prior_year_value)).alias(
            "year_growth_pct"
        ),
    )


def compute_population_correlation(
    observations: DataFrame, population: DataFrame, min_years: int = 3
) -> DataFrame:
    """Compute each series' Pearson correlation between annual average and population; null if either is constant."""
    joined = filter_non_null_values(observations, [ANNUAL_PERIOD]).join(
        yearly_population(population).dropna(), "year"
    )
    # The built-in corr raises on a constant series in ANSI mode.
    pearson = try_divide(
        covar_pop("value", "population"), stddev_pop("value") * stddev_pop("population")
    )
    correlation = when(
        is_non_constant("value") & is_non_constant("population"), pearson
    )
    correlations = joined.groupBy("series_id").agg(
        count("*").alias("year_count"), correlation.alias("correlation")
    )
    return correlations.filter(col("year_count") >= min_years)


def get_top_series(observations: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` series per year by total quarterly value."""
    totals = yearly_totals(filter_non_null_values(observations, QUARTERS))
    top_series = top_k_per_group(
        totals, ["year"], [desc("total"), "series_id"], k, "series_rank"
    )
    return top_series.select("year", "series_rank", "series_id", "total")


def detect_outliers(
    observations: DataFrame, threshold: float = OUTLIER_THRESHOLD, min_values: int = 12
) -> DataFrame:
    """Detect quarterly outliers per series using the modified z-score, based on median absolute deviation (MAD)."""
    deviation = col("value") - col("series_median")
    scored = (
        filter_non_null_values(observations, QUARTERS)
        .withColumns(
            {
                "values": count("*").over(_series_window()),
                "series_median": median("value").over(_series_window()),
            }
        )
        .withColumn("mad", median(F.abs(deviation)).over(_series_window()))
        .withColumn(
            "score", when(col("mad") >= EPSILON, MAD_SCALE * deviation / col("mad"))
        )
    )
    outliers = scored.filter(
        (col("values") >= min_values) & (F.abs("score") > threshold)
    )
    return outliers.select(*OBSERVATION_KEY, "value", "series_median", "score")


def adjust_for_seasonality(observations: DataFrame) -> DataFrame:
    """Remove seasonality by classical additive decomposition, using a centred moving average as the trend.

    A series is excluded unless it has a mean detrended value for each of the four quarters.
    """
    trend = (_sum_if_complete(-2, 2) + _sum_if_complete(-1, 1)) / 8
    detrended = get_quarterly_values(observations).withColumn(
        "detrended", col("value") - trend
    )
    with_quarter_means = detrended.withColumns(
        {
            period: avg(when(col("period") == period, col("detrended"))).over(
                _series_window()
            )
            for period in QUARTERS
        }
    )
    quarter_mean = get(array(*QUARTERS), pmod("quarter", lit(4)).cast("int"))
    seasonal = quarter_mean - sum(col(period) for period in QUARTERS) / len(QUARTERS)
    return with_quarter_means.filter(seasonal.isNotNull()).select(
        *OBSERVATION_KEY,
        "value",
        snap_to_zero(seasonal).alias("seasonal"),
        snap_to_zero(col("value") - seasonal).alias("adjusted"),
    )


def load_latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest `observations` from `data_dir`. Per-series aggregations and windows need no further shuffle."""
    return get_latest_by_series(load_clean_observations(spark, data_dir))


def best_full_year_with_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' best complete year, excluding annual rows and duplicates, and join the population."""
    return find_best_complete_year(
        load_latest_observations(spark, data_dir), load_national(spark, data_dir)
    )


def annual_average_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find years whose published annual average does not match the mean of the four quarters."""
    return find_annual_average_mismatches(load_latest_observations(spark, data_dir))


def series_quarter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing quarters within each series, which cause yearly totals to be understated."""
    return find_quarter_gaps(load_latest_observations(spark, data_dir))


def series_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly change, yearly growth and the trailing total of every series."""
    return compute_growth_rates(load_latest_observations(spark, data_dir))


def series_population_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each series and the national population."""
    return compute_population_correlation(
        load_latest_observations(spark, data_dir), load_national(spark, data_dir)
    )


def top_series_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten series per year by total value."""
    return get_top_series(load_latest_observations(spark, data_dir))


def observation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers, such as misplaced decimal points, that could distort the best-year ranking."""
    return detect_outliers(load_latest_observations(spark, data_dir))


def series_seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' seasonal effects and remove them."""
    return adjust_for_seasonality(load_latest_observations(spark, data_dir))
