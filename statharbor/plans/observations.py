"""Clean, validate and merge observations from time-series files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_if,
    inline,
    max_by,
    size,
    struct,
    when,
)

from statharbor.functions.times import epoch_micros
from statharbor.operators.cleaning import (
    find_malformed_cells,
    cast_columns,
    trim_strings,
)
from statharbor.operators.ranking import max_row_per_key
from statharbor.operators.sequences import time_spans, with_previous
from statharbor.session import estimate_task_count
from statharbor.sources.published import KeyedTable, publish
from statharbor.sources.tables import load_table
from statharbor.sources.text_files import read_tsv
from statharbor.sources.workspace import scratch_path

COLUMNS = ("series_id", "year", "period", "value", "footnote_codes")
NUMBER_TYPES = {"year": "int", "value": "double"}
OBSERVATION_KEY = ("series_id", "year", "period")
# The latest release takes precedence; the greatest value breaks ties on release time.
VERSION_ORDER = ("released_at", "value")
# A series with more rows than this is mostly duplicates and would skew its partition.
HOT_SERIES_ROWS = 100_000


class InvalidNumberError(ValueError):
    """Raised when a strict load finds a malformed value in a numeric column."""


def clean_observations(raw_df: DataFrame) -> DataFrame:
    """Trim strings and cast `year` and `value`. Malformed numbers become null; no rows are dropped."""
    return cast_columns(trim_strings(raw_df), NUMBER_TYPES)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Read and clean tab-separated time-series files."""
    return clean_observations(read_tsv(spark, path, COLUMNS))


def select_keyed_observations(clean_df: DataFrame) -> DataFrame:
    """Select the key, value and release time of rows with a complete key (series, year and period)."""
    has_key = (col("series_id") != "") & col("year").isNotNull() & (col("period") != "")
    return clean_df.filter(has_key).select(*OBSERVATION_KEY, "value", "released_at")


def get_latest_observations(clean_df: DataFrame) -> DataFrame:
    """Return the latest release for each series, year and period. A newer null supersedes an older value."""
    return max_row_per_key(
        select_keyed_observations(clean_df), OBSERVATION_KEY, VERSION_ORDER
    )


def get_latest_by_series(
    clean_df: DataFrame, hot_key_threshold: int = HOT_SERIES_ROWS
) -> DataFrame:
    """Return the same rows as `get_latest_observations`, partitioned by series with a size-based partition count.

    A compressed file has too many rows to sort in the task that reads it, and few are duplicates. Only series with
    more than `hot_key_threshold` rows, found by an initial count, are therefore deduplicated before the shuffle.
    """
    count = col("count")
    series_id = col("series_id")
    counts_df = clean_df.groupBy(series_id).count()
    total_rows, hot_keys = counts_df.agg(
        F.sum(count), collect_list(when(count > hot_key_threshold, series_id))
    ).first()
    observations_df = select_keyed_observations(
        clean_df.filter(~series_id.isin(hot_keys))
    )
    if hot_keys:
        observations_df = observations_df.unionByName(
            get_latest_observations(clean_df.filter(series_id.isin(hot_keys)))
        )
    repartitioned_df = observations_df.repartition(
        estimate_task_count(clean_df.sparkSession, total_rows or 0), series_id
    )
    return max_row_per_key(repartitioned_df, OBSERVATION_KEY, VERSION_ORDER)


def find_revisions(clean_df: DataFrame) -> DataFrame:
    """Return each release that changed an observation, with the previous release's value and timestamp.

    Duplicates within a release are rare, so rows are aggregated only after a repartition sized by the row count.
    """
    num_partitions = estimate_task_count(clean_df.sparkSession, clean_df.count())
    with_day_df = select_keyed_observations(clean_df).withColumn(
        "day", col("released_at").cast("date")
    )
    repartitioned_df = with_day_df.repartition(num_partitions, *OBSERVATION_KEY, "day")
    releases_df = repartitioned_df.groupBy(*OBSERVATION_KEY, "day", "released_at").agg(
        F.max("value").alias("value")
    )
    lagged_df = with_previous(
        releases_df,
        OBSERVATION_KEY,
        "released_at",
        col("day"),
        ["released_at", "value"],
        num_partitions,
    )
    is_revised = col("previous").isNotNull() & ~col("value").eqNullSafe(
        col("previous.value")
    )
    return lagged_df.filter(is_revised).select(
        *OBSERVATION_KEY,
        "released_at",
        "value",
        col("previous.released_at").alias("previous_released_at"),
        col("previous.value").alias("previous_value"),
    )


def summarize_revisions(clean_df: DataFrame) -> DataFrame:
    """Summarize, per series, how much observations changed between their first and latest releases.

    Only observations with at least two releases and non-null first and latest values are included. A nonzero
    `mean_revision` indicates bias in first releases; `mean_abs_revision` measures their typical error.
    """
    value = col("value")
    released_at = col("released_at")
    first_and_latest_df = (
        select_keyed_observations(clean_df)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            max_by(value, struct(-epoch_micros(released_at), value)).alias("first"),
            max_by(value, struct(*VERSION_ORDER)).alias("latest"),
            (F.min(released_at) < F.max(released_at)).alias("reissued"),
        )
    )
    deltas_df = (
        first_and_latest_df.filter("reissued")
        .select("series_id", (col("latest") - col("first")).alias("move"))
        .dropna()
    )
    return deltas_df.groupBy("series_id").agg(
        F.count("*").alias("figure_count"),
        count_if(col("move") != 0).alias("revised_count"),
        avg("move").alias("mean_revision"),
        avg(F.abs("move")).alias("mean_abs_revision"),
    )


def load_validated(
    raw_df: DataFrame, output_path: str, strict: bool = False
) -> DataFrame:
    """Publish cleaned valid rows to `<output_path>/accepted` and raw invalid rows to `<output_path>/quarantine`.

    Returns the count of each malformed value per file and column. With `strict`, a malformed value raises
    `InvalidNumberError` after the quarantine is written and before any rows are accepted.
    """
    malformed_cells = find_malformed_cells(NUMBER_TYPES)
    quarantine_df = publish(
        raw_df.filter(size(malformed_cells) > 0), f"{output_path}/quarantine"
    )
    errors_df = quarantine_df.select("file_id", inline(malformed_cells))
    if strict and (first_error := errors_df.first()):
        file_id, column, cell = first_error
        raise InvalidNumberError(
            f"file {file_id} has {column} {cell!r}; all bad rows are in {output_path}/quarantine"
        )
    publish(
        clean_observations(raw_df.filter(size(malformed_cells) == 0)),
        f"{output_path}/accepted",
    )
    return errors_df.groupBy("file_id", "column_name", "cell").agg(
        F.count("*").alias("row_count")
    )


def open_current_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of latest observations maintained by `merge_loads`."""
    return KeyedTable(spark, path, OBSERVATION_KEY, VERSION_ORDER)


def merge_loads(table: KeyedTable, loads: Iterable[tuple[int, DataFrame]]) -> None:
    """Upsert `(load_id, raw_df)` pairs into the table, with one commit per load. Load IDs must be ascending.

    Loads up to the last committed ID are skipped, so an interrupted job resumes where it stopped. Conflicts are
    resolved by release time, so a late or replayed file never overwrites newer data.
    """
    last_committed_id = table.last_commit().notes.get("load")
    for load_id, raw_df in loads:
        if last_committed_id is None or load_id > last_committed_id:
            table.upsert(
                select_keyed_observations(clean_observations(raw_df)), load=load_id
            )


def load_clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the `observations` table from `data_dir`."""
    return clean_observations(load_table(spark, data_dir, "observations"))


def observations_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the trimmed and typed observations, enabling predicate pushdown in downstream queries."""
    return publish(
        load_clean_observations(spark, data_dir).select("file_id", *COLUMNS),
        scratch_path(spark, "clean-observations"),
    )


def observations_strict_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate the observations, and report per file the malformed values that caused rejections."""
    return load_validated(
        load_table(spark, data_dir, "observations"),
        scratch_path(spark, "validated-observations"),
    )


def observations_upsert(
    spark: SparkSession, data_dir: str, loads: int = 3
) -> DataFrame:
    """Upsert the observations in arrival order into the table of latest observations, and return its contents."""
    table = open_current_table(spark, scratch_path(spark, "current-observations"))
    merge_loads(
        table,
        time_spans(load_table(spark, data_dir, "observations"), "landed_at", loads),
    )
    return table.read()


def observation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every revision to an observation between consecutive releases."""
    return find_revisions(load_clean_observations(spark, data_dir))


def series_revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each series is revised after its first release."""
    return summarize_revisions(load_clean_observations(spark, data_dir))
