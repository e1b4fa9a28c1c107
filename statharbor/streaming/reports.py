"""The main reports, updated incrementally as input files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from statharbor.plans.ingest import RECENCY, latest_usable, unnest_envelopes
from statharbor.plans.observations import clean_observations
from statharbor.plans.population import REPORT_YEARS, parse_lines, range_statistics
from statharbor.plans.reports import best_of_totals, yearly_totals
from statharbor.streaming.runner import Stream


def track_best_years(stream: Stream) -> DataFrame:
    """Incrementally maintain each series' best year without rereading earlier files.

    Negative values can lower the top year's total, so totals are stored for all years. Each micro-batch re-ranks
    only the series whose totals changed, and reads only their buckets.
    """
    running_totals = yearly_totals(
        clean_observations(stream.read("observations"))
    ).drop("value_count")
    totals_table = stream.table(
        "totals", ("series_id", "year"), ("step",), looked_up=True
    )

    def compute_updates(batch_df: DataFrame, batch_id: int) -> DataFrame:
        totals_table.upsert(batch_df.withColumn("step", lit(batch_id)))
        return best_of_totals(totals_table.read_like(batch_df)).withColumn(
            "step", lit(batch_id)
        )

    report_table = stream.table("best_years", ("series_id",), ("step",))
    return stream.upsert(
        running_totals, report_table, compute_updates, cache_steps=True
    ).drop("step")


def track_population_statistics(
    stream: Stream, years: tuple[int, int] = REPORT_YEARS
) -> DataFrame:
    """Maintain each feed's population statistics. Older or unusable responses never overwrite a report."""

    def compute_updates(responses: DataFrame, batch_id: int) -> DataFrame:
        records = parse_lines(unnest_envelopes(latest_usable(responses)))
        return range_statistics(records, years, ["feed_id", *RECENCY])

    table = stream.table("statistics", ("feed_id",), RECENCY)
    return stream.upsert(stream.read("api_responses"), table, compute_updates).drop(
        "fetched_at"
    )
