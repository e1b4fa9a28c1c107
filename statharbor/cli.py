"""Run the jobs from a shell or with spark-submit. Locations are paths or URIs."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, xxhash64

from statharbor import plans
from statharbor.functions.paths import with_trailing_slash
from statharbor.plans.downloads import download_files
from statharbor.plans.fingerprint_sync import (
    StoreSync,
    SyncOptions,
    run_totals,
    summarize_run,
    sync_store,
)
from statharbor.plans.ingest import ingest_responses, validate_responses
from statharbor.plans.population import REPORT_YEARS
from statharbor.plans.reports import Figure, run_analysis
from statharbor.plans.size_sync import (
    FileNameLayout,
    NamePatternLayout,
    RawHrefLayout,
    sync_folders,
    verify_outcomes,
)
from statharbor.plans.store_audit import audit_bodies
from statharbor.plans.store_reports import POPULATION_KEY, report_from_store
from statharbor.session import build_session
from statharbor.sources.feed_files import feeds_folder
from statharbor.sources.live_web import LiveWeb
from statharbor.sources.object_store import ObjectStore
from statharbor.sources.published import PublishedTable
from statharbor.sources.tables import load_table
from statharbor.sources.web import RecordedWeb, Web
from statharbor.sources.workspace import temporary_scratch
from statharbor.streaming import arrivals, queue, reports
from statharbor.streaming.runner import Stream

STREAMS = {
    "messages": queue.consume_messages,
    "distinct-messages": queue.deduplicate_messages,
    "latest-versions": queue.track_latest_versions,
    "hourly-arrivals": queue.count_hourly_arrivals,
    "upload-bursts": queue.group_upload_bursts,
    "best-years": reports.track_best_years,
    "population-statistics": reports.track_population_statistics,
    "object-arrivals": arrivals.consume_arrivals,
    "snapshot-versions": arrivals.consume_versions,
}


def _list_pages_and_client(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, Web]:
    if args.recorded:
        return load_table(spark, args.recorded, "index_pages"), RecordedWeb.from_tables(
            spark, args.recorded
        )
    if not args.user_agent:
        raise SystemExit("statharbor: live requests need --user-agent")
    if args.mirrors:
        mirrors = spark.read.parquet(args.mirrors).select(
            "mirror_id", "base_url", "prefix"
        )
    else:
        mirrors = spark.createDataFrame(
            [(args.base_url, args.prefix)], "base_url string, prefix string"
        )
        mirrors = mirrors.withColumn(
            "mirror_id", crc32(with_trailing_slash(col("base_url")))
        )
    web = LiveWeb(args.user_agent)
    return web.list_directories(mirrors, args.concurrency), web


def _open_stream(spark: SparkSession, args: argparse.Namespace) -> Stream:
    return Stream(
        spark,
        args.source,
        args.output,
        args.files_per_step,
        args.interval,
        args.buckets,
    )


def _publish_and_show(df: DataFrame, location: str) -> None:
    table = PublishedTable(df.sparkSession, location)
    table.publish(df).show()
    print("The result is in", *table.current_paths())


def _analyze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the three headline reports."""
    figure = Figure(args.series, args.year, args.period)
    run_analysis(
        spark,
        args.observations,
        args.population,
        args.output,
        tuple(args.years),
        figure,
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Call the population feeds and replace their snapshots."""
    answers = LiveWeb(args.user_agent).call(
        spark.read.parquet(args.feeds).select("feed_id", "url"), args.concurrency
    )
    responses = answers.withColumn(
        "response_id", xxhash64("feed_id", "url", "fetched_at")
    )
    store = ObjectStore(spark, args.output)
    ingest_responses(responses, store, args.keep_versions)
    validate_responses(responses).groupBy("outcome", "status").count().show()
    print(f"The snapshots are in {feeds_folder(store)}")


def _download(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land files byte for byte."""
    urls = spark.read.parquet(args.urls)
    web = LiveWeb(args.user_agent)
    download_files(urls, web, args.output, concurrency=args.concurrency).groupBy(
        "ok", "status"
    ).count().show()


def _sync_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Mirror web directories into folders, by size."""
    layout = (
        NamePatternLayout(args.pattern)
        if args.pattern
        else RawHrefLayout() if args.raw_hrefs else FileNameLayout()
    )
    outcomes = sync_folders(
        *_list_pages_and_client(spark, args),
        args.output,
        args.concurrency,
        args.delete,
        layout,
    )
    outcomes.groupBy("outcome").count().show()
    if args.md5:
        _publish_and_show(
            verify_outcomes(outcomes, args.output), f"{args.output}/_sync/verified"
        )


def _sync_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Mirror web directories into an object store, by fingerprint."""
    pages, web = _list_pages_and_client(spark, args)
    store = ObjectStore(
        spark, args.output, spark.read.parquet(args.existing) if args.existing else None
    )
    recovery = {
        "commits": args.commits,
        "resume": not args.start_over,
        "check_store": not args.trust_manifest,
    }
    options = SyncOptions(
        args.concurrency, args.delete, args.strict_md5, args.owner, **recovery
    )
    print(run_totals(summarize_run(pages, sync_store(pages, web, store, options))))


def _rebuild_manifest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover the manifest of the store at --output from the labels of its objects."""
    print(
        f"The manifest now has {StoreSync(ObjectStore(spark, args.output)).rebuild_manifest().count()} objects"
    )


def _audit_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Hash every body in a store and compare it with the manifest."""
    _publish_and_show(audit_bodies(ObjectStore(spark, args.store)), args.output)


def _analyze_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the three headline reports from the objects of a store."""
    report_from_store(ObjectStore(spark, args.store), args.output, args.population_key)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow a landing folder, or the arrivals in a store."""
    STREAMS[args.job](_open_stream(spark, args)).show()


def _load_announced(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a store's data files into a table as queue events announce them."""
    arrivals.load_announced_files(
        _open_stream(spark, args), ObjectStore(spark, args.store)
    ).show()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the result of a ready-made query on a folder of raw tables."""
    _publish_and_show(args.query(spark, args.data), args.output)


def discover_queries() -> Iterator[Callable[[SparkSession, str], DataFrame]]:
    """The public functions of `statharbor.plans` that take a session and a data folder."""
    for found in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(found.name), inspect.isfunction
        ):
            is_public = function.__module__ == found.name and not name.startswith("_")
            if is_public and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                yield function


def _add_web_options(
    command: argparse.ArgumentParser, concurrency: int, always_live: bool
) -> None:
    command.add_argument(
        "--user-agent", required=always_live, help="who is asking, with contact details"
    )
    command.add_argument(
        "--concurrency",
        type=int,
        default=concurrency,
        help="simultaneous requests per host",
    )


def _add_sync_options(command: argparse.ArgumentParser, concurrency: int) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--base-url", help="one directory to mirror")
    source.add_argument(
        "--mirrors", help="Parquet table of mirror_id, base_url and prefix"
    )
    source.add_argument(
        "--recorded", help="data folder with a recorded crawl, used in place of the web"
    )
    command.add_argument(
        "--delete", action="store_true", help="drop files that are no longer listed"
    )
    command.set_defaults(prefix="")
    _add_web_options(command, concurrency, always_live=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="statharbor", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        name: str, run: Callable[[SparkSession, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.add_argument(
            "--output",
            required=True,
            help="where the job keeps its results and progress",
        )
        command.set_defaults(run=run)
        return command

    analyze = add("analyze", _analyze)
    analyze.add_argument(
        "--observations", required=True, help="tab-separated time-series files"
    )
    analyze.add_argument(
        "--population", required=True, help="JSON Lines population records"
    )
    analyze.add_argument(
        "--years", type=int, nargs=2, default=REPORT_YEARS, metavar=("FIRST", "LAST")
    )
    analyze.add_argument("--series", default=Figure.series_id)
    analyze.add_argument("--year", type=int, default=Figure.year)
    analyze.add_argument("--period", default=Figure.period)

    ingest = add("ingest", _ingest)
    ingest.add_argument(
        "--feeds", required=True, help="Parquet table of feed_id and url"
    )
    ingest.add_argument(
        "--keep-versions",
        action="store_true",
        help="keep every usable response, not only the latest",
    )
    _add_web_options(ingest, concurrency=4, always_live=True)

    download = add("download", _download)
    download.add_argument(
        "--urls", required=True, help="Parquet table with a url column"
    )
    _add_web_options(download, concurrency=4, always_live=True)

    folders = add("sync-folders", _sync_folders)
    _add_sync_options(folders, concurrency=4)
    folders.add_argument(
        "--md5", action="store_true", help="read every file and report its MD5"
    )
    layout = folders.add_mutually_exclusive_group()
    layout.add_argument(
        "--raw-hrefs", action="store_true", help="keep each link's own relative path"
    )
    layout.add_argument(
        "--pattern",
        help="mirror only names whose start matches this regular expression",
    )

    store = add("sync-store", _sync_store)
    _add_sync_options(store, SyncOptions.concurrency)
    store.add_argument(
        "--prefix", default="", help="the place of --base-url in the store"
    )
    store.add_argument(
        "--existing",
        help="Parquet inventory of the objects there before the first sync",
    )
    store.add_argument(
        "--strict-md5", action="store_true", help="let a differing MD5 force an upload"
    )
    store.add_argument(
        "--owner",
        default=SyncOptions.owner,
        help="the source tag of this job's uploads",
    )
    store.add_argument(
        "--commits", type=int, default=SyncOptions.commits, help="points to resume from"
    )
    store.add_argument(
        "--trust-manifest",
        action="store_true",
        help="do not look for lost or resized objects",
    )
    store.add_argument(
        "--start-over", action="store_true", help="do not finish an interrupted run"
    )

    add("rebuild-manifest", _rebuild_manifest)
    audit = add("audit-store", _audit_store)
    store_reports = add("analyze-store", _analyze_store)
    store_reports.add_argument(
        "--population-key", default=POPULATION_KEY, help="the JSON Lines object to join"
    )

    stream = add("stream", _stream)
    announced = add("load-announced", _load_announced)
    stream.add_argument("job", choices=STREAMS)
    for command in (stream, announced):
        command.add_argument(
            "--source",
            required=True,
            help="the landing folder; for arrivals and versions, the store",
        )
        command.add_argument(
            "--files-per-step", type=int, default=Stream.files_per_step
        )
        command.add_argument(
            "--interval",
            help='keep running, with a step every interval such as "1 minute"',
        )
        command.add_argument(
            "--buckets",
            type=int,
            default=Stream.buckets,
            help="parts of a looked-up table",
        )
    for command in (audit, store_reports, announced):
        command.add_argument("--store", required=True, help="the object store")

    query = add("query", _query)
    query.add_argument("--data", required=True, help="the folder of raw tables")
    names = query.add_subparsers(required=True, metavar="name")
    for function in discover_queries():
        names.add_parser(function.__name__, help=function.__doc__).set_defaults(
            query=function
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("statharbor").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        with temporary_scratch(spark):
            args.run(spark, args)
    except FileNotFoundError as error:
        raise SystemExit(f"statharbor: {error}") from error
