"""Mirror web directories into folders, downloading the files that are new or differ in size.

Comparing sizes is cheap but misses same-size edits; `find_missed_edits` reports those, and `fingerprint_sync` syncs them.
"""

from dataclasses import dataclass
from functools import reduce
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    first,
    lit,
    sha2,
    struct,
    when,
)

from statharbor.functions.numbers import digits_to_long, is_digits
from statharbor.functions.paths import base_name, ancestor_folders, is_unsafe_path
from statharbor.functions.responses import body_bytes, byte_count
from statharbor.functions.urls import resolve
from statharbor.operators.evaluation import with_io_results
from statharbor.operators.joins import bloom_prefilter, salted_join
from statharbor.plans.downloads import (
    DATA_FILE_MARKER,
    build_download_requests,
    read_data_files,
)
from statharbor.plans.links import get_listed_files, parse_listings
from statharbor.plans.manifests import probe_files
from statharbor.sources.folders import (
    Folder,
    TemporaryFolder,
    InvalidPathError,
    repartition_and_sort_files,
)
from statharbor.sources.mirror_folders import MirrorFolders, mirror_file_path
from statharbor.sources.published import publish
from statharbor.sources.tables import load_table
from statharbor.sources.web import (
    NO_RETRY_POLICY,
    DEFAULT_RETRY_POLICY,
    RecordedWeb,
    Web,
    replay_attempts,
)
from statharbor.sources.workspace import (
    materialize,
    materialize_partitioned,
    scratch_path,
    temporary_scratch,
)

UNKNOWN_SIZE = -1
FILE_KEY = ["mirror_id", "path"]
_PLAN_COLUMNS = [*FILE_KEY, "action"]
DOWNLOAD_ACTIONS = ("add", "update")
# Maps each planned action to the outcome reported once it completes.
OUTCOME_BY_ACTION = {
    "add": "added",
    "update": "updated",
    "skip": "skipped",
    "delete": "deleted",
    "keep": "kept",
    "reject": "rejected",
    "fail": "failed",
}


class MirrorLayout(Protocol):
    """Selects the links to mirror and maps them to target paths. Subfolders are ignored unless `recursive` is set."""

    recursive: ClassVar[bool]

    def offered(self, listings: DataFrame, web: Web, concurrency: int) -> DataFrame:
        """Return the remote files, one row per mirror and path, with the schema of `_build_remote_files`."""


def _build_remote_files(
    probed: DataFrame, remote_size: Column, refusal: Column, is_evidence: Column
) -> DataFrame:
    """Project probe results to the remote file schema.

    `refusal` is the action for a path that must not be downloaded. Deletes are only allowed in a mirror that has at
    least one `is_evidence` row.
    """
    return probed.select(
        *FILE_KEY,
        "url",
        coalesce(remote_size, lit(UNKNOWN_SIZE)).alias("remote_size"),
        refusal.alias("refusal"),
        is_evidence.alias("is_evidence"),
    )


def _distinct_hrefs(listings: DataFrame) -> DataFrame:
    return listings.select(
        "mirror_id", "base", explode(array_distinct("hrefs")).alias("path")
    )


@dataclass(frozen=True)
class FileNameLayout:
    """Mirrors each file link under its base name (the text after the last "/")."""

    recursive: ClassVar[bool] = True

    def offered(self, listings: DataFrame, web: Web, concurrency: int) -> DataFrame:
        probed = probe_files(
            get_listed_files(listings).withColumnRenamed("name", "path"),
            web,
            concurrency,
        )
        refusal = when(is_unsafe_path(col("path")), "reject")
        return _build_remote_files(
            probed, digits_to_long(col("content_length")), refusal, lit(True)
        )


@dataclass(frozen=True)
class RawHrefLayout:
    """Mirrors each link under its relative path. Absolute, parent and folder links are rejected."""

    recursive: ClassVar[bool] = True

    def offered(self, listings: DataFrame, web: Web, concurrency: int) -> DataFrame:
        path = col("path")
        links = (
            _distinct_hrefs(listings)
            .filter(path != "../")
            .withColumn("url", resolve(col("base"), path))
        )
        probed = probe_files(links, web, concurrency)
        is_unsafe = is_unsafe_path(path)
        return _build_remote_files(
            probed,
            digits_to_long(col("content_length")),
            when(is_unsafe, "reject"),
            ~is_unsafe,
        )


@dataclass(frozen=True)
class NamePatternLayout:
    """Mirrors links that contain no "/" and start with a match of the regex `pattern` into a flat folder.

    Content-Length is used regardless of the probe's HTTP status and defaults to 0 if missing. A file fails if its
    probe gets no response or a malformed Content-Length.
    """

    pattern: str
    recursive: ClassVar[bool] = False

    def offered(self, listings: DataFrame, web: Web, concurrency: int) -> DataFrame:
        path = col("path")
        length = coalesce("content_length", lit("0"))
        links = _distinct_hrefs(listings).filter(
            path.rlike(rf"\A(?:{self.pattern})") & ~path.contains("/")
        )
        probed = web.probe(links.withColumn("url", concat("base", "path")), concurrency)
        refusal = when(is_unsafe_path(path), "reject").when(
            col("status").isNull() | ~is_digits(length), "fail"
        )
        return _build_remote_files(probed, digits_to_long(length), refusal, lit(True))


def plan_by_size(
    remote_files: DataFrame, inventory: DataFrame, delete: bool = False
) -> DataFrame:
    """Diff a `MirrorLayout`'s remote files against `inventory(mirror_id, rel_path, size)` and assign each an `action`.

    A listed path is marked add, update or skip, unless the layout set a `refusal` action. An unlisted file is marked
    delete only if `delete` is enabled, its base name is also unlisted, and its mirror's listing is non-empty, so that
    a failed listing cannot wipe a mirror. Otherwise it is marked keep.
    """
    local_files = inventory.select(
        "mirror_id", col("rel_path").alias("path"), col("size").alias("local_size")
    )
    if delete:
        remote_files = materialize(remote_files, "offered")
        live_mirrors = (
            remote_files.filter("is_evidence")
            .select("mirror_id", lit(True).alias("mirror_is_live"))
            .distinct()
        )
        listed_names = remote_files.select(
            "mirror_id", col("path").alias("name"), lit(True).alias("name_is_listed")
        )
        local_files = (
            salted_join(local_files, live_mirrors, "mirror_id", ["path"], "left")
            .withColumn("name", base_name(col("path")))
            .join(listed_names, ["mirror_id", "name"], "left")
        )
    is_stale = (
        col("mirror_is_live") & col("name_is_listed").isNull() if delete else lit(False)
    )
    remote_size = col("remote_size")
    local_size = col("local_size")
    action = (
        when(remote_size.isNull(), when(is_stale, "delete").otherwise("keep"))
        .when(col("refusal").isNotNull(), col("refusal"))
        .when(local_size.isNull(), "add")
        .when(local_size != remote_size, "update")
        .otherwise("skip")
    )
    joined = remote_files.join(local_files, FILE_KEY, "full")
    return joined.select(
        *FILE_KEY, "url", "remote_size", "local_size", action.alias("action")
    )


def _materialize_plan(plan: DataFrame) -> DataFrame:
    """Materialize the plan partitioned by `kind`, so later steps benefit from partition pruning.

    Listed files that need a subfolder are "nested". Other files are "download" if they need one, otherwise "settled".
    """
    is_nested = col("path").contains("/") & col("action").isin("add", "update", "skip")
    kind = (
        when(is_nested, "nested")
        .when(col("action").isin(*DOWNLOAD_ACTIONS), "download")
        .otherwise("settled")
    )
    return materialize_partitioned(plan.withColumn("kind", kind), "size-plan", "kind")


def _flag_folder_conflicts(plan: DataFrame) -> DataFrame:
    """Return the files to download, setting `clash` where a path conflicts with a folder of another listed path."""
    nested_files = plan.filter(col("kind") == "nested")
    folders = nested_files.select(
        "mirror_id", explode(ancestor_folders(col("path"))).alias("folder")
    ).distinct()
    conflicts = folders.withColumn("clash", lit("the name is needed for a folder"))
    pending_files = plan.filter(
        (col("kind") != "settled") & col("action").isin(*DOWNLOAD_ACTIONS)
    )
    if nested_files.isEmpty():
        return pending_files.withColumn("clash", lit(None).cast("string"))
    pending_files = pending_files.withColumn("folder", concat("path", lit("/")))
    return materialize(
        pending_files.join(conflicts, folders.columns, "left").drop("folder"), "wanted"
    )


def _download_to_targets(
    pending_files: DataFrame, web: Web, staging: Folder, root: Folder, concurrency: int
) -> DataFrame:
    """Download each distinct URL once and write it to all of its target paths. Failures are reported in `error`.

    A URL with a single target is written directly to that path. The others are downloaded to `staging`, a folder
    inside `root`, and then distributed to their targets. In a bucket all downloads are staged, because an interrupted
    download would corrupt the existing copy.
    """
    is_downloadable = col("clash").isNull() & col("url").isNotNull()
    downloadable = pending_files.filter(is_downloadable).select(*_PLAN_COLUMNS, "url")
    invalid = pending_files.filter(~is_downloadable).withColumn(
        "error", coalesce("clash", lit("no address"))
    )

    is_direct = (count("*") == 1) & lit(root.has_drafts)
    requests = build_download_requests(
        downloadable,
        *[when(is_direct, first(name)).alias(name) for name in _PLAN_COLUMNS],
    )
    staging_path = concat_ws(
        "/", lit(staging.uri.removeprefix(root.uri).lstrip("/")), "file"
    )
    requests = requests.withColumn(
        "file", coalesce(mirror_file_path(col("mirror_id"), col("path")), staging_path)
    )
    downloads = web.download(requests, root, NO_RETRY_POLICY, concurrency).select(
        *_PLAN_COLUMNS, "url", "file", "md5", "error"
    )
    downloads = materialize_partitioned(
        downloads.withColumn("waits", col("mirror_id").isNull()), "downloads", "waits"
    )

    direct = downloads.filter("NOT waits")
    staged = downloads.filter("waits").drop(*_PLAN_COLUMNS)
    distributed = _distribute_staged_files(
        salted_join(
            bloom_prefilter(downloadable, staged, ["url"]), staged, "url", FILE_KEY
        ),
        root,
    )
    return reduce(
        DataFrame.union,
        [
            files.select(*_PLAN_COLUMNS, "error")
            for files in (direct, distributed, invalid)
        ],
    )


def _distribute_staged_files(staged_files: DataFrame, root: Folder) -> DataFrame:
    """Write each staged `file` to its target path, unless its download has an `error`."""

    def write_to_target(target: str, file: str, md5: str, error: str | None) -> dict:
        try:
            if error is None:
                root.adopt(target, root, file, md5)
            return {"error": error}
        except InvalidPathError as exc:
            return {"error": str(exc)}

    input_columns = ["target", "file", "md5", "error"]
    files = staged_files.withColumn(
        "target", mirror_file_path(col("mirror_id"), col("path"))
    )
    files = repartition_and_sort_files(
        files.select(*_PLAN_COLUMNS, *input_columns), "target"
    )
    return with_io_results(
        files, write_to_target, input_columns, "error string", drop=input_columns
    )


def sync_folders(
    index_pages: DataFrame,
    web: Web,
    destination: str,
    concurrency: int = 4,
    delete: bool = False,
    layout: MirrorLayout = FileNameLayout(),
) -> DataFrame:
    """Sync the `MirrorFolders` at `destination` in place and publish the outcomes there.

    Returns one row per listed or existing file, with its `outcome` and the `error` of a failed download. Only
    downloaded files are written: each write is atomic, and a failed download preserves the previous copy. Local sizes
    are read from the folders, so rerunning an interrupted sync produces the same files.
    """
    mirrors = MirrorFolders(index_pages.sparkSession, destination)
    with temporary_scratch(mirrors.spark):
        remote_files = layout.offered(parse_listings(index_pages), web, concurrency)
        plan = _materialize_plan(
            plan_by_size(remote_files, mirrors.inventory(layout.recursive), delete)
        )
        pending_files = _flag_folder_conflicts(plan)
        non_downloads = plan.filter(
            (col("kind") != "download") & ~col("action").isin(*DOWNLOAD_ACTIONS)
        )
        outcome_map = create_map(
            *[lit(item) for pair in OUTCOME_BY_ACTION.items() for item in pair]
        )
        outcome = when(col("error").isNotNull(), "failed").otherwise(
            outcome_map[col("action")]
        )
        staging = TemporaryFolder(mirrors.spark, f"{mirrors.root.uri}/_sync/incoming")
        try:
            download_results = _download_to_targets(
                pending_files, web, staging, mirrors.root, concurrency
            )
            files = download_results.unionByName(
                non_downloads, allowMissingColumns=True
            )
            outcomes = mirrors.outcomes.publish(
                files.select(*FILE_KEY, outcome.alias("outcome"), "error")
            )
        finally:
            staging.remove(mirrors.spark)
    mirrors.record(
        *(
            outcomes.filter(col("outcome") == name).select(*FILE_KEY)
            for name in ("deleted", "added")
        )
    )
    return outcomes


def add_file_checksums(files: DataFrame, destination: str) -> DataFrame:
    """Read `files(mirror_id, path)` from the mirror folders and add their `size` and `md5`; null for missing files."""
    root = Folder(files.sparkSession, destination)

    def compute_fingerprint(file: str) -> dict:
        return {} if root.size(file) is None else root.fingerprint(file)

    with_paths = repartition_and_sort_files(
        files.withColumn("_file", mirror_file_path(col("mirror_id"), col("path"))),
        "_file",
    )
    return with_io_results(
        with_paths,
        compute_fingerprint,
        ["_file"],
        "size bigint, md5 string",
        drop=["_file"],
    )


def verify_outcomes(outcomes: DataFrame, destination: str) -> DataFrame:
    """Add the `size` and `md5` of each non-deleted file to the sync outcomes. This reads all of those files."""
    is_deleted = col("outcome") == "deleted"
    verified = add_file_checksums(outcomes.filter(~is_deleted), destination)
    return materialize(verified, "verified").unionByName(
        outcomes.filter(is_deleted), allowMissingColumns=True
    )


def read_mirrored_observations(spark: SparkSession, destination: str) -> DataFrame:
    """Read and clean the top-level data files of each mirror folder, tagging each row with its `mirror_id`."""
    mirrors = MirrorFolders(spark, destination)
    files = mirrors.inventory(recursive=False).filter(
        col("rel_path").contains(DATA_FILE_MARKER)
    )
    files = files.select(
        "mirror_id",
        mirror_file_path(col("mirror_id"), col("rel_path")).alias("path"),
        "size",
    )
    return read_data_files(files, mirrors.root, ["mirror_id"])


def find_missed_edits(
    remote_files: DataFrame, local_files: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return the files that a size-based sync would skip although their content differs from the recorded download.

    Both sides are hashed during the scan to avoid shuffling file contents. The comparison uses SHA-256 because MD5 is
    not collision-resistant.
    """

    def compute_digests(content: Column) -> Column:
        return struct(F.md5(content).alias("md5"), sha2(content, 256).alias("sha256"))

    content = col("content")
    local_digests = local_files.select(
        "mirror_id",
        col("rel_path").alias("path"),
        byte_count(content).alias("remote_size"),
        compute_digests(content).alias("local"),
    )
    skipped = remote_files.filter(col("refusal").isNull()).join(
        local_digests, [*FILE_KEY, "remote_size"]
    )
    remote_digests = replay_attempts(
        fetches, DEFAULT_RETRY_POLICY, remote=compute_digests(body_bytes(content))
    ).select("url", "remote")
    return (
        salted_join(
            materialize(skipped, "local-digests"),
            materialize(remote_digests, "remote-digests"),
            "url",
            FILE_KEY,
        )
        .filter(col("local.sha256") != col("remote.sha256"))
        .select(
            *FILE_KEY,
            "url",
            col("local.md5").alias("local_md5"),
            col("remote.md5").alias("remote_md5"),
        )
    )


def _load_remote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = parse_listings(load_table(spark, data_dir, "index_pages"))
    return FileNameLayout().offered(
        listings, RecordedWeb.from_tables(spark, data_dir), concurrency=4
    )


def size_sync_plan(
    spark: SparkSession, data_dir: str, delete: bool = True
) -> DataFrame:
    """Dry run: publish the size-based sync plan without downloading or modifying any mirrored files."""
    inventory = load_table(spark, data_dir, "local_files").withColumn(
        "size", byte_count(col("content"))
    )
    plan = plan_by_size(_load_remote_files(spark, data_dir), inventory, delete)
    return publish(plan.drop("url"), scratch_path(spark, "size-plan"))


def size_sync_missed_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the size-based sync: find mirrored files that it skips although their content has changed."""
    local_files = load_table(spark, data_dir, "local_files")
    fetches = load_table(spark, data_dir, "url_fetches")
    return find_missed_edits(_load_remote_files(spark, data_dir), local_files, fetches)
