"""Source and destination manifests for a sync: the files in each web directory and their stored objects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, when

from statharbor.functions.entries import entries_to_map, entry_value, form_encode
from statharbor.functions.paths import ancestor_folders, parent_folder, relative_name
from statharbor.functions.responses import failure_reason, is_success, unquote_etag
from statharbor.operators.joins import salted_join
from statharbor.plans.links import (
    get_listed_files,
    normalize_mirror_locations,
    parse_listings,
)
from statharbor.sources.published import publish
from statharbor.sources.tables import load_table
from statharbor.sources.web import VALIDATOR_HEADERS, RecordedWeb, Web
from statharbor.sources.workspace import scratch_path

# Value of the `source` tag on objects uploaded by the sync job.
DEFAULT_OWNER = "bls"
# Object metadata keys that record the state of the source file at upload time.
SOURCE_METADATA_KEYS = (
    "source_md5",
    "source_length",
    "source_last_modified",
    "source_etag",
)


def recorded(key: str) -> Column:
    """Look up an object's metadata value. Matching is case-insensitive because object stores change key casing."""
    return entry_value(col("metadata"), key, any_case=True).alias(key)


def tag(key: str) -> Column:
    """Look up an object's tag value."""
    return entry_value(col("tags"), key)


def probe_files(files_df: DataFrame, client: Web, concurrency: int = 8) -> DataFrame:
    """Add `probe_ok` and each `url`'s `VALIDATOR_HEADERS` as strings (empty if unknown), without reading the body.

    Failed probes are kept with a `probe_error`, because dropping a file would make its stored copy appear stale.
    """
    ok = col("probe_ok")
    header_cols = {
        name: coalesce(when(ok, col(name)), lit("")) for name in VALIDATOR_HEADERS
    }
    return (
        client.probe(files_df, concurrency)
        .withColumn("probe_ok", is_success(col("status")))
        .withColumns({**header_cols, "etag": unquote_etag(header_cols["etag"])})
        .withColumn(
            "probe_error", when(~ok, failure_reason(col("status"), col("error")))
        )
        .drop("status", "error")
    )


def join_mirror_objects(
    mirrors_df: DataFrame, objects_df: DataFrame, owner: str = DEFAULT_OWNER
) -> DataFrame:
    """Join `mirrors_df(mirror_id, base, prefix)` to the objects under each prefix. Prefixes may be nested.

    Adds the object's mirror-relative `name`, `object_key`, `object_etag`, `object_size`, the `SOURCE_METADATA_KEYS`
    columns, and `owned`, which is true if its tags show that `owner` uploaded it from this mirror's base URL.

    Exploding each distinct folder into its ancestors turns the prefix match into an equi-join. Objects are then
    joined once on their parent folder, with salting for skewed folders.
    """
    metadata_df = objects_df.select(
        "object_key",
        parent_folder(col("object_key")).alias("_folder"),
        unquote_etag(col("etag")).alias("object_etag"),
        col("size").alias("object_size"),
        *[recorded(key) for key in SOURCE_METADATA_KEYS],
        when(tag("source") == owner, tag("source_url_base")).alias("_uploaded_from"),
    )
    # The joins would drop null keys anyway. Filtering here lets all three uses below share one manifest merge.
    metadata_df = metadata_df.filter(col("_folder").isNotNull())
    # The salted join also counts objects per folder. Deriving the folders from the same aggregation saves a scan.
    folders_df = (
        metadata_df.groupBy("_folder").count().filter(col("count") > 0).drop("count")
    )
    mirror_folders_df = folders_df.withColumn(
        "prefix", explode(ancestor_folders(col("_folder")))
    ).join(mirrors_df, "prefix")
    return (
        salted_join(metadata_df, mirror_folders_df, "_folder", ["object_key"])
        .withColumn("name", relative_name(col("object_key"), col("prefix")))
        .withColumn("owned", coalesce(col("_uploaded_from") == col("base"), lit(False)))
        .drop("_folder", "_uploaded_from")
    )


def flatten_objects(objects_df: DataFrame) -> DataFrame:
    """Flatten each stored object's sync metadata and ownership tags into top-level columns."""
    return objects_df.select(
        "object_key",
        "size",
        *[recorded(key) for key in (*SOURCE_METADATA_KEYS, "source_url")],
        tag("source").alias("tag_source"),
        tag("source_url_base").alias("tag_url_base"),
    )


def describe_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return each upload's key, size, flattened sync metadata, checksum and form-encoded tags."""
    metadata_cols = [recorded(key) for key in (*SOURCE_METADATA_KEYS, "source_url")]
    tagging = form_encode(entries_to_map(col("tags")))
    return uploads_df.select(
        "object_key", "size", *metadata_cols, "content_md5", tagging.alias("tagging")
    )


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of the listed files from their HTTP headers. The published table also includes probe errors."""
    files_df = get_listed_files(
        parse_listings(load_table(spark, data_dir, "index_pages"))
    )
    manifest_df = publish(
        probe_files(files_df, RecordedWeb.from_tables(spark, data_dir)),
        scratch_path(spark, "source"),
    )
    return manifest_df.select(
        "mirror_id", "name", "url", "probe_ok", *VALIDATOR_HEADERS
    )


def stored_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored objects under each mirror's prefix, with their source metadata and ownership."""
    mirrors_df = normalize_mirror_locations(
        load_table(spark, data_dir, "index_pages")
    ).select("mirror_id", "base", "prefix")
    stored_df = join_mirror_objects(
        mirrors_df, load_table(spark, data_dir, "stored_objects")
    )
    return stored_df.select(
        "mirror_id", "name", "object_key", "object_etag", *SOURCE_METADATA_KEYS, "owned"
    )
