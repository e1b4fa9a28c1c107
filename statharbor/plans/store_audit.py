"""Object store inventory reports: integrity, tags and storage usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, nullif, when

from statharbor.functions.entries import entries_to_map, form_encode
from statharbor.functions.paths import ancestor_folders
from statharbor.functions.responses import unquote_etag
from statharbor.plans.manifests import recorded
from statharbor.sources.object_store import ObjectStore
from statharbor.sources.tables import load_table


def audit_objects(objects: DataFrame) -> DataFrame:
    """Validate each object against the length and MD5 in its upload metadata.

    The `verdict` is no_metadata, size_mismatch, multipart (a multipart ETag is not an MD5), md5_mismatch or ok.
    """
    md5 = col("source_md5")
    length = col("source_length")
    etag = unquote_etag(col("etag"))
    verdict = (
        when(~coalesce((md5 != "") & (length != ""), lit(False)), "no_metadata")
        .when(length != col("size").cast("string"), "size_mismatch")
        .when(etag.contains("-"), "multipart")
        .when(etag != md5, "md5_mismatch")
        .otherwise("ok")
    )
    with_metadata = objects.select(
        "*", recorded("source_md5"), recorded("source_length")
    )
    return with_metadata.select("object_key", "size", verdict.alias("verdict"))


def audit_bodies(store: ObjectStore) -> DataFrame:
    """Hash every stored object body and reconcile the results with the manifest, without modifying the store.

    The `verdict` is unrecorded, lost, resized, unverifiable (no MD5 in the metadata or the ETag), altered or ok.
    """
    etag = unquote_etag(col("etag"))
    size = col("size")
    expected_md5 = col("expected_md5")
    manifest_md5 = coalesce(
        nullif(recorded("source_md5"), lit("")),
        when((etag != "") & ~etag.contains("-"), etag),
    )
    manifest = store.objects().select(
        "object_key",
        col("size").alias("recorded_size"),
        manifest_md5.alias("expected_md5"),
    )
    bodies = store.fingerprinted_bodies()
    verdict = (
        when(col("recorded_size").isNull(), "unrecorded")
        .when(size.isNull(), "lost")
        .when(size != col("recorded_size"), "resized")
        .when(expected_md5.isNull(), "unverifiable")
        .when(col("md5") != expected_md5, "altered")
        .otherwise("ok")
    )
    return bodies.join(manifest, "object_key", "full").withColumn("verdict", verdict)


def encode_object_tags(objects: DataFrame) -> DataFrame:
    """Encode each object's tags as the form-encoded string used in upload and copy requests."""
    object_tags = objects.select(
        "object_key", entries_to_map(col("tags")).alias("tags")
    )
    return object_tags.select(
        "object_key",
        F.size("tags").alias("tag_count"),
        form_encode(col("tags")).alias("tagging"),
    )


def compute_folder_usage(objects: DataFrame) -> DataFrame:
    """Compute the object count, total bytes and duplicate bytes under each folder. The folder "" is the store root.

    Pre-aggregating by folder and ETag avoids skew by spreading the large top-level folders across all tasks.
    """
    usage_by_etag = (
        objects.withColumn("folder", explode(ancestor_folders(col("object_key"))))
        .groupBy("folder", "etag")
        .agg(
            count("*").alias("objects"),
            F.sum("size").alias("bytes"),
            F.max("size").alias("largest"),
            F.max("stored_at").alias("stored_at"),
        )
    )
    return usage_by_etag.groupBy("folder").agg(
        F.sum("objects").alias("object_count"),
        F.sum("bytes").alias("total_bytes"),
        F.sum(col("bytes") - col("largest")).alias("duplicate_bytes"),
        F.max("stored_at").alias("last_stored_at"),
    )


def stored_object_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored object against its upload metadata."""
    return audit_objects(load_table(spark, data_dir, "stored_objects"))


def object_tag_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every stored object's tags."""
    return encode_object_tags(load_table(spark, data_dir, "stored_objects"))


def storage_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up storage usage at every folder level."""
    return compute_folder_usage(load_table(spark, data_dir, "stored_objects"))
