"""An object store in a bucket or shared folder, holding object bodies, their metadata and a write log.

objects/<key>      object bodies
overflow/<digest>  bodies whose key is not a usable file system path, such as "a" when "a/b" exists
labels/<digest>    sidecar file per object: key, size, checksum, metadata and tags, or a tombstone
versions/<digest>  previous and current bodies of versioned objects
arrivals/          write log with one Parquet row per write, appended once the object is complete
manifest/          table of the objects tracked by syncs
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_replace,
    split,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statharbor.functions.responses import content_md5, unquote_etag
from statharbor.functions.times import utc_now
from statharbor.operators.evaluation import force_evaluation, with_io_results
from statharbor.sources.folders import (
    Folder,
    InvalidPathError,
    repartition_and_sort_files,
    read_line_blocks,
    scan_files,
    repartition_files,
)
from statharbor.sources.published import KeyedTable, PublishedTable, create_empty_df
from statharbor.sources.tables import SCHEMAS
from statharbor.sources.workspace import materialize, scratch_path, temporary_scratch

OBJECTS = "objects/"
OVERFLOW = "overflow/"
LABELS = "labels/"
ARRIVAL_SCHEMA = "object_key string, version bigint, path string, size bigint, md5 string, written_at timestamp_ntz"

_METADATA_SCHEMA = f"{SCHEMAS['stored_objects']}, content_md5 string, deleted boolean"
_METADATA_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _digest(key: str) -> str:
    digest = hashlib.sha256(key.encode()).hexdigest()
    return f"{digest[:2]}/{digest}"


def _build_minimal_metadata(key: str, fingerprint: dict) -> str:
    return json.dumps(
        {
            "object_key": key,
            "size": fingerprint["size"],
            "etag": f'"{fingerprint["md5"]}"',
        }
    )


def _as_initial_revision(objects: DataFrame) -> DataFrame:
    return objects.withColumns({"deleted": lit(False), "revision": lit(0)})


def _filter_active_objects(entries: DataFrame) -> DataFrame:
    return entries.where("NOT deleted").drop("deleted", "revision")


class _ObjectIO:
    """Per-object I/O operations that run on executors."""

    def __init__(self, root: Folder):
        self.root = root

    def find(self, key: str) -> dict:
        """Return the `path` and `size` of an object's body without opening it, or an empty dict if it is missing."""
        for path in (OBJECTS + key, OVERFLOW + _digest(key)):
            if (size := self.root.size(path)) is not None:
                return {"path": path, "size": size}
        return {}

    def examine(self, key: str) -> dict:
        """Like `find`, but also compute the body's `md5`. Returns an empty dict for deleted objects."""
        file_info = self.find(key)
        return self.examine_at(key, file_info["path"]) if file_info else {}

    def examine_at(self, key: str, path: str) -> dict:
        """Like `examine`, for a body whose `path` is already known."""
        if json.loads(self.read_label(LABELS + _digest(key))["label"] or "{}").get(
            "deleted"
        ):
            return {}
        with suppress(FileNotFoundError):
            return {"path": path, **self.root.fingerprint(path)}
        return {}

    def read_label(self, path: str) -> dict:
        return {
            "label": (
                None
                if self.root.size(path) is None
                else b"".join(self.root.chunks(path)).decode()
            )
        }

    def write_label(self, key: str, metadata_json: str) -> dict:
        return self.root.write(LABELS + _digest(key), [metadata_json.encode()])

    def adopt(
        self, source: Folder, key: str, source_path: str, md5: str, metadata_json: str
    ) -> dict:
        try:
            fingerprint = self.root.adopt(OBJECTS + key, source, source_path, md5)
        except InvalidPathError:
            fingerprint = self.root.adopt(
                OVERFLOW + _digest(key), source, source_path, md5
            )
        self.write_label(key, metadata_json)
        return fingerprint

    def put(
        self,
        staging: Folder,
        key: str,
        version: int | None,
        is_current: bool,
        chunks: Iterable[bytes],
    ) -> dict:
        """Write one object or version, update its sidecar file if it is current, and return its write log record."""
        if version is None:
            version_path = None
            if is_current:
                fingerprint = self.root.write_first_usable(
                    OBJECTS + key, OVERFLOW + _digest(key), chunks, staging
                )
                self.write_label(key, _build_minimal_metadata(key, fingerprint))
            else:
                fingerprint = staging.write(_digest(key), chunks)
        else:
            version_path = f"versions/{_digest(key)}/{version}"
            fingerprint = self.root.write(version_path, chunks)
            if is_current:
                self.adopt(
                    self.root,
                    key,
                    version_path,
                    fingerprint["md5"],
                    _build_minimal_metadata(key, fingerprint),
                )
        return {
            "object_key": key,
            "version": version,
            "path": version_path,
            **fingerprint,
        }


class ObjectStore:
    """An object store with a manifest. `existing` is an optional inventory of objects that predate the first sync."""

    def __init__(
        self, spark: SparkSession, location: str, existing: DataFrame | None = None
    ):
        self.spark = spark
        self.root = Folder(spark, location)
        self.arrivals = f"{self.root.uri}/arrivals"
        self.manifest = KeyedTable(
            spark, f"{location}/manifest", ["object_key"], ["revision"]
        )
        self.outcomes = PublishedTable(spark, f"{location}/outcomes")
        self._existing = (
            create_empty_df(spark, SCHEMAS["stored_objects"])
            if existing is None
            else existing
        )
        self._bodies = _ObjectIO(self.root)

    def objects(self) -> DataFrame:
        """Return the manifest's active objects with their size, ETag, metadata and tags."""
        return _filter_active_objects(self._entries())

    def likely_objects(self, keys: DataFrame) -> DataFrame:
        """Return `objects` prefiltered by `object_key`, with possible false positives. The rest are never shuffled."""
        return _filter_active_objects(
            self.manifest.read_likely(
                keys, default=_as_initial_revision(self._existing)
            )
        )

    def record(
        self, changed: DataFrame, deleted_keys: DataFrame, **commit_metadata
    ) -> None:
        """Upsert changed objects and tombstones into the manifest. Only the first commit also writes unchanged rows."""
        commit = self.manifest.last_commit()
        tombstones = deleted_keys.select("object_key", lit(True).alias("deleted"))
        updates = changed.withColumn("deleted", lit(False)).unionByName(
            tombstones, allowMissingColumns=True
        )
        updates = updates.withColumn("revision", lit(commit.version + 1))
        self.manifest.upsert(
            updates if commit.version else self._entries().unionByName(updates),
            **commit_metadata,
        )

    def replace_manifest(self, objects: DataFrame, **commit_metadata) -> None:
        self.manifest.publish(_as_initial_revision(objects), **commit_metadata)

    def upload(self, uploads: DataFrame, source: Folder) -> None:
        """Upload each `file` from `source` with its manifest row as a sidecar file. Fails on an MD5/ETag mismatch."""
        md5 = unquote_etag(col("etag"))
        metadata_json = to_json(
            struct(*self._existing.columns, content_md5(md5).alias("content_md5")),
            _METADATA_JSON_OPTIONS,
        )
        df = uploads.select(
            "object_key", "file", md5.alias("md5"), metadata_json.alias("label")
        )
        self._announce(
            self._for_each(df, partial(self._bodies.adopt, source)).select(
                "object_key", "size", "md5"
            )
        )

    def mark_deleted(self, keys: DataFrame) -> None:
        """Soft-delete objects by writing tombstones. Bodies remain until the owner expires `unreferenced_bodies`."""
        tombstone = to_json(struct("object_key", lit(True).alias("deleted")))
        force_evaluation(
            self._for_each(
                keys.select("object_key", tombstone.alias("label")),
                self._bodies.write_label,
            )
        )

    def put(self, parts: DataFrame) -> None:
        """Atomically write each object from its `parts(object_key, part, content)` and append it to the write log.

        With a `version` column, every version is retained and logged with its own `path`, and the one flagged
        `is_current` also becomes the current object. The manifest is managed by syncs and is not modified.
        """
        id_columns = ["object_key", "version", "is_current"]
        object_io = self._bodies
        schema = StructType(StructType.fromDDL(ARRIVAL_SCHEMA).fields[:-1])

        def write_partition(
            staging: Folder, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            groups = groupby(rows, lambda row: row[:-1])
            records = (
                object_io.put(staging, *object_id, (row[-1] for row in group))
                for object_id, group in groups
            )
            for record_batch in batched(records, 10_000):
                yield pa.RecordBatch.from_pylist(
                    list(record_batch), schema=to_arrow_schema(schema)
                )

        # Including constant columns in the partition keys would shuffle the bodies a second time.
        keys = id_columns if "version" in parts.columns else ["object_key"]
        sorted_parts = (
            repartition_files(parts, *keys)
            .dropDuplicates([*keys, "part"])
            .sortWithinPartitions(*keys, "part")
        )
        if "version" not in parts.columns:
            sorted_parts = sorted_parts.withColumns(
                {"version": lit(None).cast("bigint"), "is_current": lit(True)}
            )
        with temporary_scratch(self.spark):
            write_fn = partial(
                write_partition,
                Folder(self.spark, scratch_path(self.spark, "outgoing")),
            )
            self._announce(
                sorted_parts.select(*id_columns, "content").mapInArrow(write_fn, schema)
            )

    def with_sizes(self, df: DataFrame) -> DataFrame:
        """Add the `path` and `size` of each `object_key`'s body without reading it. Both are null if it is missing."""
        partitioned = repartition_and_sort_files(df, "object_key")
        return with_io_results(
            partitioned, self._bodies.find, ["object_key"], "path string, size bigint"
        )

    def with_fingerprints(self, df: DataFrame) -> DataFrame:
        """Read each `object_key` and add its `path`, `size` and `md5`, or nulls if it is missing or deleted."""
        partitioned = repartition_and_sort_files(df, "object_key")
        return with_io_results(
            partitioned,
            self._bodies.examine,
            ["object_key"],
            "path string, size bigint, md5 string",
        )

    def read_lines(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per LF-delimited `line` of its `object_key`, with a zero-based `line_no`."""
        text = make_valid_utf8(col("content").cast("string"))
        lines = split(regexp_replace(text, r"\n\z", ""), "\n")
        blocks = read_line_blocks(self.with_sizes(df), self.root).where(
            length("content") > 0
        )
        blocks = materialize(
            blocks.select(*df.columns, "block", lines.alias("lines")), "line-blocks"
        )
        line_offset = F.sum(F.size("lines")).over(
            Window.partitionBy("object_key").orderBy("block")
        ) - F.size("lines")
        numbered = blocks.join(
            blocks.select("object_key", "block", line_offset.alias("before")),
            ["object_key", "block"],
        )
        numbered = numbered.select("*", posexplode("lines").alias("position", "line"))
        return numbered.select(
            *df.columns, (col("before") + col("position")).alias("line_no"), "line"
        )

    def stored_keys(self) -> DataFrame:
        """List the store and return the `object_key`, `path` and `size` of every object body."""
        files = scan_files(self.spark, self.root, top_names=r"\A(?:objects|overflow)\z")
        rel_path = regexp_replace("path", r"\A[a-z]+/", "")
        regular = files.where(col("path").startswith(OBJECTS)).withColumn(
            "object_key", rel_path
        )
        overflow = files.where(col("path").startswith(OVERFLOW)).withColumn(
            "label_path", concat(lit(LABELS), rel_path)
        )
        return regular.unionByName(
            self._with_labels(overflow).select("path", "size", "label.object_key")
        )

    def fingerprinted_bodies(self) -> DataFrame:
        """List the store and return the `object_key`, `size` and `md5` of every body, excluding deleted objects."""
        object_io = self._bodies

        def compute_fingerprint(key: str, path: str) -> dict:
            return (
                object_io.examine_at(key, path)
                if path.startswith(OBJECTS)
                else object_io.examine(key)
            )

        listing = repartition_and_sort_files(
            self.stored_keys().select("object_key", "path"), "object_key"
        )
        hashed = with_io_results(
            listing,
            compute_fingerprint,
            listing.columns,
            "size bigint, md5 string",
            drop=["path"],
        )
        return hashed.where(col("size").isNotNull())

    def labelled_objects(self) -> DataFrame:
        """Read manifest rows and `content_md5` from the sidecar files of active, stored objects. No body is read."""
        files = scan_files(self.spark, self.root, top_names=r"\Alabels\z").select(
            col("path").alias("label_path")
        )
        metadata = (
            self._with_labels(files)
            .select("label.*")
            .where(col("deleted").isNull())
            .drop("deleted")
        )
        return metadata.join(self.stored_keys(), "object_key", "left_semi")

    def unreferenced_bodies(self) -> DataFrame:
        """Return the `path` and `size` of bodies not referenced by the manifest, such as those of deleted objects.

        The store never deletes bodies itself. Its owner can use this list to clean up between runs.
        """
        return (
            self.stored_keys()
            .join(self.objects(), "object_key", "left_anti")
            .drop("object_key")
        )

    def _entries(self) -> DataFrame:
        return self.manifest.read(default=_as_initial_revision(self._existing))

    def _with_labels(self, files: DataFrame) -> DataFrame:
        partitioned = repartition_files(files, "label_path")
        raw_metadata = with_io_results(
            partitioned, self._bodies.read_label, ["label_path"], "label string"
        )
        return raw_metadata.withColumn(
            "label", from_json("label", _METADATA_SCHEMA, _METADATA_JSON_OPTIONS)
        )

    def _announce(self, written: DataFrame) -> None:
        written.withColumn("written_at", utc_now()).write.parquet(
            f"{self.arrivals}/{uuid.uuid4().hex}"
        )

    @staticmethod
    def _for_each(df: DataFrame, action: Callable[..., dict]) -> DataFrame:
        return with_io_results(
            repartition_and_sort_files(df, "object_key"),
            action,
            df.columns,
            "size bigint",
            drop=["label"],
        )
