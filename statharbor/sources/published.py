"""Versioned outputs with atomic commits.

A writer writes to a new folder and then adds a numbered commit file that references it. Readers use the latest commit,
so an interrupted job leaves the previous version intact. Nothing is overwritten or deleted; cleaning up `superseded`
folders is left to the storage owner. Each output supports only one writer at a time.

Data folders are stored under `_versions`, which Spark, pandas and Arrow ignore. This prevents a plain reader from
accidentally reading all versions together; point it at `current_paths` instead.
"""

import json
import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from statharbor.operators.joins import bloom_prefilter
from statharbor.operators.ranking import max_row_per_key
from statharbor.session import default_settings
from statharbor.sources.locations import Location

_VERSIONS_DIR = "_versions"
# Keep one file writer open per partition value. By default, each task would sort all its rows first.
_PARTITIONED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


@dataclass(frozen=True)
class Commit:
    """A version's data folders and the writer's progress metadata. Version 0 means nothing has been committed."""

    version: int = 0
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class VersionLog:
    """The commit log of one output location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._root = Location(spark, location)
        self.location = self._root.uri

    @staticmethod
    def new_folder() -> str:
        return f"{_VERSIONS_DIR}/data-{uuid.uuid4().hex}"

    def path(self, folder: str) -> str:
        return f"{self.location}/{folder}"

    def last_commit(self) -> Commit:
        """Return the latest commit. Versions are contiguous, so exponential search avoids listing them all."""
        version, stride = 0, 1
        while stride:
            if self._root.has(self._commit_file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return (
            Commit(**json.loads(self._root.read_text(self._commit_file(version))))
            if version
            else Commit()
        )

    def commit(self, previous: Commit, folders: list[str], **notes) -> None:
        """Commit `folders` as the next version after `previous`."""
        commit = Commit(previous.version + 1, folders, notes)
        temp_file = f"_commits/draft-{uuid.uuid4().hex}"
        self._root.create_text(
            self._commit_file(commit.version), json.dumps(asdict(commit)), temp_file
        )

    def current_paths(self) -> list[str]:
        """Return the data paths of the current version."""
        return [self.path(folder) for folder in self.last_commit().folders]

    def superseded(self) -> list[str]:
        """Return paths left by old versions and interrupted runs. Safe to delete while no job uses the output."""
        current_folders = {
            "/".join(folder.split("/")[:2]) for folder in self.last_commit().folders
        }
        return [
            self.path(folder)
            for folder in self._subfolders(_VERSIONS_DIR)
            if folder not in current_folders
        ]

    def _subfolders(self, folder: str) -> list[str]:
        names = (
            Location(self.spark, self.path(folder)).names()
            if self._root.has(folder)
            else []
        )
        return [f"{folder}/{name}" for name in names if not name.startswith(("_", "."))]

    @staticmethod
    def _commit_file(version: int) -> str:
        return f"_commits/{version:010d}.json"


class PublishedTable(VersionLog):
    """A versioned Parquet or JSON Lines table whose readers always see a consistent snapshot."""

    def __init__(
        self, spark: SparkSession, location: str, file_format: str = "parquet"
    ):
        super().__init__(spark, location)
        self.file_format = file_format

    def publish(self, df: DataFrame, **notes) -> DataFrame:
        """Atomically replace the table with `df` and return the new version, read from storage."""
        previous = self.last_commit()
        folders = [self._write(df)]
        self.commit(previous, folders, schema=df.schema.jsonValue(), **notes)
        return self._load(folders, df.schema)

    def publish_flagged(
        self, df: DataFrame, flag_name: str, condition: Column, **notes
    ) -> None:
        """Like `publish`, but write the rows matching `condition` to their own partition, `<flag_name>=true`."""
        previous = self.last_commit()
        with default_settings(self.spark, _PARTITIONED_WRITE_SETTINGS):
            folder = self._write(df.withColumn(flag_name, condition), flag_name)
        self.commit(
            previous,
            [folder],
            schema=df.schema.jsonValue(),
            flagged=f"{folder}/{flag_name}=true",
            **notes,
        )

    def read_flagged(self) -> DataFrame:
        """Read only the partition flagged by `publish_flagged`, or the whole table if this version has no flag."""
        notes = self.last_commit().notes
        if "flagged" not in notes:
            return self.read()
        folders = [notes["flagged"]] if self._root.has(notes["flagged"]) else []
        return self._load(folders, StructType.fromJson(notes["schema"]))

    def append(self, df: DataFrame, **notes) -> None:
        """Append rows to the table in one commit."""
        previous = self.last_commit()
        self.commit(
            previous,
            [*previous.folders, self._write(df)],
            schema=df.schema.jsonValue(),
            **notes,
        )

    def read(self, default: DataFrame | None = None) -> DataFrame:
        """Read the current version, or return `default` if nothing has been published."""
        commit = self.last_commit()
        if commit.version:
            return self._load(
                commit.folders, StructType.fromJson(commit.notes["schema"])
            )
        if default is None:
            raise FileNotFoundError(f"nothing has been published at {self.location}")
        return default

    def _write(self, df: DataFrame, partition_by: str | None = None) -> str:
        folder = self.new_folder()
        df.write.save(
            self.path(folder),
            self.file_format,
            partitionBy=partition_by,
            ignoreNullFields=False,
        )
        return folder

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .option("recursiveFileLookup", True)
        )
        return (
            reader.load([self.path(folder) for folder in folders])
            if folders
            else create_empty_df(self.spark, schema)
        )


def _parse_bucket_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


class KeyedTable(PublishedTable):
    """A merge-on-read table that keeps, for each key, the row with the greatest `order` values.

    Rows are hashed into `buckets` by the first key column; the bucket count is fixed at table creation. An upsert
    writes only the incoming rows and compacts only the buckets that have reached `max_folders` folders. With
    `read_like`, the cost of a small update therefore depends on the affected buckets rather than the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        order: Sequence[str],
        max_folders: int = 16,
        buckets: int = 1,
    ):
        super().__init__(spark, location)
        self.keys = keys
        self.order = order
        self.max_folders = max_folders
        self.buckets = self.last_commit().notes.get("buckets", buckets)

    def publish(self, df: DataFrame, **notes) -> DataFrame:
        self._commit_rows(self.last_commit(), [], df, notes)
        return self.read()

    def upsert(self, df: DataFrame, **notes) -> None:
        """Insert new keys and update existing ones in one commit. This operation is idempotent."""
        previous = self.last_commit()
        folder_counts = Counter(map(_parse_bucket_id, previous.folders))
        to_compact = {
            folder
            for folder in previous.folders
            if folder_counts[_parse_bucket_id(folder)] >= self.max_folders
        }
        to_retain = [folder for folder in previous.folders if folder not in to_compact]
        self._commit_rows(
            previous,
            to_retain,
            df.unionByName(super()._load(sorted(to_compact), df.schema)),
            notes,
        )

    append = upsert

    def read_like(
        self, lookup_df: DataFrame, default: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows that match `lookup_df` on the first key column, reading only those keys' buckets."""
        commit = self.last_commit()
        bucket_key = self.keys[0]
        if not commit.version:
            return self.read(default)
        bucket_ids = {
            bucket
            for bucket, in lookup_df.select(self._bucket())
            .distinct()
            .take(self.buckets)
        }
        folders = [
            folder
            for folder in commit.folders
            if _parse_bucket_id(folder) in bucket_ids
        ]
        stored_df = super()._load(folders, StructType.fromJson(commit.notes["schema"]))
        keys_df = lookup_df.select(col(bucket_key).alias("_wanted")).distinct()
        matched_df = stored_df.join(
            keys_df, col(bucket_key).eqNullSafe(col("_wanted")), "left_semi"
        )
        return max_row_per_key(matched_df, self.keys, self.order)

    def read_likely(
        self, lookup_df: DataFrame, default: DataFrame | None = None
    ) -> DataFrame:
        """Bloom-filter the table by the keys in `lookup_df` before merging rows. May return false positives."""
        commit = self.last_commit()
        if not commit.version:
            return bloom_prefilter(self.read(default), lookup_df, self.keys)
        stored_df = super()._load(
            commit.folders, StructType.fromJson(commit.notes["schema"])
        )
        candidates_df = bloom_prefilter(stored_df, lookup_df, self.keys)
        return (
            max_row_per_key(candidates_df, self.keys, self.order)
            if len(commit.folders) > 1
            else candidates_df
        )

    def _commit_rows(
        self, previous: Commit, retained_folders: list[str], df: DataFrame, notes: dict
    ) -> None:
        merged_df = max_row_per_key(df, self.keys, self.order).withColumn(
            "key_bucket", self._bucket()
        )
        folder = self._write(
            (
                merged_df.hint("rebalance", "key_bucket")
                if self.buckets > 1
                else merged_df
            ),
            "key_bucket",
        )
        folders = retained_folders + self._subfolders(folder)
        self.commit(
            previous,
            folders,
            schema=df.schema.jsonValue(),
            buckets=self.buckets,
            **notes,
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.keys[0]), lit(self.buckets))

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        df = super()._load(folders, schema)
        needs_merge = len(set(map(_parse_bucket_id, folders))) < len(folders)
        return max_row_per_key(df, self.keys, self.order) if needs_merge else df


def publish(df: DataFrame, location: str) -> DataFrame:
    """Atomically replace the table at `location` with `df` and return the new version, read from storage."""
    return PublishedTable(df.sparkSession, location).publish(df)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
