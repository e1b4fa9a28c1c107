"""Mirror folders, which store files at `<destination>/<mirror_id>/<path>` for other tools to access directly."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, get, lit, split

from statharbor.functions.paths import base_name
from statharbor.sources.folders import Folder, scan_files
from statharbor.sources.published import PublishedTable, create_empty_df

_FILE_KEY = ["mirror_id", "rel_path"]


def mirror_file_path(mirror_id: Column, rel_path: Column) -> Column:
    """Return a mirrored file's path relative to the root folder of all mirrors."""
    return concat(mirror_id.cast("string"), lit("/"), rel_path)


def scan_mirror_inventory(
    spark: SparkSession, root: Folder, recursive: bool = True
) -> DataFrame:
    """List all mirrored files under `root`, including empty and hidden files, without opening them.

    Returns `mirror_id`, `rel_path`, `base_name`, `size` and `top_level`. Non-recursive scans list only top-level files.
    """
    files = scan_files(
        spark, root, math.inf if recursive else 2, top_names=r"\A(?:0|-?[1-9][0-9]*)\z"
    )
    parts = split("path", "/", 2)
    rel_path = get(parts, 1)
    return files.select(
        parts[0].try_cast("bigint").alias("mirror_id"),
        rel_path.alias("rel_path"),
        base_name(rel_path).alias("base_name"),
        "size",
        (~rel_path.contains("/")).alias("top_level"),
    ).dropna(subset=["mirror_id", "rel_path"])


class MirrorFolders:
    """The destination of a folder sync. Sync state is stored in `_sync`, outside the individual mirror folders.

    The library never removes files it did not create. Files are soft-deleted instead: `inventory` excludes them, and
    `deleted_files` lists them so the folders' owner can expire them.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)
        self.outcomes = PublishedTable(spark, f"{location}/_sync/outcomes")
        self._deleted = PublishedTable(spark, f"{location}/_sync/deleted")

    def deleted_files(self) -> DataFrame:
        """Return the `mirror_id` and `rel_path` of soft-deleted files that no later sync has restored."""
        return self._deleted.read(
            default=create_empty_df(self.spark, "mirror_id bigint, rel_path string")
        )

    def inventory(self, recursive: bool = True) -> DataFrame:
        """Return the result of `scan_mirror_inventory`, excluding soft-deleted files."""
        return scan_mirror_inventory(self.spark, self.root, recursive).join(
            self.deleted_files(), _FILE_KEY, "left_anti"
        )

    def record(self, deleted: DataFrame, added: DataFrame) -> None:
        """Record tombstones for deleted files and clear those of re-added files. Both inputs are (mirror ID, path)."""
        still_deleted = self.deleted_files().join(
            added.toDF(*_FILE_KEY), _FILE_KEY, "left_anti"
        )
        self._deleted.publish(still_deleted.union(deleted))
