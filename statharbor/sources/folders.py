"""List, read and write files in shared storage from executors.

Spark's `binaryFile` source is read-only, and it skips empty files and names that start with "." or "_". Mirroring needs
both write support and those files, so tasks use Arrow file systems for HDFS and cloud buckets. On a shared mount they
make system calls directly, because per-call overhead dominates the cost of small files.
"""

import errno
import hashlib
import math
import os
import re
import shutil
import stat
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import cached_property, partial, reduce
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, sequence

from statharbor.operators.evaluation import force_evaluation, with_io_results
from statharbor.session import task_count
from statharbor.sources.locations import Location
from statharbor.sources.workspace import materialize

CHUNK_BYTES = 1 << 20
BLOCK_BYTES = 16 << 20
# Maximum number of discovered entries that a listing task processes. The rest are deferred to the next pass.
ENTRIES_PER_TASK = 20_000

_S3_SCHEMES = ("s3", "s3a", "s3n")
# Maps Hadoop S3A settings to Arrow S3FileSystem options.
_S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}
_PATH_ERRNOS = {
    errno.EEXIST,
    errno.EISDIR,
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
    errno.ENOTEMPTY,
}
_INVALID_SEGMENTS = {"", ".", ".."}
_LISTING_SCHEMA = pa.schema([("path", pa.string()), ("size", pa.int64())])
_LINE_BREAK = re.compile(rb"[\r\n]")
_NOT_BLANK = re.compile(rb"[^ \t\r\n]")


class ListingEntry(NamedTuple):
    """A file or folder in a listing. `size` is set only for files, and only if the listing already includes it."""

    path: str
    is_folder: bool
    size: int | None


class InvalidPathError(Exception):
    """Raised when a path escapes its root folder or the file system cannot store a file under that name."""


def _is_invalid_path_error(error: OSError) -> bool:
    """Distinguish a permanently invalid path from a storage failure, which should fail the task and be retried."""
    return error.errno in _PATH_ERRNOS


def _create_with_parents[T](target: str, create: Callable[[str], T]) -> T:
    """Create a file on a mount, creating parent directories only if the first attempt finds them missing."""
    try:
        return create(target)
    except FileNotFoundError:
        os.makedirs(os.path.dirname(target), exist_ok=True)
        return create(target)


def _open_for_write(place: str) -> int:
    return os.open(place, os.O_WRONLY | os.O_CREAT | os.O_TRUNC, 0o666)


def _write_all(descriptor: int, chunk: bytes) -> None:
    """Write the entire chunk, handling partial writes by `os.write`."""
    while chunk:
        chunk = chunk[os.write(descriptor, chunk) :]


def _s3_options(spark: SparkSession, bucket: str) -> dict[str, str]:
    """Convert the session's S3A settings for a bucket to Arrow options, so Spark and Arrow use the same store."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    options = {
        option: hadoop_conf.get(f"fs.s3a.bucket.{bucket}.{setting}")
        or hadoop_conf.get(f"fs.s3a.{setting}")
        for setting, option in _S3_OPTIONS.items()
    }
    return {option: value for option, value in options.items() if value}


def _hash_chunks(
    chunks: Iterable[bytes], consume: Callable[[bytes], object] = len
) -> dict:
    size = 0
    digest = hashlib.md5(usedforsecurity=False)
    for chunk in chunks:
        consume(chunk)
        size += len(chunk)
        digest.update(chunk)
    return {"size": size, "md5": digest.hexdigest()}


def _verify_checksum(path: str, fingerprint: dict, expected_md5: str | None) -> dict:
    if expected_md5 not in (None, fingerprint["md5"]):
        raise OSError(
            f"{path}: MD5 {fingerprint['md5']} is not the expected {expected_md5}"
        )
    return fingerprint


class Folder:
    """A root folder that tasks access by URI. Paths are relative to the root and cannot escape it."""

    def __init__(self, spark: SparkSession, location: str):
        self.uri = Location(spark, location).uri
        scheme, _, self._place = self.uri.partition(":")
        self._is_mounted = scheme == "file"
        self._is_bucket = scheme in (*_S3_SCHEMES, "gs")
        self._s3_options = (
            _s3_options(spark, self._place.split("/")[2])
            if scheme in _S3_SCHEMES
            else None
        )

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        if self._is_mounted:
            return fs.LocalFileSystem(), self._place
        if self._s3_options is not None:
            return fs.S3FileSystem(**self._s3_options), self._place.removeprefix("//")
        return fs.FileSystem.from_uri(self.uri)

    @property
    def _fs(self) -> fs.FileSystem:
        return self._opened[0]

    @property
    def has_drafts(self) -> bool:
        """Whether `write` uses a temp file, leaving the existing file intact if the source fails mid-stream."""
        return not self._is_bucket

    def _locate(self, path: str) -> str:
        if "\0" in path or not _INVALID_SEGMENTS.isdisjoint(path.split("/")):
            raise InvalidPathError(f"{path!r} names no file inside the folder")
        return f"{self._opened[1]}/{path}"

    def _make_room(self, path: str) -> str:
        target = self._locate(path)
        self._fs.create_dir(target.rpartition("/")[0])
        return target

    def children(self, path: str) -> Iterator[ListingEntry]:
        """Yield the direct children of a subfolder, or of the root for "". Symlinks to folders are not followed."""
        directory, prefix = (
            (self._locate(path), f"{path}/") if path else (self._opened[1], "")
        )
        if not (self._is_mounted and os.path.isdir(directory)):
            for info in self._fs.get_file_info(
                fs.FileSelector(directory, allow_not_found=True)
            ):
                yield ListingEntry(prefix + info.base_name, not info.is_file, info.size)
            return
        # Unlike Arrow's listing, scandir neither loads the whole directory into memory nor stats every file.
        with os.scandir(directory) as entries:
            for entry in entries:
                if entry.is_dir(follow_symlinks=False) or entry.is_file():
                    yield ListingEntry(prefix + entry.name, entry.is_dir(), None)

    def size(self, path: str) -> int | None:
        """Return the file size in bytes, or None if the file does not exist or the path is invalid."""
        try:
            if not self._is_mounted:
                return self._fs.get_file_info(self._locate(path)).size
            file_stat = os.stat(self._locate(path))
            return file_stat.st_size if stat.S_ISREG(file_stat.st_mode) else None
        except (InvalidPathError, FileNotFoundError):
            return None
        except OSError as error:
            if _is_invalid_path_error(error):
                return None
            raise

    def chunks(self, path: str) -> Iterator[bytes]:
        """Yield the file's contents in chunks."""
        if self._is_mounted:
            descriptor = os.open(self._locate(path), os.O_RDONLY)
            try:
                remaining = os.fstat(descriptor).st_size
                while remaining and (
                    chunk := os.read(descriptor, min(CHUNK_BYTES, remaining))
                ):
                    remaining -= len(chunk)
                    yield chunk
            finally:
                os.close(descriptor)
            return
        with self._fs.open_input_file(self._locate(path)) as file:
            size = file.size()
            for start in range(0, size, CHUNK_BYTES):
                yield file.read(min(CHUNK_BYTES, size - start))

    def fingerprint(self, path: str) -> dict:
        """Return the `size` and `md5` of the stored file."""
        return _hash_chunks(self.chunks(path))

    def write(
        self, path: str, chunks: Iterable[bytes], expected_md5: str | None = None
    ) -> dict:
        """Write a file, hashing it while streaming, and return its fingerprint.

        On a file system, a temp file is atomically renamed into place. In a bucket, a rename is a copy and an object
        becomes visible only on close, so the data is written directly to its key. If the source can fail mid-stream,
        bucket callers should write to a staging path first and then call `adopt`.
        """
        target = self._locate(path)
        if self._is_bucket:
            return _verify_checksum(path, self._fill(target, chunks), expected_md5)
        return self._write_through_draft(path, chunks, expected_md5)

    def write_first_usable(
        self, path: str, fallback: str, chunks: Iterable[bytes], staging: "Folder"
    ) -> dict:
        """Atomically write a file to `path`, or to `fallback` if `path` is invalid, and return its fingerprint.

        The `staging` folder is used only for buckets, where writes do not go through a temp file.
        """
        if not self._is_bucket:
            return self._write_through_draft(path, chunks, fallback=fallback)
        md5 = staging.write(fallback, chunks)["md5"]
        try:
            return self.adopt(path, staging, fallback, md5)
        except InvalidPathError:
            return self.adopt(fallback, staging, fallback, md5)

    def adopt(self, path: str, source: "Folder", source_path: str, md5: str) -> dict:
        """Verify the MD5 of a file in `source`, then atomically hard-link it to `path`, falling back to a copy."""
        fingerprint = _verify_checksum(path, source.fingerprint(source_path), md5)
        if self._is_mounted and source._is_mounted:
            create_link = partial(os.link, source._locate(source_path))
            # Linking is atomic, so a temp file is needed only if the target already exists.
            with suppress(OSError):
                _create_with_parents(self._locate(path), create_link)
                return fingerprint
            temp_path = self._new_draft()
            try:
                with suppress(OSError):
                    _create_with_parents(temp_path, create_link)
                    self._move(temp_path, path)
                    return fingerprint
            finally:
                # Renaming a hard link onto another link to the same file is a no-op that leaves both in place.
                self._discard(temp_path)
        return self.write(path, source.chunks(source_path), md5)

    def _write_through_draft(
        self,
        path: str,
        chunks: Iterable[bytes],
        expected_md5: str | None = None,
        fallback: str | None = None,
    ) -> dict:
        """Write a temp file and rename it to `path`, or to `fallback` if `path` is invalid. Cleans up on failure."""
        temp_path = self._new_draft()
        try:
            fingerprint = _verify_checksum(
                path, self._fill(temp_path, chunks), expected_md5
            )
            try:
                self._move(temp_path, path)
            except InvalidPathError:
                if fallback is None:
                    raise
                self._move(temp_path, fallback)
            return fingerprint
        except BaseException:
            self._discard(temp_path)
            raise

    def _new_draft(self) -> str:
        return f"{self._opened[1]}/.drafts/{os.getpid() % 256}/{os.urandom(16).hex()}"

    def _discard(self, temp_path: str) -> None:
        if (
            os.access(temp_path, os.F_OK)
            if self._is_mounted
            else self._fs.get_file_info(temp_path).is_file
        ):
            self._fs.delete_file(temp_path)

    def _fill(self, place: str, chunks: Iterable[bytes]) -> dict:
        """Write the chunks to the full path `place` and return the file's fingerprint."""
        if self._is_mounted:
            descriptor = _create_with_parents(place, _open_for_write)
            try:
                return _hash_chunks(chunks, partial(_write_all, descriptor))
            finally:
                os.close(descriptor)
        if not self._is_bucket:
            self._fs.create_dir(place.rpartition("/")[0])
        with self._fs.open_output_stream(place, compression=None) as stream:
            return _hash_chunks(chunks, stream.write)

    def _move(self, temp_path: str, path: str) -> None:
        try:
            if self._is_mounted:
                _create_with_parents(self._locate(path), partial(os.replace, temp_path))
            else:
                self._fs.move(temp_path, self._make_room(path))
        except OSError as error:
            if _is_invalid_path_error(error):
                raise InvalidPathError(
                    f"{path!r}: {os.strerror(error.errno)}"
                ) from error
            raise

    def line_block(self, path: str, start: int, stop: int) -> dict:
        """Read the full lines starting in a byte range as `content`. Set `is_first` if only whitespace precedes."""
        if (
            self._is_mounted
            and start == 0
            and os.path.getsize(self._locate(path)) <= stop
        ):
            return {"content": b"".join(self.chunks(path)), "is_first": True}
        with self._fs.open_input_file(self._locate(path)) as file:
            size = file.size()
            begin = _find_byte_offset(file, _LINE_BREAK, start - 1) + 1 if start else 0
            end = min(size, _find_byte_offset(file, _LINE_BREAK, stop - 1) + 1)
            content = file.read_at(end - begin, begin) if begin < end else b""
            return {
                "content": content,
                "is_first": begin == 0
                or _find_byte_offset(file, _NOT_BLANK, 0) >= begin,
            }


class TemporaryFolder(Folder):
    """A uniquely named folder under `parent` that holds temporary files until `remove` is called."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")
        Location(spark, self.uri).make_folder()

    def remove(self, spark: SparkSession) -> None:
        """Delete the folder. A mount needs one system call per file, so tasks delete its subfolders in parallel."""
        if self._is_mounted:
            paths = repartition_files(
                spark.range(1, numPartitions=1).mapInArrow(
                    self._subfolders, "path string"
                ),
                "path",
            )
            force_evaluation(
                with_io_results(paths, self._remove_subfolder, ["path"], "done boolean")
            )
        Location(spark, self.uri).remove()

    def _subfolders(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            for paths in batched(
                (entry.path for entry in self.children("") if entry.is_folder), 10_000
            ):
                yield pa.record_batch([list(paths)], names=["path"])

    def _remove_subfolder(self, path: str) -> dict:
        shutil.rmtree(self._locate(path), ignore_errors=True)
        return {"done": True}


def _find_byte_offset(
    file: pa.NativeFile, pattern: re.Pattern, start: int, buffer_size: int = 1 << 16
) -> int:
    """Return the offset of the first matching byte at or after `start`, or the file size if there is no match."""
    for offset in range(start, file.size(), buffer_size):
        if match := pattern.search(file.read_at(buffer_size, offset)):
            return offset + match.start()
    return file.size()


def repartition_files(files: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition file rows by `columns` across all cores.

    The rows are small but expensive to process, so AQE would otherwise coalesce them into too few tasks.
    """
    return files.repartition(task_count(files.sparkSession), *columns)


def repartition_and_sort_files(files: DataFrame, *columns: str) -> DataFrame:
    """Apply `repartition_files` and sort within partitions, so each task processes one folder at a time.

    With random access, each file costs a storage round trip once the files no longer fit in the storage cache.
    """
    return repartition_files(files, *columns).sortWithinPartitions(*columns)


def _scan_paths(
    paths: DataFrame, root: Folder, max_depth: float, budget: int
) -> DataFrame:
    """Get the size of each file and list each folder in `paths`.

    Each task recurses into at most `budget` of the entries it discovers and returns the rest with a null size.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        queued_count = 0
        for batch in batches:
            pending = batch.column("path").to_pylist()
            while pending:
                path = pending.pop()
                if path and (size := root.size(path)) is not None:
                    yield {"path": path, "size": size}
                    continue
                for entry in root.children(path):
                    if entry.is_folder and entry.path.count("/") + 1 >= max_depth:
                        continue
                    if entry.size is None and queued_count < budget:
                        queued_count += 1
                        pending.append(entry.path)
                    else:
                        yield {"path": entry.path, "size": entry.size}

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(walk(batches), 10_000):
            yield pa.RecordBatch.from_pylist(list(rows), schema=_LISTING_SCHEMA)

    return materialize(
        paths.mapInArrow(scan_partition, "path string, size bigint"), "listing"
    )


def scan_files(
    spark: SparkSession,
    root: Folder,
    max_depth: float = math.inf,
    top_names: str = "",
    entries_per_task: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """Return the `path` and `size` of every file under `root` without opening any files.

    The scan runs in passes, so a single task only lists the names in a large folder and the remaining work is
    distributed. `max_depth` limits the recursion depth; 1 is a flat listing. Top-level entries of `root` are included
    only if they match the regular expression `top_names`.
    """
    root_df = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    passes = [
        _scan_paths(root_df, root, max_depth, budget=0).filter(
            col("path").rlike(top_names)
        )
    ]
    while not (pending := passes[-1].filter(col("size").isNull())).isEmpty():
        passes.append(
            _scan_paths(
                repartition_and_sort_files(pending, "path"),
                root,
                max_depth,
                entries_per_task,
            )
        )
    return reduce(DataFrame.unionByName, passes).filter(col("size").isNotNull())


def write_files(files: DataFrame, root: Folder) -> DataFrame:
    """Write each row's raw `content` to its `path` and return the rows with the written `size` and `md5`."""

    def write_file(path: str, content: bytes) -> dict:
        return root.write(path, [content])

    written = with_io_results(
        files,
        write_file,
        ["path", "content"],
        "size bigint, md5 string",
        drop=["content"],
    )
    return materialize(written, "landed")


def read_line_blocks(
    files: DataFrame, root: Folder, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the text `files(path, size)` in line-aligned blocks, so large files are split across tasks.

    Adds the `block` number, `content` and `is_first`, which marks the block with a file's first non-blank line.
    """
    start_offsets = sequence(
        lit(0).cast("bigint"), col("size") - 1, lit(block_bytes).cast("bigint")
    )
    byte_ranges = (
        files.filter(col("size") > 0)
        .select("*", posexplode(start_offsets).alias("block", "_start"))
        .withColumn("_stop", col("_start") + block_bytes)
    )
    return with_io_results(
        repartition_and_sort_files(byte_ranges, "path", "_start"),
        root.line_block,
        ["path", "_start", "_stop"],
        "content binary, is_first boolean",
        drop=["_start", "_stop"],
    )
