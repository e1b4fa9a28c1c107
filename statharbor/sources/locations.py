"""Lightweight file operations using the Hadoop FileSystem API, supporting any path or URI that Spark can read."""

from pyspark.sql import SparkSession


class Location:
    """A path or URI, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        path = self._jvm.org.apache.hadoop.fs.Path(location)
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves identically on every node."""
        return self._path.toString()

    def exists(self) -> bool:
        """Return whether the location is an existing file or folder, or a glob with at least one match."""
        return self._fs.exists(self._path) or bool(self._fs.globStatus(self._path))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by the current run."""
        self._fs.delete(self._path, True)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str, temp_name: str) -> None:
        """Atomically create a small text file. Raises FileExistsError if it already exists."""
        temp_path = self._child(temp_name)
        final_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(final_path) or not self._fs.rename(temp_path, final_path):
            raise FileExistsError(f"another writer created {self.uri}/{name}")

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")


def require_inputs(spark: SparkSession, **inputs: str) -> None:
    """Fail fast with a FileNotFoundError that lists every missing input."""
    missing = [
        f"{name} at {location}"
        for name, location in inputs.items()
        if not Location(spark, location).exists()
    ]
    if missing:
        raise FileNotFoundError("missing input: " + "; ".join(missing))
