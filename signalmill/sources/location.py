"""Path operations for any file system that Spark supports."""

from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, for listings and small-file I/O that do not need a Spark job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def mounted_path(self) -> str | None:
        """The local OS path, or None if the URI scheme is not ``file``."""
        uri = self._file_system.makeQualified(self._hadoop_path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def require(self, description: str) -> "Location":
        """Return this location if it exists; otherwise raise ``FileNotFoundError`` with ``description``."""
        if not self.exists():
            raise FileNotFoundError(f"{description} not found at {self.path}")
        return self

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match the pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def file_count(self) -> int:
        return self._file_system.getContentSummary(self._hadoop_path).getFileCount()

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove(self) -> None:
        """Recursively delete a directory. Use only on directories the caller created in this run."""
        self._file_system.delete(self._hadoop_path, True)

    def make_temporary_child(self, name: str) -> "Location":
        """Create a subdirectory that is deleted when the application exits, failing if it already exists."""
        child = self / name
        if self._file_system.exists(child._hadoop_path):
            raise FileExistsError(child.path)
        self._file_system.mkdirs(child._hadoop_path)
        self._file_system.deleteOnExit(child._hadoop_path)
        return child

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
