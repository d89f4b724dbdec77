"""Small marker files and working directories on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class StoredPath:
    """A path on a Hadoop file system, which is resolved from the URI scheme."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        if self._files.getUri().getScheme() == "file":
            # Skip checksum sidecar files: a job killed between the two writes would leave a marker unreadable.
            self._files = self._files.getRawFileSystem()

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Check whether a file or directory exists at the path."""
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._files.getContentSummary(self._path).getLength()

    def partitions(self, column: str) -> list[str]:
        """Return the sorted partition values of the ``<column>=<value>`` subdirectories."""
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(
            name.removeprefix(f"{column}=")
            for name in names
            if name.startswith(f"{column}=")
        )

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small file, creating parent directories as needed."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class WorkFolder(StoredPath):
    """A uniquely named directory under ``parent_dir``. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self.location = f"{parent_dir.rstrip('/')}/{prefix}-{uuid4().hex}"
        super().__init__(spark, self.location)

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path, True)
