"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory at a path or URI, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []

    def count(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths matching `pattern`, in sorted order."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def read_last(self, pattern: str) -> str | None:
        """Return the text of the last matching file in sort order, or None if nothing matches."""
        matches = self._matches(pattern)
        if not matches:
            return None
        stream = self._fs.open(matches[-1].getPath())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically. The target must not already exist."""
        temp_path = self._child(f"{name}.{uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class TemporaryFolder(Folder):
    """A uniquely named directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/tallywatch-{uuid4().hex}")
        self._made = self._hadoop_path(self.path)
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def remove(self) -> None:
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)
