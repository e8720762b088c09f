"""File utilities backed by the Hadoop file system that Spark resolves for a path."""

import re

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `location`: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        ]

    def glob(self, directory: str, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern. Pattern and paths are relative to `directory`."""
        escaped_dir = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", directory)
        statuses = self._system.globStatus(self._path(f"{escaped_dir}/{pattern}"))
        if not statuses:
            return []
        # Fetch all paths as a single string to avoid three Py4J calls per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        paths = (
            self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
        )
        depth = pattern.count("/") + 1
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._system.create(self._path(path))
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_folder(self, directory: str) -> str:
        """Create a directory if needed and return its fully qualified path. Raise if non-empty."""
        if self.names(directory):
            raise FileExistsError(directory)
        self._system.mkdirs(self._path(directory))
        return self._system.makeQualified(self._path(directory)).toString()

    def remove_folder(self, directory: str) -> None:
        self._system.delete(self._path(directory), True)
