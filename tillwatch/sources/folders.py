"""List directories and read or write small text files on any file system that Spark supports."""

import re

from pyspark.sql import SparkSession


class Directory:
    """A Hadoop FileSystem wrapper for a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._path(self._root))

    def holds(self, pattern: str) -> bool:
        """Return whether any path in the directory matches the glob ``pattern``."""
        return len(self._glob(pattern)) > 0

    def matching(self, pattern: str) -> list[str]:
        """The relative paths that match the glob ``pattern``."""
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._glob(pattern)
        ]

    def read_note(self, name: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        path = self._path(self._root, name)
        if not self._system.exists(path):
            return ""
        stream = self._system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode(errors="replace")
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Create or overwrite a small file with ``text``."""
        stream = self._system.create(self._path(self._root, name), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def _glob(self, pattern: str) -> list:
        escaped_root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._root)
        return self._system.globStatus(self._path(f"{escaped_root}/{pattern}")) or []
