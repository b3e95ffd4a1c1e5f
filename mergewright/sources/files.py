"""Read and write small metadata files on the cluster's configured file system."""

import uuid
from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._permission = getattr(
            spark._jvm, "org.apache.hadoop.fs.permission.FsPermission"
        )
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute_path(self) -> str:
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def absolute_paths(self, paths: Iterable[str]) -> list[str]:
        """Make paths under this directory absolute, leaving other paths unchanged."""
        base_path = self.absolute_path()
        prefix = f"{self.path}/"
        return [
            (
                f"{base_path}/{path.removeprefix(prefix)}"
                if path.startswith(prefix)
                else path
            )
            for path in paths
        ]

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [
            entry.getPath().getName()
            for entry in self._files.globStatus(self._child(pattern)) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others from the JVM."""
        entries = self._files.globStatus(self._child(pattern))
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> bool:
        return self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if `name` already exists."""
        temp_name = f"_pending-{uuid.uuid4().hex}"
        with closing(self._files.create(self._child(temp_name), False)) as stream:
            stream.write(content)
        return self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> bool:
        """Rename a fully written file or directory. Return False if the destination already exists."""
        destination = self._child(new_name)
        return not self._files.exists(destination) and self._files.rename(
            self._child(old_name), destination
        )

    def close_to_others(self) -> None:
        """Restrict this directory to its owner (mode 700) on file systems that support permissions."""
        self._files.setPermission(self._hadoop_path(self.path), self._permission("700"))

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")
