"""File and folder operations on any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """The Hadoop file system for a path (local, HDFS or cloud storage), using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._hadoop.globStatus(self._path(pattern)) or ()
        ]

    def write_note(self, path: str, text: str) -> None:
        """Write a short string to a new file."""
        with closing(self._hadoop.create(self._path(path), False)) as stream:
            stream.write(bytearray(text.encode()))

    def read_note(self, path: str) -> str:
        with closing(self._hadoop.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def make_folder(self, folder: str) -> None:
        self._hadoop.mkdirs(self._path(folder))

    def move_folder(self, source: str, target: str) -> None:
        """Rename a folder. The target must not already exist."""
        # If the target is created after the existence check, Hadoop moves the source inside it and reports success.
        nested_path = f"{target}/{source.rsplit('/', 1)[-1]}"
        moved = not self.exists(target) and self._hadoop.rename(
            self._path(source), self._path(target)
        )
        if not moved or self.exists(nested_path):
            raise FileExistsError(
                f"{target} could not be claimed; another job may have written it first"
            )


class TemporaryFolder(FileSystem):
    """A new folder with a random name, deleted on application exit. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        super().__init__(spark, parent)
        self.path = f"{parent.rstrip('/')}/touchline-{purpose}-{uuid.uuid4().hex}"
        self.make_folder(self.path)
        self._hadoop.deleteOnExit(self._path(self.path))

    def remove_now(self) -> None:
        self._hadoop.delete(self._path(self.path), True)
