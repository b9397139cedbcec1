"""File utilities for any Hadoop-compatible file system that Spark can access."""

import os
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `location`, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def is_on_local_disk(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """Return the names of the entries that match a glob pattern, in ascending order."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path(pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others from the JVM."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. All concurrent writers but one raise `FileExistsError`."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if self.is_on_local_disk:
                # A local rename would overwrite a concurrent writer's file; a hard link fails if the target exists.
                os.link(
                    *(
                        self._system.pathToFile(self._path(name)).getPath()
                        for name in (temp_path, path)
                    )
                )
            else:
                self.move(temp_path, path)
        finally:
            self._system.delete(self._path(temp_path), False)

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, source: str, destination: str) -> None:
        """Rename a file or folder, raising `FileExistsError` if the destination exists."""
        if not self.exists(destination) and self._system.rename(
            self._path(source), self._path(destination)
        ):
            return
        if self.exists(destination):
            raise FileExistsError(destination)
        raise OSError(f"could not move {source} to {destination}")


class TemporaryFolder(HadoopFileSystem):
    """A temporary folder under `parent`, deleted by `discard` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, parent)
        self.location = f"{parent.rstrip('/')}/starload-{label}-{uuid4().hex}"
        self._made = self._path(self.location)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def discard(self) -> None:
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)
