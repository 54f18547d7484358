"""Helpers for directories and small text files on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid4().hex[:16]}"


class Folder:
    """A directory accessed with the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, url: str) -> None:
        self.url = url.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(self.url)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute_url(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def absolute_path(self) -> str:
        """Return the directory's absolute path, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def names(self) -> list[str]:
        if not self._files.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def holds(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` rather than overwriting an existing file."""
        temp_path = self._new_path(self._path, unique_name(".draft"))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(f"{self.url}/{name} was written by someone else")


class TemporaryFolder(Folder):
    """A directory with a new random name, which is why it is the only kind the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/{unique_name('scratch')}")

    def discard(self) -> None:
        self._files.delete(self._path, True)
