"""Small-file I/O and directory listings through the Hadoop FileSystem API."""

from __future__ import annotations

import posixpath
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"


def hadoop_location(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's config."""
    location = getattr(spark._jvm, _PATH_CLASS)(path)
    return (
        location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        location,
    )


class Folder:
    """A directory on HDFS, an object store or local disk. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = getattr(spark._jvm, _PATH_CLASS)
        self._fs, self._root = hadoop_location(spark, path)

    def _path(self, name: str) -> JavaObject:
        return self._hadoop_path(self._root, name)

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._path(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted, non-hidden paths in a subdirectory, or ``[]`` if it is missing."""
        path = self._path(name)
        if not self._fs.exists(path):
            return []
        names = (status.getPath().getName() for status in self._fs.listStatus(path))
        return sorted(
            f"{name}/{child}" for child in names if not child.startswith(("_", "."))
        )

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = posixpath.join(posixpath.dirname(name), f".draft-{uuid4().hex}")
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory without overwriting. A missing source counts as moved."""
        source = self._path(name)
        target = self._path(new_name)
        self._fs.mkdirs(target.getParent())
        can_rename = self._fs.exists(source) and not self._fs.exists(target)
        if not (can_rename and self._fs.rename(source, target)) and self._fs.exists(
            source
        ):
            raise FileExistsError(f"{target} was created by another writer")

    def move_contents(self, source: str, target: str) -> None:
        """Merge ``source`` into ``target``, renaming whole directories where possible."""
        if not self.exists(target):
            self.move(source, target)
            return
        for child in self.children(source):
            self.move_contents(child, target + child.removeprefix(source))

    def remove(self, name: str) -> None:
        """Recursively delete a path. The caller must have created it in the current run."""
        self._fs.delete(self._path(name), True)
