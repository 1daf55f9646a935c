"""Read and write small files through the Hadoop FileSystem API, using Spark's configuration."""

from __future__ import annotations

import posixpath
import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Matches the scheme and optional authority (host or bucket) of a qualified path.
_FILESYSTEM_PREFIX = re.compile(r"[\w+.-]+:(//[^/]*)?")


class Folder:
    """A folder on a Hadoop file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._new_path(path).getFileSystem(hadoop_conf)
        self._root = self._files.makeQualified(self._new_path(path))
        self.path: str = self._root.toString()

    @property
    def uri(self) -> str:
        """The qualified path with special characters escaped."""
        return self._root.toUri().toASCIIString()

    def shorten(self, path: str) -> str:
        """Make a qualified path relative to this folder, unless it is on another file system."""
        root_fs, root_path = _split_filesystem_uri(self.path)
        target_fs, target_path = _split_filesystem_uri(path)
        return (
            posixpath.relpath(target_path, root_path) if target_fs == root_fs else path
        )

    def resolve(self, name: str) -> str:
        """Resolve ``name`` to a qualified path. This is the inverse of :meth:`shorten`."""
        if _FILESYSTEM_PREFIX.match(name):
            return name
        root_fs, root_path = _split_filesystem_uri(self.path)
        return root_fs + posixpath.normpath(posixpath.join(root_path, name))

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def subfolders(self, name: str) -> list[str]:
        entries = self._files.listStatus(self._child(name)) if self.exists(name) else []
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str) -> JavaObject:
        return self._new_path(self._root, name)


def _split_filesystem_uri(qualified_path: str) -> tuple[str, str]:
    prefix_end = _FILESYSTEM_PREFIX.match(qualified_path).end()
    return qualified_path[:prefix_end], qualified_path[prefix_end:] or "/"
