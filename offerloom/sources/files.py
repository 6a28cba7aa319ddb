"""Lightweight file operations on any file system that Spark can access. Row data is never read or written here."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(str(location)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, including the scheme, as non-Hadoop libraries require."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def is_file(self, path: str) -> bool:
        return self.exists(path) and self._fs.getFileStatus(self._path(path)).isFile()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        )

    def read_text(self, path: str) -> str:
        with contextlib.closing(self._fs.open(self._path(path))) as stream:
            return bytes(
                self._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream)
            ).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write `text` to a new file, failing if the file already exists."""
        with contextlib.closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        dst_path = self._path(dst)
        if self._fs.exists(dst_path):
            raise FileExistsError(dst)
        self._fs.mkdirs(dst_path.getParent())
        if not self._fs.rename(self._path(src), dst_path):
            raise OSError(f"could not rename {src} to {dst}")

    def swap(self, src: str, dst: str, backup: str) -> None:
        """Rename `src` to `dst`. An existing `dst` is moved to `backup`, and restored if the rename fails."""
        dst_existed = self.exists(dst)
        if dst_existed:
            self.rename(dst, backup)
        try:
            self.rename(src, dst)
        finally:
            if dst_existed and not self.exists(dst):
                self.rename(backup, dst)

    def application_folder(self, parent: str) -> str:
        """Create a temporary directory that is deleted when the application exits."""
        directory = self._new_folder(f"{parent}/offerloom")
        self._fs.deleteOnExit(self._path(directory))
        return directory

    @contextlib.contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a new staging directory that Spark's readers ignore, then delete it with any remaining contents."""
        directory = self._new_folder(f"{parent}/_staging")
        try:
            yield directory
        finally:
            self._fs.delete(self._path(directory), True)

    def _new_folder(self, prefix: str) -> str:
        directory = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(directory))
        return directory
