"""Directory listing and small text file I/O on any file system that Spark can access."""

from __future__ import annotations

import os
import threading
import uuid
from contextlib import suppress

from pyspark.sql import SparkSession

# Rename overwrites its target on some file systems, so check-then-rename must run under a lock.
_RENAME_LOCK = threading.Lock()

# On local file systems Hadoop writes a checksum sidecar for every file, doubling the output file
# count. Parquet pages already have their own checksums.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Folder:
    """A directory on a Hadoop-compatible file system. Methods take paths relative to it.

    ``options`` holds the Spark options to use when writing Parquet to this directory.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(path)
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(root).toString().rstrip("/")
        self.options = _NO_CHECKSUM_FILES if self.path.startswith("file:") else {}
        self._made: set[str] = set()

    def new_subfolder(self, prefix: str) -> str:
        """Generate a unique subdirectory name and register it as safe for ``discard`` to delete."""
        self._made.add(name := f"{prefix}{uuid.uuid4().hex}")
        return name

    def discard(self, subdir: str) -> bool:
        """Delete a subdirectory registered by this instance, or a direct child of one.

        Return False without deleting anything for any other path.
        """
        is_owned = subdir in self._made or subdir.rpartition("/")[0] in self._made
        return is_owned and self._files.delete(self._locate(subdir), True)

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in ``subdir``, or an empty list if it does not exist."""
        dir_path = self._locate(subdir)
        if not self._files.exists(dir_path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(dir_path)
        )

    def has(self, relative_path: str) -> bool:
        return self._files.exists(self._locate(relative_path))

    def has_folder(self, name: str) -> bool:
        return (
            self.has(name)
            and self._files.getFileStatus(self._locate(name)).isDirectory()
        )

    def read_text(self, file_path: str) -> str:
        stream = self._files.open(self._locate(file_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, file_path: str, text: str) -> bool:
        """Atomically create a text file. Return False if it already exists."""
        temp_path = self._locate(f"{file_path}.{uuid.uuid4().hex}.draft")
        target_path = self._locate(file_path)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.path.startswith("file:"):
            # Unlike a local rename, a hard link fails if another process just created the target.
            with suppress(OSError):
                os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
                self._files.delete(temp_path, False)
                return True
        with _RENAME_LOCK:
            if self._files.exists(target_path):
                return False
            if self._files.rename(temp_path, target_path):
                return True
        if self._files.exists(target_path):
            return False
        raise OSError(f"could not create {self.path}/{file_path}")

    def _locate(self, relative_path: str):
        return self._new_path(f"{self.path}/{relative_path}")
