"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from threading import Lock

from pyspark import SparkContext

# Unlike HDFS, some file systems overwrite an existing target, so serialize renames across threads.
_RENAME_LOCK = Lock()


class SharedPath:
    """A path on HDFS, an object store or a local disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, context: SparkContext, location: str) -> None:
        self._context = context
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._context, f"{self._location}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def qualified(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def children(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries in this folder that match a glob pattern."""
        escaped = re.sub(r"([*?\[\]{}\\])", r"\\\1", self._location)
        fs, glob = (SharedPath(self._context, escaped) / pattern)._resolve()
        return [status.getPath().getName() for status in fs.globStatus(glob) or ()]

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_free(self, target: SharedPath) -> bool:
        """Rename the file unless ``target`` already exists, and return whether it was renamed."""
        fs, path = self._resolve()
        _, target_path = target._resolve()
        with _RENAME_LOCK:
            renamed = not fs.exists(target_path) and fs.rename(path, target_path)
        if not renamed and not fs.exists(target_path):
            raise OSError(f"cannot rename {self} to {target}")
        return renamed

    def remove(self) -> None:
        """Recursively delete the file or folder, if it exists."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def create_until_exit(self) -> None:
        """Create this folder, which must not exist, and mark it for deletion on application exit."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self._location)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def _resolve(self):
        path = getattr(self._context._jvm, "org.apache.hadoop.fs.Path")(self._location)
        return path.getFileSystem(self._context._jsc.hadoopConfiguration()), path
