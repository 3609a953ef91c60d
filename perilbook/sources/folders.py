"""Folder listing and small text file I/O through the same Hadoop file system that Spark uses."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob."""
    return re.sub(r"([*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on a Hadoop-compatible file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _entry(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the absolute path with its scheme, so it resolves identically on every node."""
        return self._system.makeQualified(self._to_path(self.path)).toString()

    def pattern(self, relative_glob: str) -> str:
        """Return a glob under this folder, escaping metacharacters in the folder's own path."""
        return f"{escape_glob(self.path)}/{relative_glob}"

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._system.mkdirs(self._to_path(self.path))

    def holds(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._system.exists(self._entry(name))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of the named file or subfolder."""
        return self._system.getContentSummary(self._entry(name)).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of this folder's files and subfolders."""
        if not self._system.exists(self._to_path(self.path)):
            return []
        entries = self._system.listStatus(self._to_path(self.path))
        return sorted(entry.getPath().getName() for entry in entries)

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        )

    def highest_number(self, prefix: str) -> int | None:
        """Return the highest numeric suffix, if any, without fetching the rest. Assumes fixed-width suffixes."""
        entries = self._system.globStatus(self._to_path(self.pattern(f"{prefix}*")))
        return (
            int(entries[-1].getPath().getName().removeprefix(prefix))
            if entries
            else None
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self, name: str) -> str | None:
        """Return the first line of a UTF-8 file, or ``None`` if it is empty. Decompresses ``.gz`` files."""
        java = self.spark._jvm.java
        stream = self._system.open(self._entry(name))
        try:
            content = (
                java.util.zip.GZIPInputStream(stream)
                if name.endswith(".gz")
                else stream
            )
            return java.io.BufferedReader(
                java.io.InputStreamReader(content, "UTF-8")
            ).readLine()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        with self.draft_of(name) as temp_path:
            stream = self._system.create(self._to_path(temp_path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def draft_of(self, name: str) -> Iterator[str]:
        """Yield a temporary path that Spark ignores. On success, commit it with a single rename to ``name``."""
        temp_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
        yield temp_path
        if self.holds(name):
            raise FileExistsError(
                f"{self.path}/{name} exists; is another writer at work?"
            )
        if not self._system.rename(self._to_path(temp_path), self._entry(name)):
            raise OSError(f"could not rename {temp_path} to {name}")

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create a temporary subfolder, yield its path and delete it on exit."""
        name = f"perilbook-{uuid.uuid4().hex}"
        self._system.mkdirs(self._entry(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._system.delete(self._entry(name), True)
