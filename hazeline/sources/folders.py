"""File utilities for any file system accessible to the Spark session."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. An instance can only delete entries it created.

    Entry names are paths relative to the directory. Spark readers skip names that start with an underscore.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def uri(self, name: str) -> str:
        """Return an entry's fully qualified URI, for tools that do not know the session's default file system."""
        return self._files.makeQualified(self._locate(name)).toUri().toASCIIString()

    def _locate(self, name: str):
        return self._hadoop_path(self.child(name))

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._files.exists(self._locate(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in this directory or `subdir`, or an empty list if it does not exist."""
        if not self.has(subdir):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._locate(subdir))
        )

    def usage(self, name: str = "") -> tuple[int, int]:
        """Return an entry's recursive file count and total size in bytes."""
        summary = self._files.getContentSummary(self._locate(name))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file. Raise `FileExistsError` if it already exists."""
        if self.has(name):
            raise FileExistsError(self.child(name))
        stream = self._files.create(self._locate(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def reserve(self, prefix: str) -> str:
        """Generate a unique entry name, owned by this instance, for the caller to write to."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def move(self, source: str, target: str) -> None:
        """Rename an entry. Raise `FileExistsError` if the target already exists."""
        target_path = self._locate(target)
        if self._files.exists(target_path):
            raise FileExistsError(self.child(target))
        self._files.mkdirs(target_path.getParent())
        if not self._files.rename(self._locate(source), target_path):
            raise OSError(
                f"Could not rename {self.child(source)} to {self.child(target)}"
            )
        if self.made(source):
            self._made.discard(source)
            self._made.add(target)

    def create_once(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Create an entry if it does not exist, by calling `write_fn` on a hidden temporary path and renaming it."""
        if not self.has(name):
            temp_name = self.reserve("_drafts/")
            try:
                write_fn(self.child(temp_name))
                self.move(temp_name, name)
            except BaseException:
                self.remove_own(temp_name)
                raise

    def made(self, name: str) -> bool:
        """Return whether this instance owns the entry, having reserved it or its immediate parent directory."""
        return name in self._made or name.rpartition("/")[0] in self._made

    def remove_own(self, name: str) -> None:
        """Recursively delete an entry owned by this instance."""
        if not self.made(name):
            raise PermissionError(f"{self.child(name)} was not made by this run")
        self._files.delete(self._locate(name), True)
        self._made.discard(name)
