"""Directory operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A path resolved with the session's Hadoop configuration. The path does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for readers without access to the Hadoop configuration."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def has_data(self) -> bool:
        return any(self.data_names())

    def data_names(self) -> Iterator[str]:
        """Yield entry names, excluding the hidden and metadata entries that Spark's readers skip."""
        return (name for name in self.names() if not name.startswith(("_", ".")))

    def names(self, pattern: str | None = None) -> Iterator[str]:
        """Yield entry names, optionally filtered by a glob ``pattern``."""
        if pattern:
            yield from (
                entry.getPath().getName()
                for entry in self._files.globStatus(self._entry(pattern)) or ()
            )
        elif self._files.exists(self._location):
            entries = self._files.listStatusIterator(self._location)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def touch(self, name: str) -> None:
        self._files.create(self._entry(name)).close()

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    @contextmanager
    def staging(self, prefix: str) -> Iterator["Folder"]:
        """Yield a unique staging subfolder that is deleted on success and kept for recovery on failure."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        yield self.child(name)
        self._files.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._location.suffix(f"/{name}")
