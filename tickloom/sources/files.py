"""Small-file and directory operations on any Hadoop-compatible file system.

PySpark doesn't expose the Hadoop FileSystem API publicly, so the private JVM access is confined to this module.
"""

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory identified by a Hadoop URI, which need not exist yet. Entry names are relative to it.

    Each instance tracks the entries that it created and refuses to delete any others.
    """

    def __init__(self, spark: SparkSession, uri: str):
        self._uri = str(uri).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._own: set[str] = set()

    def uri(self, name: str = "") -> str:
        return f"{self._uri}/{name}" if name else self._uri

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._path(name))

    def is_file(self, name: str = "") -> bool:
        return self._system.isFile(self._path(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the entries that match a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last result of `names` without fetching the others, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def make(self, name: str = "") -> None:
        self._system.mkdirs(self._path(name))

    def new_name(self, prefix: str) -> str:
        """Generate and track a unique name for an entry that the caller is about to write."""
        name = f"{prefix}-{uuid4().hex}"
        self._own.add(name)
        return name

    def rename(self, src: str, dst: str) -> None:
        if self.exists(dst) or not self._system.rename(
            self._path(src), self._path(dst)
        ):
            raise FileExistsError(f"cannot move {self.uri(src)} to {self.uri(dst)}")
        self._own.discard(src)

    def read_json(self, name: str) -> Any:
        stream = self._system.open(self._path(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, value: Any) -> None:
        """Create a JSON file atomically. Fails if the file already exists."""
        temp_name = self.new_name("_draft")
        stream = self._system.create(self._path(temp_name), False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)
        self._own.add(name)

    def remove(self, name: str) -> None:
        self._system.delete(self._disowned(name), True)

    def remove_at_exit(self, name: str) -> None:
        self._system.deleteOnExit(self._disowned(name))

    def _path(self, name: str):
        return self._path_class(self.uri(name))

    def _matches(self, pattern: str):
        return self._system.globStatus(self._path(pattern)) or []

    def _disowned(self, name: str):
        if name not in self._own:
            raise PermissionError(f"{self.uri(name)} wasn't made by this run and stays")
        self._own.remove(name)
        return self._path(name)
