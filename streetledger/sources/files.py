"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import json
import re
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

_RECORD_FILE = re.compile(r"([0-9]{8})\.json")
_WRITE_BYTES = 2**22


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed a record since this writer last read the log."""


def _record_name(version: int) -> str:
    return f"log/{version:08d}.json"


class Folder:
    """A directory on the cluster's file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()
        self._records_seen = 0

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _entries(self, name: str):
        return self._files.listStatus(self._locate(name)) if self.has(name) else []

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._files.exists(self._locate(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries(name))

    def size_of(self, name: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def new_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory and return its name."""
        name = f"{prefix}{uuid4().hex}"
        self._files.mkdirs(self._locate(name))
        self._made.add(name)
        return name

    def new_temporary_subfolder(self, prefix: str) -> str:
        """Create a subdirectory that is deleted when the application exits."""
        name = self.new_subfolder(prefix)
        self._files.deleteOnExit(self._locate(name))
        return name

    def discard(self, name: str) -> None:
        """Delete a subdirectory created by this instance, or a path inside one. Other paths are ignored."""
        if name.partition("/")[0] in self._made:
            self._files.delete(self._locate(name), True)

    def write(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._locate(name), False)
        try:
            for offset in range(0, len(content), _WRITE_BYTES):
                stream.write(content[offset : offset + _WRITE_BYTES])
        finally:
            stream.close()

    def last_record(self) -> tuple[int, dict[str, Any]]:
        """Return the version and content of the latest log record, or ``(0, {})`` if there is none.

        Other files in the log directory are ignored.
        """
        if not self._records_seen or self.has(_record_name(self._records_seen + 1)):
            matches = filter(None, map(_RECORD_FILE.fullmatch, self.names_in("log")))
            self._records_seen = max((int(match[1]) for match in matches), default=0)
        version = self._records_seen
        if not version:
            return 0, {}
        stream = self._files.open(self._locate(_record_name(version)))
        try:
            return version, json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add_record(self, version: int, record: dict[str, Any]) -> None:
        """Commit the next log record atomically by writing a temporary file and renaming it."""
        temp_name = f"draft-{uuid4().hex}.json"
        self.write(temp_name, json.dumps(record).encode())
        if version == 1:
            self._files.mkdirs(self._locate("log"))
        temp_path = self._locate(temp_name)
        target_path = self._locate(_record_name(version))
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise ConcurrentWriteError(f"{self.path} was changed by another writer")
        self._records_seen = version
