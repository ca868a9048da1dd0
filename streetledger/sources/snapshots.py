"""Atomic replacement of a folder's contents.

Spark's overwrite mode deletes before it writes, so a failure loses the old data and a job can't
overwrite its own input. Here every write goes to a new subfolder and is then committed by adding a small
manifest that lists the active subfolders. Only one writer per folder is supported at a time.
"""

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from streetledger.sources.files import Folder

_PREFIX = "data-"


def write_of(part: str) -> str:
    """Return the name of the write that produced a part."""
    return part.partition("/")[0]


@dataclass(frozen=True)
class Snapshot:
    """One version of a folder: its retained parts, added parts and commit metadata (``notes``)."""

    number: int
    kept: list[str] = field(default_factory=list)
    added: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def parts(self) -> list[str]:
        """All active subfolders."""
        return self.kept + self.added

    @property
    def writes(self) -> list[str]:
        """The writes that produced the active parts, oldest first."""
        return list(dict.fromkeys(map(write_of, self.parts)))


class Snapshots:
    """The snapshot log of one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._retired: Collection[str] = ()

    def current(self) -> Snapshot:
        """Return the current snapshot, numbered 0 if nothing has been published."""
        version, manifest = self._folder.last_record()
        return Snapshot(version, **manifest)

    def paths(self, parts: Iterable[str]) -> list[str]:
        """Return the full paths of the given parts."""
        return [f"{self._folder.path}/{part}" for part in parts]

    def size_of(self, write_name: str) -> int:
        """Return the size of a write in bytes."""
        return self._folder.size_of(write_name)

    def publish(
        self,
        write_data: Callable[[str], None],
        should_retain: Callable[[str], bool] = lambda part: False,
        partitioned: bool = False,
        notes: dict[str, Any] | None = None,
    ) -> None:
        """Call ``write_data`` on a new path, then commit it with the existing parts that pass ``should_retain``.

        Each partition of a ``partitioned`` write is tracked as a separate part.
        """
        previous = self.current()
        write_name = self._folder.new_subfolder(_PREFIX)
        write_data(*self.paths([write_name]))
        retained_parts = list(filter(should_retain, previous.parts))
        added_parts = self._partitions(write_name) if partitioned else [write_name]
        self._folder.add_record(
            previous.number + 1,
            {"kept": retained_parts, "added": added_parts, "notes": notes or {}},
        )
        self._retire(set(previous.parts) - set(retained_parts))

    def unused_paths(self) -> list[str]:
        """List orphaned paths left by earlier runs, without deleting them."""
        write_names = [
            name for name in self._folder.names_in("") if name.startswith(_PREFIX)
        ]
        stored_parts = {
            part for name in write_names for part in self._partitions(name) or [name]
        }
        return (
            self.paths(sorted(stored_parts - set(self.current().parts)))
            if stored_parts
            else []
        )

    def _partitions(self, write_name: str) -> list[str]:
        return [
            f"{write_name}/{entry}"
            for entry in self._folder.names_in(write_name)
            if "=" in entry
        ]

    def _retire(self, parts: Collection[str]) -> None:
        """Defer deleting the files this run superseded until the next write, so that active readers can finish."""
        for part in self._retired:
            self._folder.discard(part)
        self._retired = parts
