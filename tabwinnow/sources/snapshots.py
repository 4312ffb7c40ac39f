"""Versioned snapshots of state that changes over time, each stored in its own folder."""

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwinnow.sources.storage import Folder, RunFolder

# Retain a few older snapshots so that readers that have just opened one can finish.
KEPT_SNAPSHOTS = 5


@dataclass(frozen=True)
class Snapshot:
    number: int
    folder: Folder
    facts: dict
    schemas: dict

    def table(self, name: str) -> DataFrame:
        return self.folder.read_table(name, StructType.fromJson(self.schemas[name]))


class SnapshotStore:
    """A single-writer snapshot store. A snapshot is committed once its metadata file, written last, exists."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self.latest = self.find()
        self._made: deque[RunFolder] = deque()

    def current(self) -> Snapshot:
        """Return the latest snapshot, or raise ``FileNotFoundError`` if there is none."""
        if self.latest is None:
            raise FileNotFoundError(f"{self.folder.path} holds no finished snapshot")
        return self.latest

    def add(self, tables: Mapping[str, DataFrame], **facts) -> Snapshot:
        """Commit the next snapshot, and delete this run's oldest one if the retention limit is exceeded."""
        number = self.latest.number + 1 if self.latest else 0
        folder = RunFolder(self.folder, _snapshot_prefix(number))
        for name, df in tables.items():
            folder.write_table(name, df)
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        folder.write_note(
            "snapshot", {"number": number, "facts": facts, "schemas": schemas}
        )
        self.latest = Snapshot(number, folder, facts, schemas)
        self._made.append(folder)
        if len(self._made) > KEPT_SNAPSHOTS:
            self._made.popleft().discard()
        return self.latest

    def find(self, number: int | None = None) -> Snapshot | None:
        """Return the committed snapshot with the given number (the latest by default), or None if there is none."""
        prefix = "" if number is None else _snapshot_prefix(number)
        for name in reversed(self.folder.names()):
            if name.startswith(prefix):
                folder = self.folder.subfolder(name)
                if metadata := folder.read_note("snapshot"):
                    return Snapshot(folder=folder, **metadata)
        return None


def _snapshot_prefix(number: int) -> str:
    return f"{number:010d}"
