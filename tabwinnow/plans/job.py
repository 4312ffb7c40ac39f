"""Common base for batch jobs: an output directory that can be resumed but never overwritten.

The directory contains one Parquet table per stage, ``settings.json`` (written before the first stage), and
``report.json`` (written on completion). Rerunning an interrupted job reuses its completed stages. A rerun
is rejected if the settings or input have changed, or if the job has already finished.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tabwinnow.errors import OutputError
from tabwinnow.sources.storage import Folder, fingerprint_files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """The output tables of a finished job, read back from storage, and its report."""

    tables: dict[str, DataFrame]
    report: dict


@dataclass(frozen=True)
class Input:
    """Marks a job setting as an input path."""

    path: str


class Job:
    """A single job run. Settings with a ``path`` attribute are treated as inputs and fingerprinted."""

    def __init__(self, spark: SparkSession, output: str, name: str, **settings):
        self.folder = Folder(spark, output)
        fingerprints = {
            key: fingerprint_files(spark, source.path)
            for key, source in settings.items()
            if hasattr(source, "path")
        }
        self._settings = json.loads(
            json.dumps(
                {"job": name, **settings, "inputs": fingerprints}, default=asdict
            )
        )
        self._tables: dict[str, DataFrame] = {}
        saved_settings = self.folder.read_note("settings")
        self._resumed = self._begun = saved_settings is not None
        if self._resumed and self.folder.read_note("report") is not None:
            raise OutputError(f"{output} holds the output of a finished job")
        if self._resumed and saved_settings != self._settings:
            raise OutputError(
                f"{output} holds a stopped run with other settings or input: {saved_settings}"
            )

    def begin(self) -> None:
        """Reserve the output directory. Deferred until the first write so that invalid input leaves it reusable."""
        if not self._begun:
            self.folder.write_note("settings", self._settings)
            self._begun = True

    def stage(
        self, name: str, build: Callable[[], DataFrame], **write_options
    ) -> DataFrame:
        """Build, write and return the table ``name``, or reuse it if an interrupted run already completed it."""
        if self._resumed and self.folder.table_path(name):
            log.info("%s: reusing the finished table %s", self.folder.path, name)
            self._tables[name] = self.folder.read_table(name)
        else:
            df = build()
            self.begin()
            self._tables[name] = self.folder.write_table(name, df, **write_options)
            log.info("%s: stored the table %s", self.folder.path, name)
        return self._tables[name]

    def note(self, name: str, compute: Callable[[], dict]) -> dict:
        """Like :meth:`stage`, but for a small metadata dict stored as JSON."""
        metadata = self.folder.read_note(name) if self._resumed else None
        if metadata is None:
            metadata = compute()
            self.begin()
            self.folder.write_note(name, metadata)
        return metadata

    def finish(self, **report) -> JobResult:
        self.folder.write_note("report", report)
        log.info("%s: finished", self.folder.path)
        return JobResult(self._tables, report)
