"""Folders of Parquet tables on any file system that Spark can access.

Existing data is never overwritten. A table is written to a hidden staging path, renamed and only then
committed with a success marker, so later runs never mistake an interrupted write for a result.
"""

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count, islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwinnow.errors import OutputError
from tabwinnow.functions import sql
from tabwinnow.session import CODEGEN_SETTINGS, with_default_settings

log = logging.getLogger(__name__)

MAX_LISTED_FILES = 256
SUCCESS_MARKER = "_SUCCESS"
BUCKET_METADATA_FILE = "_buckets"
SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _get_file_system(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` for a path, and the Hadoop ``Path`` class."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    return (
        hadoop_path(path).getFileSystem(spark._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_file_system(spark, path)
    return fs.isFile(hadoop_path(path))


def get_capped_size(spark: SparkSession, path: str, max_bytes: int) -> int:
    """Return the total size of a path or glob, or ``max_bytes`` as soon as that size or the file limit is reached."""
    fs, hadoop_path = _get_file_system(spark, path)

    def iter_file_sizes() -> Iterator[int]:
        for match in fs.globStatus(hadoop_path(path)) or []:
            stack = [match]
            while stack:
                entry = stack.pop()
                if entry.isDirectory():
                    stack += islice(fs.listStatus(entry.getPath()), MAX_LISTED_FILES)
                else:
                    yield entry.getLen()

    total_bytes = 0
    for file_count, size in enumerate(iter_file_sizes(), start=1):
        total_bytes += size
        if total_bytes >= max_bytes or file_count == MAX_LISTED_FILES:
            return max_bytes
    return total_bytes


def fingerprint_files(spark: SparkSession, path: str) -> dict:
    """Count the ``files`` and ``bytes`` under a path or glob, with a ``digest`` of the paths, sizes and mtimes.

    Spark lists the files, in parallel if there are many, without reading their contents.
    """
    fs, hadoop_path = _get_file_system(spark, path)
    if fs.isFile(hadoop_path(path)):
        status = fs.getFileStatus(hadoop_path(path))
        return {
            "files": 1,
            "bytes": status.getLen(),
            "digest": status.getModificationTime(),
        }
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    digest_expr = "bit_xor(xxhash64(path, length, modificationTime)) AS digest"
    return (
        files_df.selectExpr(
            "count(*) AS files", "nvl(sum(length), 0) AS bytes", digest_expr
        )
        .collect()[0]
        .asDict()
    )


class BucketSpec(NamedTuple):
    """A table's bucket count and bucketing column. Grouping by that column needs no shuffle."""

    count: int
    column: str


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a name for an external table that is dropped on exit. Spark supports bucketing only via the catalog."""
    name = f"tabwinnow_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class Folder:
    """A folder of named tables and small JSON metadata files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files, self._hadoop_path = _get_file_system(spark, self.path)
        self._written: dict[str, str] = {}

    def subfolder(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of all non-hidden entries."""
        if not self._exists(self.path):
            return []
        entries = self._files.listStatus(self._hadoop_path(self.path))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def table_path(self, name: str) -> str | None:
        """Return the table's path, or None if it is not committed."""
        path, is_committed = self._locate(name)
        return path if is_committed else None

    def finished_path(self, name: str) -> str:
        """Return the table's path, or raise ``FileNotFoundError`` if it is not committed."""
        path = self.table_path(name)
        if path is None:
            raise FileNotFoundError(f"{self.path} holds no finished table {name!r}")
        return path

    def read_table(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a committed table. Passing a full or partial schema avoids a schema inference job."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.finished_path(name))

    def read_bucketed(
        self, name: str, schema: StructType, buckets: BucketSpec
    ) -> DataFrame:
        """Read a committed table that was written with the given bucket spec."""
        bucket_clause = (
            f"CLUSTERED BY ({sql.quote(buckets.column)}) INTO {buckets.count} BUCKETS"
        )
        table_ddl = f"({schema.toNullable().toDDL()}) USING parquet {bucket_clause}"
        location = sql.text(self._qualified(self.finished_path(name)))
        with _temporary_table_name(self.spark) as temp_table:
            self.spark.sql(f"CREATE TABLE {temp_table} {table_ddl} LOCATION {location}")
            return self.spark.table(temp_table)

    def buckets_of(self, name: str) -> BucketSpec:
        """Return the bucket spec that a committed table was written with."""
        return BucketSpec(
            **Folder(self.spark, self.finished_path(name)).read_note(
                BUCKET_METADATA_FILE
            )
        )

    def partition_paths(self, partition: str, name: str | None = None) -> list[str]:
        """Return the existing paths of a partition such as ``day=3`` in one committed table, or in all by default."""
        table_glob = self.finished_path(name) if name else f"{self.path}/[^_]*"

        def find_tables_with(entry: str) -> set[str]:
            matches = (
                self._files.globStatus(self._hadoop_path(f"{table_glob}/{entry}")) or []
            )
            return {status.getPath().getParent().toString() for status in matches}

        return [
            f"{path}/{partition}"
            for path in sorted(
                find_tables_with(partition) & find_tables_with(SUCCESS_MARKER)
            )
        ]

    def discard_written(self, name: str | None = None, partition: str = "") -> None:
        """Delete one or, by default, all of the tables this instance wrote, or only the given partition of each."""
        for table_name in [
            table_name for table_name in self._written if name in (None, table_name)
        ]:
            self._files.delete(
                self._hadoop_path(f"{self._written[table_name]}/{partition}"), True
            )
            if not partition:
                del self._written[table_name]

    def write_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Write and commit a table, and return a DataFrame that reads it back."""
        path, is_committed = self._locate(name)
        if is_committed:
            raise OutputError(f"{path} already holds a finished table")
        writer = df.write.options(
            **{SUCCESS_MARKER_SETTING: "false", **(options or {})}
        )
        staging_path = self._draft_path()
        try:
            with with_default_settings(df.sparkSession, CODEGEN_SETTINGS):
                if buckets:
                    with _temporary_table_name(df.sparkSession) as temp_table:
                        writer.bucketBy(*buckets).saveAsTable(
                            temp_table, "parquet", path=self._qualified(staging_path)
                        )
                    Folder(self.spark, staging_path).write_note(
                        BUCKET_METADATA_FILE, buckets._asdict()
                    )
                else:
                    writer.parquet(staging_path, partitionBy=list(partition_by) or None)
            self._publish(staging_path, path)
        except Exception:
            self._files.delete(self._hadoop_path(staging_path), True)
            raise
        self._files.createNewFile(self._hadoop_path(f"{path}/{SUCCESS_MARKER}"))
        self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def read_note(self, name: str) -> dict | None:
        path = f"{self.path}/{name}.json"
        if not self._exists(path):
            return None
        stream = self._files.open(self._hadoop_path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_note(self, name: str, content: Mapping) -> None:
        staging_path = self._draft_path()
        stream = self._files.create(self._hadoop_path(staging_path), False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        self._publish(staging_path, f"{self.path}/{name}.json")

    def _locate(self, name: str) -> tuple[str, bool]:
        """Return a table's path and whether it is committed.

        A folder without a success marker, such as one left by an interrupted rename on an object store, is
        neither read nor deleted. The table uses the next name instead: ``name-2``, then ``name-3``.
        """
        for attempt in count(1):
            path = (
                f"{self.path}/{name}"
                if attempt == 1
                else f"{self.path}/{name}-{attempt}"
            )
            if not self._exists(path):
                return path, False
            if self._exists(f"{path}/{SUCCESS_MARKER}"):
                return path, True
            log.warning("%s is not a finished table and is passed over", path)

    def _exists(self, path: str) -> bool:
        return self._files.exists(self._hadoop_path(path))

    def _qualified(self, path: str) -> str:
        """Return the fully qualified path, since the catalog resolves relative paths against the warehouse."""
        return self._files.makeQualified(self._hadoop_path(path)).toString()

    def _draft_path(self) -> str:
        return f"{self.path}/_draft-{uuid.uuid4().hex}"

    def _publish(self, staging_path: str, path: str) -> None:
        if self._exists(path):
            raise OutputError(f"{path} exists already")
        if not self._files.rename(
            self._hadoop_path(staging_path), self._hadoop_path(path)
        ):
            raise OSError(f"could not rename {staging_path} to {path}")


class RunFolder(Folder):
    """A new, uniquely named folder. The current run owns it and can safely delete it."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        self._files.delete(self._hadoop_path(self.path), True)
