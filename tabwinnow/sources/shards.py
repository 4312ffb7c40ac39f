"""Tables that support row lookup by address without being shuffled or sorted.

A shard is the file written by one task, and the table is bucketed by shard ID. A join on the row address (shard ID
and row index) therefore shuffles only the other side, and each task holds only the part that matches its own shard.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwinnow.functions import sql
from tabwinnow.sources.storage import BucketSpec, Folder

# Allow a bucketed join on a subset of the join keys. Must remain set while the plan executes.
COPARTITION_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Copying wide rows is cheaper when a batch fits in the CPU cache.
COPY_SETTINGS = {
    **COPARTITION_SETTINGS,
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


class ShardedTable:
    """The sharded table ``name`` in a folder, with the columns of ``schema`` plus two ``address`` columns."""

    def __init__(self, folder: Folder, name: str, schema: StructType):
        self.folder = folder
        self.name = name
        self.schema = schema
        self._shard, self._place = (
            sql.unique_name(column, schema.names) for column in ("shard", "place")
        )
        self.address = StructType().add(self._shard, "integer").add(self._place, "long")

    def write(self, rows: DataFrame) -> None:
        """Write each partition as one shard."""
        num_shards = max(1, rows.rdd.getNumPartitions())
        bucket_keys = sql.array(
            map(str, _find_bucket_keys(rows.sparkSession, num_shards))
        )
        shard_expr = f"nvl(get({bucket_keys}, spark_partition_id()), -spark_partition_id()) AS {self._shard}"
        single_file_options = {"maxRecordsPerFile": "0"}
        buckets = BucketSpec(num_shards, self._shard)
        self.folder.write_table(
            self.name,
            rows.selectExpr("*", shard_expr),
            options=single_file_options,
            buckets=buckets,
        )

    def read(self, bucketed: bool = False) -> DataFrame:
        """Read all rows, including their address columns."""
        stored_schema = StructType([*self.schema, self.address[self._shard]])
        if bucketed:
            df = self.folder.read_bucketed(
                self.name, stored_schema, self.folder.buckets_of(self.name)
            )
        else:
            df = self.folder.read_table(self.name, stored_schema)
        return df.withColumn(self._place, df.metadataColumn("_metadata").row_index)

    def complete(self, selected_df: DataFrame) -> DataFrame:
        """Join in the missing columns by row address. Under :data:`COPARTITION_SETTINGS` they are not shuffled."""
        is_copartitioned = all(
            self.folder.spark.conf.get(name) == value
            for name, value in COPARTITION_SETTINGS.items()
        )
        stored_df = self.read(is_copartitioned).drop(
            *(name for name in selected_df.columns if name not in self.address.names)
        )
        if not is_copartitioned:
            stored_df = stored_df.repartition(
                self.folder.buckets_of(self.name).count, *self.address.names
            )
        return stored_df.join(selected_df.hint("shuffle_hash"), self.address.names)

    def tasks_for(self, max_task_bytes: int) -> int:
        """Return the fewest tasks that split the shards evenly, with one shard or at most ``max_task_bytes`` each."""
        files_df = self.folder.spark.read.load(
            self.folder.finished_path(self.name), "binaryFile"
        )
        shards_per_task = max(
            1, max_task_bytes // files_df.selectExpr("nvl(max(length), 1)").first()[0]
        )
        return math.ceil(self.folder.buckets_of(self.name).count / shards_per_task)


def _find_bucket_keys(spark: SparkSession, num_buckets: int) -> list[int]:
    """Find integers that hash to distinct buckets. Partition IDs would collide and leave a third of them empty."""
    candidates_df = spark.range(0, 32 * num_buckets, numPartitions=1)
    hashed_df = candidates_df.selectExpr(
        "id", f"pmod(hash(INT(id)), {num_buckets}) AS bucket"
    )
    return [key for _, key in hashed_df.groupBy("bucket").min("id").collect()]
