"""Trigger and state partition settings for starting streaming queries."""

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabwinnow.session import overriding


@dataclass(frozen=True)
class StreamTrigger:
    """A processing-time trigger if ``every`` is set to an interval such as ``1 minute``, otherwise ``availableNow``."""

    every: str | None = None
    files_per_batch: int = 1000

    def start(self, writer: DataStreamWriter, output: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{output}/checkpoint")
            .start()
        )


def with_state_partitions(
    spark: SparkSession, num_partitions: int | None
) -> AbstractContextManager:
    """Override the session's state partition count for queries that first start inside this context."""
    return overriding(
        spark,
        {"spark.sql.shuffle.partitions": str(num_partitions)} if num_partitions else {},
    )
