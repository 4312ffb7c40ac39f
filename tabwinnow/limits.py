"""Size thresholds at which operators switch from a small-data plan to a partitioned one.

Limits never affect results. Each can be set in the session config, for example with
``--conf spark.tabwinnow.broadcastBytes=134217728``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

KIB = 1 << 10
MIB = 1 << 20


@dataclass(frozen=True)
class ConfigLimit:
    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size of a dictionary, per-group table or point set that is broadcast to the executors.
BROADCAST_BYTES = ConfigLimit("spark.tabwinnow.broadcastBytes", 32 * MIB)

# Maximum amount of data that a single task sorts or searches at once.
TASK_BYTES = ConfigLimit("spark.tabwinnow.taskBytes", 32 * MIB)
