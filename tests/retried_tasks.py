"""Task retry checks. Run in a subprocess because retries can only be enabled on a new Spark session."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from tabwinnow import limits
from tabwinnow.queries import prototypes, weighting
from tabwinnow.session import build_session
from tabwinnow.sources.storage import Folder
from tabwinnow.sources.workspace import fresh_path
from tests.helpers import assert_same_rows


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the rows unchanged, failing each task's first attempt after it emits all of its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test: the executor is gone")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def main(sf_dir: str) -> None:
    settings = {
        "spark.master": "local[2,2]",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.enabled": "false",
        limits.BROADCAST_BYTES.setting: "0",
        limits.TASK_BYTES.setting: "4096",
    }
    spark = build_session(**settings)
    spark.sparkContext.setLogLevel("OFF")
    for query in (
        weighting.search_weights,
        prototypes.select_prototypes_rmhc,
        prototypes.knn_classify,
    ):
        result_df = query(spark, sf_dir)
        retried_df = Folder(spark, fresh_path(spark, "retried")).write_table(
            "result", fail_first_attempt(result_df)
        )
        assert_same_rows(retried_df.toArrow(), result_df.toArrow())
    spark.stop()
