"""Runs in a subprocess, because enabling the event log and forcing small sorts to spill require a new session."""

from tabwinnow.session import build_session
from tabwinnow.sources.tables import TableSource
from tabwinnow.streaming.summaries import stream_ranking


def main(work_dir: str) -> None:
    settings = {
        "spark.master": "local[2]",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.enabled": "false",
        "spark.checkpoint.dir": f"{work_dir}/shared",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": f"{work_dir}/events",
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.shuffle.spill.numElementsForceSpillThreshold": "1000",
    }
    spark = build_session(**settings)
    spark.sparkContext.setLogLevel("OFF")
    stream_ranking(
        spark, TableSource(f"{work_dir}/rows.parquet"), f"{work_dir}/output"
    ).awaitTermination()
    spark.stop()
