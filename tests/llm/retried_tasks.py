"""Runs in a subprocess, because enabling task retries requires a new session."""

from tabwinnow.llm import queries
from tabwinnow.session import build_session
from tests.helpers import assert_same_rows
from tests.llm.test_odd_corpora import OPERATORS
from tests.retried_tasks import fail_first_attempt


def main(sf_dir: str) -> None:
    settings = {
        "spark.master": "local[2,2]",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.enabled": "false",
    }
    spark = build_session(**settings)
    spark.sparkContext.setLogLevel("OFF")
    docs = queries.read_table(spark, sf_dir, "documents").filter("length(text) < 1200")
    for operator in OPERATORS.values():
        assert_same_rows(
            operator(fail_first_attempt(docs.repartition(2, "source"))).toArrow(),
            operator(docs).toArrow(),
        )
    assert queries.url_filter(spark, sf_dir).collect()
    spark.stop()
