"""Tests for job requirements that apply on a cluster but not in local mode."""

import uuid
from unittest.mock import Mock

import pytest

from tabwinnow.operators import neighbours, ranking, sampling
from tabwinnow.queries import dataset, weighting
from tabwinnow.session import with_default_settings
from tabwinnow.sources.storage import Folder
from tabwinnow.sources.workspace import fresh_path, scratch_folder, shared_folder
from tests.helpers import get_query_plan, run_in_subprocess


def mock_cluster_session(settings: dict) -> Mock:
    session = Mock()
    session.conf.get = settings.get
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_intermediate_data_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert fresh_path(session, "job").startswith("hdfs:///shared/job-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        fresh_path(mock_cluster_session({}), "job")


def test_scratch_folder_is_cleaned_up_on_failure(spark):
    prefix = uuid.uuid4().hex
    shared_dir = Folder(spark, shared_folder(spark))

    def count_scratch_folders() -> int:
        return sum(name.startswith(prefix) for name in shared_dir.names())

    with pytest.raises(KeyError), scratch_folder(spark, prefix) as scratch:
        assert (
            scratch.write_table("rows", spark.range(8)).count(),
            count_scratch_folders(),
        ) == (8, 1)
        raise KeyError
    assert count_scratch_folders() == 0


def test_session_settings_override_defaults(spark, configure):
    configure({"tabwinnow.test.given": "theirs"})
    with with_default_settings(
        spark, {"tabwinnow.test.given": "ours", "tabwinnow.test.open": "ours"}
    ):
        assert [
            spark.conf.get(f"tabwinnow.test.{name}") for name in ("given", "open")
        ] == ["theirs", "ours"]
    assert [
        spark.conf.get(f"tabwinnow.test.{name}", None) for name in ("given", "open")
    ] == ["theirs", None]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sf_dir):
    assert "ReadSchema: struct<class:int>" in get_query_plan(
        sampling.class_ratio(*dataset.scaled_pairs(sf_dir).read(spark))
    )
    assert "EqualTo(class,1)" in get_query_plan(weighting.cut_threshold(spark, sf_dir))
    ranking_plan = get_query_plan(
        ranking.rank_by_weight_product(*dataset.weighted_pairs(sf_dir).read(spark))
    )
    assert "ReadSchema: struct<separation:struct<weight:double>," in ranking_plan


def test_duplicate_vectors_are_limited_before_shuffle(spark, sf_dir):
    plan_tree = get_query_plan(
        neighbours.limit_duplicate_vectors(
            dataset.labeled_points(sf_dir).read(spark), 3
        )
    ).split("\n\n")[0]
    assert "WindowGroupLimit" in plan_tree.split("Exchange")[1]


def test_results_unaffected_by_task_retries_and_workers_without_library(
    data_dir, tmp_path
):
    run_in_subprocess("tests.retried_tasks", str(data_dir / "sf0.001"), tmp_path)
