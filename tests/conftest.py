import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tabwinnow import limits
from tabwinnow.session import build_session, overriding
from tabwinnow.sources.storage import Folder
from tests.helpers import get_query_plan, create_dataframe
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tabwinnow-tests", **settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the protein contact tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(overriding(spark, settings))


@pytest.fixture
def partitioned(configure):
    """Force small test data to use the query plans meant for data too large to broadcast."""
    configure(
        {
            limits.BROADCAST_BYTES.setting: 0,
            limits.TASK_BYTES.setting: 2048,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(params=["broadcast", "partitioned"])
def either_plan(request):
    if request.param == "partitioned":
        request.getfixturevalue("partitioned")


@pytest.fixture
def written_plans(monkeypatch) -> list[tuple[str, str]]:
    """Capture the name and query plan of each table written during the test."""
    plans, original_write = [], Folder.write_table

    def record_and_write(folder, name, table, *args, **kwargs):
        plans.append((name, get_query_plan(table)))
        return original_write(folder, name, table, *args, **kwargs)

    monkeypatch.setattr(Folder, "write_table", record_and_write)
    return plans


@pytest.fixture(scope="session")
def odd_dir(data_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir / "sf0.001", folder)
    return str(folder)


@pytest.fixture(scope="session")
def tiny(spark):
    """Return a DataFrame of eight raw rows, small enough to verify results by hand."""
    rows = [
        (1, 2.0, 10, "H", "positive"),
        (2, 10.0, 30, "E", "positive"),
        (3, 6.0, 40, "H", "negative"),
        (4, 4.0, 20, "C", "negative"),
        (5, 10.0, 40, "H", "negative"),
        (6, 10.0, 50, "E", "negative"),
        (7, 2.0, 10, "C", "negative"),
        (8, 6.0, 30, "H", "negative"),
    ]
    return create_dataframe(
        spark, rows, "row_id bigint, a double, b int, cat string, class string"
    )
