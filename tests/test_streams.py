"""Test streaming queries on edge-case tables loaded incrementally, with restarts and batch replays between loads."""

import json
import os
import re
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabwinnow import limits
from tabwinnow.operators.columns import pack_features
from tabwinnow.operators.ranking import rank_features
from tabwinnow.queries import dataset, streams, streams_sql
from tabwinnow.session import read_with_settings
from tabwinnow.sources.lines import LineSource
from tabwinnow.sources.storage import Folder
from tabwinnow.sources.tables import TableSource
from tabwinnow.streaming import appending, summaries, upserts
from tabwinnow.streaming.appending import ROCKSDB_STATE_SETTINGS
from tabwinnow.streaming.pace import StreamTrigger
from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    rows_of,
    run_in_subprocess,
    run_sql,
    create_dataframe,
)


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a failure between writing a batch and committing it."""
    last_commit = max(
        output_dir.glob("checkpoint/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def in_deliveries(spark, odd_dir, tmp_path, monkeypatch):
    """Load a table in three batches, rerunning a streaming query against the same output after each one."""

    def run(query_fn, table_name: str):
        tables_dir = tmp_path / "tables"
        output_dir = tmp_path / "output"
        shutil.copytree(
            odd_dir, tables_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
        )
        (tables_dir / f"{table_name}.parquet").mkdir()
        input_table = pq.read_table(dataset.table_path(odd_dir, table_name))
        monkeypatch.setattr(streams, "fresh_path", lambda *_: str(output_dir))
        for batch_id in range(3):
            pq.write_table(
                input_table[batch_id::3],
                tables_dir / f"{table_name}.parquet/part-{batch_id}.parquet",
            )
            result_df = query_fn(spark, str(tables_dir))
            delete_last_commit(output_dir)
        return result_df.toArrow()

    return run


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_ingest", "pair_lines"),
        ("stream_normalize", "pair_lines"),
        ("stream_upsert_pairs", "residue_pairs"),
        ("stream_class_ratio", "residue_pairs"),
        ("stream_fitted_statistics", "residue_pairs"),
        ("stream_feature_ranking", "scaled_pairs"),
    ],
)
def test_incremental_loads_restarts_and_replays_do_not_change_result(
    in_deliveries, odd_dir, name, table
):
    assert_same_rows(
        in_deliveries(getattr(streams, name), table),
        run_sql(getattr(streams_sql, name.upper()), odd_dir),
    )


def test_negative_sampling_is_independent_of_batching(spark, in_deliveries, odd_dir):
    expected = streams.stream_balance(spark, odd_dir).toArrow()
    assert_same_rows(in_deliveries(streams.stream_balance, "residue_pairs"), expected)


def test_normalize_handles_dictionary_too_large_to_broadcast(
    spark, odd_dir, partitioned, monkeypatch
):
    monkeypatch.setattr("tabwinnow.operators.encoding.INLINE_CATEGORIES", 20)
    assert_same_rows(
        streams.stream_normalize(spark, odd_dir).toArrow(),
        run_sql(streams_sql.STREAM_NORMALIZE, odd_dir),
    )


def test_streaming_ranking_matches_batch_as_threshold_is_set_and_raised(
    spark, tmp_path
):
    source = TableSource(str(tmp_path / "rows"))
    output_dir = str(tmp_path / "output")
    columns = ["feature", "cut", "filled", "log_product", "rank"]
    no_threshold = (1, 0.9, 0.5, 0)
    first_threshold = (2, 0.1, 0.3, 1)
    same_threshold = (3, None, 0.8, 0)
    raised_threshold = (4, 0.5, 0.7, 1)
    query = None
    try:
        for row in (no_threshold, first_threshold, same_threshold, raised_threshold):
            create_dataframe(
                spark, [row], "row_id int, a double, b double, class int"
            ).write.parquet(source.path, "append")
            query = query or summaries.stream_ranking(
                spark, source, output_dir, pace=StreamTrigger(every="100 milliseconds")
            )
            query.processAllAvailable()
            input_df, layout = source.read(spark)
            expected_df = rank_features(pack_features(input_df, layout), layout).select(
                columns
            )
            published_df = summaries.read_published(
                spark, output_dir, "ranking"
            ).select(columns)
            assert_same_rows(published_df.toArrow(), expected_df.toArrow())
    finally:
        query.stop()


def test_raised_threshold_rereads_one_bin_of_unshuffled_values(
    spark, tmp_path, written_plans
):
    source = TableSource(str(tmp_path / "rows"))
    output_dir = tmp_path / "output"
    rng = np.random.default_rng(0)
    (tmp_path / "rows").mkdir()
    for batch_id, threshold in enumerate([0.2, 0.1, 0.51, 0.52, 0.75]):
        features = {name: np.append(threshold, rng.random(3000)) for name in "abc"}
        path = tmp_path / f"rows/{batch_id}.parquet"
        pq.write_table(
            pa.table({"row_id": range(3001), **features, "class": [1] + [0] * 3000}),
            path,
        )
        os.utime(path, (batch_id, batch_id))
    summaries.stream_ranking(
        spark, source, str(output_dir), pace=StreamTrigger(files_per_batch=1)
    ).awaitTermination()

    columns, (input_df, layout) = [
        "feature",
        "cut",
        "filled",
        "log_product",
        "rank",
    ], source.read(spark)
    published_df = summaries.read_published(spark, str(output_dir), "ranking").select(
        columns
    )
    assert_same_rows(
        published_df.toArrow(),
        rank_features(pack_features(input_df, layout), layout)
        .select(columns)
        .toArrow(),
    )
    assert (
        summaries.read_published(spark, str(output_dir), "bands").count()
        <= 3 * summaries.NUM_BINS
    )
    assert [
        ("Exchange" in plan) for name, plan in written_plans if name.startswith("batch")
    ] == [False] * 5
    assert {path.name for path in output_dir.glob("values/*/band=*")} == {
        f"band={bin_id}" for bin_id in range(24, 32)
    }


def test_ranking_does_not_spill_when_values_span_all_bins(spark, tmp_path):
    values = [
        0.001,
        None,
        NAN,
        -INF,
        -0.0,
        -1.0,
        0.7,
        0.7,
        *np.random.default_rng(0).uniform(0, 1.2, 5000),
    ]
    labels = [1, 1, 1, 0, 0, 0, None, 2] + [0] * 5000
    input_table = pa.table(
        {
            "row_id": np.arange(len(values)) // 2,
            "a": values,
            "b": values,
            "class": labels,
        }
    )
    pq.write_table(input_table, tmp_path / "rows.parquet")
    (tmp_path / "events").mkdir()
    run_in_subprocess("tests.eager_spilling", str(tmp_path), tmp_path)

    events = [
        json.loads(line)
        for log in tmp_path.glob("events/local-*")
        for line in log.read_text().splitlines()
    ]
    assert {
        event["Task Metrics"]["Disk Bytes Spilled"]
        for event in events
        if "Task Metrics" in event
    } == {0}
    assert (
        len(list(tmp_path.glob("output/values/batch0/band=*")))
        == summaries.NUM_BINS + 1
    )
    columns = ["feature", "cut", "filled", "log_product", "rank"]
    input_df, layout = TableSource(str(tmp_path / "rows.parquet")).read(spark)
    published_df = summaries.read_published(
        spark, str(tmp_path / "output"), "ranking"
    ).select(columns)
    assert_same_rows(
        published_df.toArrow(),
        rank_features(pack_features(input_df, layout), layout)
        .select(columns)
        .toArrow(),
    )


def test_upsert_shuffles_only_new_rows_and_deletes_superseded_parts(
    spark, tmp_path, written_plans, monkeypatch
):
    monkeypatch.setattr(upserts, "GRACE_BATCHES", 1)
    source = TableSource(str(tmp_path / "rows"))
    output_dir = tmp_path / "output"
    input_df = spark.range(90).selectExpr(
        "id AS row_id", "id % 7 AS pair", "id AS at", "0 AS class"
    )
    input_df.repartition(9).write.parquet(source.path)
    trigger = StreamTrigger(files_per_batch=1)
    upserts.stream_upsert(
        spark, source, "pair", "at", str(output_dir), buckets=3, pace=trigger
    ).awaitTermination()
    assert [plan.split("\n\n")[0].count("Exchange") for _, plan in written_plans] == [
        1
    ] * 9
    assert sorted(
        int(path.name.split("-")[1]) for path in output_dir.glob("parts/through-*")
    ) == [8, 9]
    assert spark.read.parquet(str(min(output_dir.glob("parts/through-*")))).count() == 7
    assert rows_of(upserts.read_upserted(spark, str(output_dir), ["at"])) == [
        (event_time,) for event_time in range(83, 90)
    ]


def write_pairs_batch(input_dir: Path, batch_id: int, pairs: np.ndarray) -> None:
    """Write a Parquet file without row IDs, with event times later than those of previous batches."""
    values = np.random.default_rng(batch_id).random(len(pairs))
    table = pa.table(
        {
            "pair": pairs,
            "at": batch_id + values,
            "value": values,
            "class": np.zeros(len(pairs), int),
        }
    )
    input_dir.mkdir(exist_ok=True)
    pq.write_table(table, input_dir / f"{batch_id}.parquet", row_group_size=1000)
    os.utime(input_dir / f"{batch_id}.parquet", (batch_id, batch_id))


def test_task_size_is_bounded_when_batches_and_parts_exceed_bucket_capacity(
    spark, configure, tmp_path
):
    configure({limits.TASK_BYTES.setting: 128 * limits.KIB})
    source = TableSource(str(tmp_path / "rows"))
    output_dir = tmp_path / "output"
    for batch_id, pairs in enumerate(
        [np.arange(20_000), np.arange(10_000, 30_000), np.arange(5), np.arange(3)]
    ):
        write_pairs_batch(tmp_path / "rows", batch_id, pairs)
    trigger = StreamTrigger(files_per_batch=1)
    upserts.stream_upsert(
        spark, source, "pair", "at", str(output_dir), buckets=2, pace=trigger
    ).awaitTermination()
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in output_dir.glob("parts/through-*/*.parquet")
        )
        < 4000
    )

    rows_by_pair = (
        pq.read_table(source.path).to_pandas().sort_values("at").groupby("pair")
    )
    expected = list(rows_by_pair["value"].agg(["last", "size"]).itertuples(name=None))
    assert (
        rows_of(
            upserts.read_upserted(
                spark, str(output_dir), ["pair", "value", "deliveries"]
            )
        )
        == expected
    )


def test_parts_written_by_multiple_tasks_per_bucket_are_compacted_by_bucket(
    spark, configure, tmp_path, written_plans
):
    source = TableSource(str(tmp_path / "rows"))
    output_dir = str(tmp_path / "output")
    for batch_id, task_bytes in enumerate([32 * limits.KIB, 32 * limits.MIB]):
        configure({limits.TASK_BYTES.setting: task_bytes})
        write_pairs_batch(tmp_path / "rows", batch_id, np.arange(5000))
        upserts.stream_upsert(
            spark, source, "pair", "at", output_dir, buckets=3
        ).awaitTermination()
    assert (
        len(list(Path(output_dir).glob("parts/through-*1/*.parquet"))) > 3
        and "Bucketed: true" in written_plans[1][1]
    )
    assert rows_of(
        upserts.read_upserted(spark, output_dir, ["pair", "deliveries"])
    ) == [(pair, 2) for pair in range(5000)]


def write_wide_batch(input_dir: Path, batch_id: int, num_rows: int) -> None:
    """Write synthetic wide rows with null and skewed keys, null and tied times, and the first five rows duplicated."""
    rng = np.random.default_rng(batch_id)

    def with_nulls(values: np.ndarray) -> pa.Array:
        return pa.array(values, mask=rng.random(num_rows) < 0.1)

    feature_names = [
        "shard",
        "place",
        "origin",
        "x.y",
        *(f"feature_{i}" for i in range(40)),
    ]
    columns = {
        "pair": with_nulls(rng.integers(-10, 40, num_rows).clip(0)),
        "row_id": 1000 * batch_id + np.arange(num_rows),
        "time": with_nulls(rng.integers(3, size=num_rows)),
        **{name: with_nulls(rng.random(num_rows)) for name in feature_names},
        "class": with_nulls(rng.integers(2, size=num_rows)),
    }
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.concat_tables([pa.table(columns), pa.table(columns)[:5]]),
        input_dir / f"{batch_id}.parquet",
    )
    os.utime(input_dir / f"{batch_id}.parquet", (batch_id, batch_id))


def get_latest_wide_rows(input_dir: Path) -> pa.Table:
    is_latest_expr = "row_number() OVER (PARTITION BY pair ORDER BY time DESC NULLS LAST, row_id DESC) = 1"
    count_expr = "count(*) OVER (PARTITION BY pair) AS deliveries"
    return run_sql(
        f"SELECT *, {count_expr} FROM '{input_dir}/*.parquet' QUALIFY {is_latest_expr}",
        input_dir.parent,
    )


@pytest.fixture
def upsert_wide(spark, tmp_path):
    """Upsert the files in ``rows`` into ``output``, one per micro-batch, and return the full table."""

    def run() -> pa.Table:
        source = TableSource(str(tmp_path / "rows"))
        output_dir = str(tmp_path / "output")
        trigger = StreamTrigger(files_per_batch=1)
        upserts.stream_upsert(
            spark, source, "pair", "time", output_dir, buckets=2, pace=trigger
        ).awaitTermination()
        return upserts.read_upserted(spark, output_dir).toArrow()

    return run


def test_wide_upsert_and_export_do_not_shuffle_sort_or_broadcast_features(
    spark, tmp_path, upsert_wide, written_plans
):
    for batch_id, num_rows in enumerate([0, 60, 60, 0, 60, 60]):
        write_wide_batch(tmp_path / "rows", batch_id, num_rows)
    shutil.copy(tmp_path / "rows/5.parquet", tmp_path / "rows/again.parquet")
    expected = get_latest_wide_rows(tmp_path / "rows")
    output_dir = str(tmp_path / "output")
    assert_same_rows(upsert_wide(), expected)
    for columns in (["pair", "class", "deliveries"], ["x.y", "place"]):
        assert_same_rows(
            upserts.read_upserted(spark, output_dir, columns).toArrow(),
            expected.select(columns),
        )
    exported_df = upserts.export_upserted(
        spark, output_dir, str(tmp_path / "export")
    ).tables["latest"]
    assert_same_rows(exported_df.toArrow(), expected.drop_columns("deliveries"))

    plans = "".join(plan for _, plan in written_plans)
    shuffle_and_sort_nodes = re.findall(r"\) (?:Exchange|Sort).*\nInput .*", plans)
    assert (
        shuffle_and_sort_nodes
        and not any("feature_" in node for node in shuffle_and_sort_nodes)
        and "Broadcast" not in plans
    )


def test_wide_compaction_drops_superseded_rows_and_merges_small_shards(
    tmp_path, upsert_wide, monkeypatch
):
    monkeypatch.setattr(upserts, "GRACE_BATCHES", 0)
    for batch_id, num_rows in enumerate([500, 500, 500, 10]):
        write_wide_batch(tmp_path / "rows", batch_id, num_rows)
    assert_same_rows(upsert_wide(), get_latest_wide_rows(tmp_path / "rows"))
    shard_row_counts = [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("output/parts/rows-*/*.parquet")
    ]
    assert sorted(shard_row_counts) == [15, 41, 41]


def test_failure_between_shard_and_part_writes_creates_no_duplicates(
    tmp_path, upsert_wide, monkeypatch
):
    original_write_table = Folder.write_table

    def fail_on_second_part(folder, name, *args, **kwargs):
        if name == "through-0000000002":
            raise OSError("stopped")
        return original_write_table(folder, name, *args, **kwargs)

    for batch_id in range(2):
        write_wide_batch(tmp_path / "rows", batch_id, 60)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Folder, "write_table", fail_on_second_part)
        upsert_wide()
    assert_same_rows(upsert_wide(), get_latest_wide_rows(tmp_path / "rows"))


def test_wide_table_created_without_shards_remains_unsharded(
    tmp_path, upsert_wide, monkeypatch
):
    write_wide_batch(tmp_path / "rows", 0, 60)
    with monkeypatch.context() as patch:
        patch.setattr(upserts, "WIDE_RATIO", 1000)
        upsert_wide()
    write_wide_batch(tmp_path / "rows", 1, 60)
    assert_same_rows(upsert_wide(), get_latest_wide_rows(tmp_path / "rows"))
    assert not list(tmp_path.glob("output/parts/rows-*"))


@pytest.mark.parametrize(("session_split", "most_rows"), [("1g", 3000), ("16k", 1000)])
def test_stream_limits_split_size_without_changing_session_config(
    spark, configure, tmp_path, session_split, most_rows
):
    configure({"spark.sql.files.maxPartitionBytes": session_split})
    for batch_id in range(2):
        write_pairs_batch(tmp_path / "rows", batch_id, np.zeros(20_000, int))
    original_conf = spark.conf.getAll
    partition_sizes = []
    stream_df, _ = TableSource(str(tmp_path / "rows")).stream(
        spark, 1, split_bytes=48 * limits.KIB
    )

    def record_partition_sizes(batch_df, _):
        counts_df = (
            batch_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes.extend(size for _, size in counts_df.collect())

    StreamTrigger().start(
        stream_df.writeStream.foreachBatch(record_partition_sizes),
        str(tmp_path / "output"),
    ).awaitTermination()
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) == most_rows
    assert stream_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_read_with_settings_inherits_session_config(spark):
    session, captured_conf = spark.newSession(), {}
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.executor.memory", "3g")
    session.conf.unset("spark.sql.legacy.setCommandRejectsSparkCoreConfs")
    session.conf.set("fs.example.region", "north")

    def read_files(reader_session):
        captured_conf.update(reader_session.conf.getAll)
        return reader_session.range(3)

    assert (
        read_with_settings(
            session, {"spark.sql.files.maxPartitionBytes": "99"}, read_files
        ).count()
        == 3
    )
    assert (
        captured_conf["fs.example.region"],
        captured_conf["spark.sql.files.maxPartitionBytes"],
    ) == ("north", "99")
    assert not session.catalog.listTables("global_temp")


def test_ingested_line_ids_are_independent_of_batching(spark, configure, tmp_path):
    (tmp_path / "in").mkdir()
    for name, line_ending in (("one", "\n"), ("two", "\r\n")):
        (tmp_path / f"in/{name}.dat").write_bytes(
            "".join(f'{n // 2},"a{line_ending}' for n in range(200)).encode()
        )

    def ingest(files_per_batch: int, size_limit: int) -> list[tuple]:
        configure(
            {
                "spark.sql.files.maxPartitionBytes": size_limit,
                "spark.sql.execution.arrow.maxRecordsPerBatch": size_limit,
            }
        )
        source = LineSource(str(tmp_path / "in"))
        output_dir = f"{tmp_path}/{size_limit}"
        trigger = StreamTrigger(None, files_per_batch)
        appending.stream_ingest(
            spark, source, "a int, class string", output_dir, pace=trigger
        ).awaitTermination()
        return rows_of(spark.read.parquet(f"{output_dir}/typed"))

    rows = ingest(1, 10**6)
    assert (
        rows == ingest(2, 70)
        and len({row[0] for row in rows}) == 400
        and {row[2] for row in rows} == {'"a'}
    )


def test_archived_lines_are_deduplicated_without_python_udfs(
    spark, odd_dir, tmp_path, capsys
):
    query = appending.stream_ingest(
        spark, dataset.pair_lines(odd_dir), "a int", str(tmp_path), state_partitions=2
    )
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("StreamingDeduplicate") == 2
        and "Arrow" not in plan
        and "Python" not in plan
    )


def test_upsert_preserves_all_columns_across_batches(spark, tmp_path):
    source = TableSource(str(tmp_path / "rows"))
    output_dir = str(tmp_path / "output")
    time_expr = "nullif(id % 10, 9) AS at"
    input_df = spark.range(70).selectExpr(
        "id AS row_id", "id % 3 AS pair", time_expr, "-id AS `x.y`", "0 AS class"
    )
    input_df.repartition(7).write.parquet(source.path)
    upserts.stream_upsert(
        spark, source, "pair", "at", output_dir, pace=StreamTrigger(files_per_batch=1)
    ).awaitTermination()
    expected = [(0, 48, 8, -48, 0, 24), (1, 58, 8, -58, 0, 23), (2, 68, 8, -68, 0, 23)]
    assert rows_of(upserts.read_upserted(spark, output_dir)) == expected
    exported_df = upserts.export_upserted(
        spark, output_dir, str(tmp_path / "export")
    ).tables["latest"]
    assert rows_of(exported_df) == [row[:-1] for row in expected]


def test_ingests_plain_text_files_without_changing_session_config(spark, tmp_path):
    original_conf = {key: spark.conf.get(key, None) for key in ROCKSDB_STATE_SETTINGS}
    (tmp_path / "in").mkdir()
    for name in ("one", "two"):
        (tmp_path / f"in/{name}.dat").write_text("1,negative\n\n?,positive\n")
        source = LineSource(str(tmp_path / "in"))
        output_dir = str(tmp_path / "out")
        appending.stream_ingest(
            spark, source, "a int, class string", output_dir
        ).awaitTermination()
    ingested_df = spark.read.parquet(str(tmp_path / "out/typed"))
    assert (
        rows_of(ingested_df.drop("line_id"))
        == [(None, "positive")] * 2 + [(1, "negative")] * 2
    )
    assert original_conf == {
        key: spark.conf.get(key, None) for key in ROCKSDB_STATE_SETTINGS
    }
