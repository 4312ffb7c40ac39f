"""Tests for batch job outputs, validation errors and restart behaviour."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from functools import partial

import pyarrow.parquet as pq
import pytest

from tabwinnow import DataError, Layout, OutputError, cli
from tabwinnow.functions.cells import CELL_TYPE, CELL_FIELDS
from tabwinnow.operators.ranking import rank_by_weight_product
from tabwinnow.plans import (
    end_to_end,
    models,
    normalizing,
    reduction,
    sampling,
    weighting,
)
from tabwinnow.queries import dataset
from tabwinnow.sources import snapshots
from tabwinnow.sources.lines import LineSource
from tabwinnow.sources.points import PointSource
from tabwinnow.sources.quoted import CsvSource
from tabwinnow.sources.storage import Folder
from tabwinnow.sources.tables import TableSource
from tests.helpers import NAN, get_query_plan, rows_of, create_dataframe


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopped_before(table: str, writes: int = 0):
    """Allow ``writes`` writes to ``table``, then inject a crash before the next one and assert that it is raised."""
    original_write = Folder.write_table
    remaining_writes = [writes]

    def write_or_crash(folder, name, *args, **kwargs):
        remaining_writes[0] -= name == table
        if remaining_writes[0] < 0:
            raise SimulatedCrash
        return original_write(folder, name, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "write_table", write_or_crash)
        yield


def write_table_source(table, tmp_path) -> TableSource:
    table.write.parquet(str(tmp_path / "input"))
    return TableSource(str(tmp_path / "input"))


def test_write_table_is_atomic_and_rejects_overwrite(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(Exception, match="lost"):
        folder.write_table(
            "numbers",
            spark.range(9).selectExpr("IF(id = 8, raise_error('lost'), id) AS id"),
        )
    assert folder.table_path("numbers") is None and folder.names() == []
    assert folder.write_table("numbers", spark.range(9)).count() == 9
    with pytest.raises(OutputError):
        folder.write_table("numbers", spark.range(1))


def test_retention_only_deletes_snapshots_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "KEPT_SNAPSHOTS", 1)
    snapshots.SnapshotStore(spark, str(tmp_path)).add({"rows": spark.range(1)})
    (tmp_path / "0000000009-unfinished").mkdir()
    current_store = snapshots.SnapshotStore(spark, str(tmp_path))
    for row_count in (2, 3):
        current_store.add({"rows": spark.range(row_count)})
    assert [int(name.split("-")[0]) for name in current_store.folder.names()] == [
        0,
        2,
        9,
    ]
    assert (
        snapshots.SnapshotStore(spark, str(tmp_path)).current().table("rows").count()
        == 3
    )


@pytest.mark.parametrize("stage", ["normalized", "weighted", "ranking"])
def test_resumed_job_matches_uninterrupted_run(spark, tiny, tmp_path, stage):
    source = write_table_source(tiny, tmp_path)
    output = tmp_path / "out"
    with stopped_before(stage):
        end_to_end.raw_to_ranking(spark, source, str(output))
    committed_files = set(output.glob("*/part-*"))
    with pytest.raises(OutputError, match="other settings"):
        end_to_end.raw_to_ranking(spark, source, str(output), seed=1)
    resumed = end_to_end.raw_to_ranking(spark, source, str(output))
    uninterrupted = end_to_end.raw_to_ranking(spark, source, str(tmp_path / "unbroken"))
    assert resumed.report == uninterrupted.report
    assert rows_of(resumed.tables["weighted"]) == rows_of(
        uninterrupted.tables["weighted"]
    )
    assert committed_files <= set(output.glob("*/part-*"))
    with pytest.raises(OutputError, match="finished"):
        end_to_end.raw_to_ranking(spark, source, str(output))


def test_resume_fails_when_rows_are_appended_to_input(spark, tiny, tmp_path):
    source = write_table_source(tiny, tmp_path)
    output = str(tmp_path / "out")
    with stopped_before("sample"):
        sampling.sample(spark, source, output)
    tiny.write.parquet(source.path, "append")
    with pytest.raises(OutputError, match="other settings or input"):
        sampling.sample(spark, source, output)


def test_resume_fails_when_files_matching_input_glob_change(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a|class\n1|1\n")
    source = LineSource(str(tmp_path / "*.csv"))
    output = str(tmp_path / "out")
    with stopped_before("weighted"):
        weighting.weigh_mixed_files(spark, source, output)
    (tmp_path / "one.csv").write_text("a|class\n2|1\n")
    with pytest.raises(OutputError, match="other settings or input"):
        weighting.weigh_mixed_files(spark, source, output)


def test_text_file_jobs_are_deterministic_across_split_sizes(
    spark, configure, sf_dir, tmp_path
):
    pairs, assays = (
        pq.read_table(f"{sf_dir}/{name}.parquet").to_pylist()
        for name in ("pair_lines", "mixed_lines")
    )
    headers, records = (
        [row["line"] for row in assays if (row["line_no"] > 0) == is_data]
        for is_data in (False, True)
    )
    (tmp_path / "pairs").write_text(
        "\n".join(row["line"] for row in pairs), encoding="utf-8"
    )
    (tmp_path / "assays").write_text(
        "\n".join([headers[0], *records]), encoding="utf-8"
    )

    def run_jobs(split_bytes: int) -> list:
        configure(
            {
                "spark.sql.files.maxPartitionBytes": split_bytes,
                "spark.sql.files.openCostInBytes": 1,
            }
        )
        pair_source = LineSource(str(tmp_path / "pairs"))
        names = dataset.column_names(sf_dir)
        reduced = end_to_end.raw_to_reduced_table(
            spark, pair_source, names, f"{tmp_path}/r{split_bytes}", missing="?"
        )
        mixed = weighting.weigh_mixed_files(
            spark, LineSource(str(tmp_path / "assays")), f"{tmp_path}/m{split_bytes}"
        )
        return list(
            map(
                rows_of,
                (
                    reduced.tables["balanced"],
                    reduced.tables["reduced"],
                    mixed.tables["weighted"],
                ),
            )
        )

    assert run_jobs(60_000) == run_jobs(10**8)


def test_normalize_files_splits_lines_only_for_typed_table(
    spark, sf_dir, tmp_path, written_plans
):
    normalizing.normalize_files(
        spark, dataset.pair_lines(sf_dir), dataset.column_names(sf_dir), str(tmp_path)
    )
    assert [(name, "split(" in plan) for name, plan in written_plans] == [
        ("typed", True),
        ("normalized", False),
    ]


def test_normalization_and_weighting_match_for_typed_table_and_csv(spark, tmp_path):
    (tmp_path / "assays.csv").write_text(
        'id,buffer,class,a.b\n1,"tris, 5%",1,7\n2,"tris, 5%",0,16\n3,water,x,2\n'
    )
    from_files = end_to_end.prepare_mixed(
        spark, CsvSource(str(tmp_path / "assays.csv")), f"{tmp_path}/files", key="id"
    )
    assert rows_of(from_files.tables["normalized"]) == [
        (1, 0.0, 1.0, 5 / 14),
        (2, 0.0, 0.0, 1.0),
        (3, 1.0, None, 0.0),
    ]
    assert (from_files.report["cut"], from_files.report["products"][0]["product"]) == (
        4,
        pytest.approx(4 / 7 / 4),
    )

    typed_path = f"{tmp_path}/files/typed"
    from_table = end_to_end.prepare_mixed(
        spark, CsvSource(typed_path), f"{tmp_path}/table", typed=True, key="id"
    )
    assert from_table.report == from_files.report
    weighted = weighting.weigh_mixed_table(
        spark,
        TableSource(typed_path, carry=("id",)),
        f"{tmp_path}/w",
        rule="sequential",
    )
    weights_df = weighted.tables["weighted"].selectExpr("id", "round(`a.b`.weight, 3)")
    assert rows_of(weights_df) == [(1, 0.571), (2, 0.25), (3, 1)]
    scaled = normalizing.normalize_table(
        spark, TableSource(typed_path, "id"), f"{tmp_path}/n", negative="0.0"
    )
    assert rows_of(scaled.tables["normalized"]) == [
        (1, 0.0, 1, 5 / 14),
        (2, 0.0, 0, 1.0),
        (3, 1.0, 1, 0.0),
    ]


def test_prepare_mixed_requires_positive_threshold(spark, tmp_path):
    (tmp_path / "assays.csv").write_text("a,class\n-1,-1\n5,0\n")
    with pytest.raises(DataError, match="no cut"):
        end_to_end.prepare_mixed(
            spark, CsvSource(str(tmp_path / "assays.csv")), str(tmp_path / "out")
        )


@pytest.mark.parametrize(
    ("training", "predicted"), [("class = 0", 0), ("class = 1", 1), ("false", 1)]
)
def test_missing_class_in_training_data_produces_constant_model(
    spark, tmp_path, training, predicted
):
    source = write_table_source(
        spark.range(8).selectExpr(
            "id AS row_id", "id / 8 AS a", "INT(id % 2) AS class"
        ),
        tmp_path,
    )
    holdout_filter = f"row_id < 4 OR NOT ({training})"
    result = models.train_classifier(
        spark, source, holdout_filter, str(tmp_path / "one")
    )
    assert result.report["constant"]
    assert {row.predicted for row in result.tables["predictions"].collect()} == {
        predicted
    }
    comparison = models.compare_feature_counts(
        spark, source, holdout_filter, str(tmp_path / "many"), counts=(1, 2)
    )
    assert comparison.report["constant"] and rows_of(comparison.tables["curve"]) == [
        (1, 0.5),
        (2, 0.5),
    ]


def test_start_search_initializes_bounds_to_unit_interval(spark, tmp_path):
    source = write_table_source(
        create_dataframe(
            spark, [(1, 0.5, 1), (2, None, 0)], "row_id int, a double, class int"
        ),
        tmp_path,
    )
    weighted_df = weighting.start_search(spark, source, str(tmp_path / "out")).tables[
        "weighted"
    ]
    non_null_cell, null_cell = (row[1] for row in rows_of(weighted_df))
    assert non_null_cell[1:] == (0.5, non_null_cell.weight * 0.5, 1, 0) and null_cell[
        1:
    ] == (None, None, 1, 0)


@pytest.mark.parametrize(
    "job", [weighting.start_search, partial(weighting.weigh_features, steps=0)]
)
def test_compressed_cell_size_is_close_to_entropy_bound(spark, tmp_path, job):
    row_count = 20_000
    df = spark.range(0, row_count, 1, 1).selectExpr(
        "id AS row_id", "pmod(hash(id), 50) / 51D AS Mass", "id % 2 AS class"
    )
    job(spark, write_table_source(df, tmp_path), str(tmp_path / "out"))
    bytes_per_cell = Counter()
    for path in tmp_path.glob("out/weighted/*.parquet"):
        for row_group in pq.read_metadata(path).to_dict()["row_groups"]:
            for column in row_group["columns"]:
                bytes_per_cell[column["path_in_schema"]] += (
                    column["total_compressed_size"] / row_count
                )
    max_bytes = {"weight": 7.7, "value": 1, "res": 7.7, "max": 0.05, "min": 0.05}
    assert all(
        0 < bytes_per_cell[f"Mass.{field}"] < max_bytes[field] for field in CELL_FIELDS
    ), bytes_per_cell


@pytest.mark.parametrize(("chosen", "used"), [(None, "4194304"), ("1000", "1000")])
def test_searches_use_small_arrow_batches_unless_overridden(
    spark, configure, tmp_path, monkeypatch, chosen, used
):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    batch_sizes = []
    original_write = Folder.write_table
    configure({config_key: used})
    if chosen is None:
        spark.conf.unset(config_key)

    def record_and_write(folder, name, table, *args, **kwargs):
        if "ArrowEvalPython" in get_query_plan(table):
            batch_sizes.append(spark.conf.get(config_key))
        return original_write(folder, name, table, *args, **kwargs)

    monkeypatch.setattr(Folder, "write_table", record_and_write)
    source = write_table_source(
        create_dataframe(
            spark, [(1, 0.5, 1), (2, 0.9, 0)], "row_id int, a double, class int"
        ),
        tmp_path,
    )
    weighting.weigh_mixed_table(spark, source, str(tmp_path / "mixed"), steps=3)
    weighted_df = weighting.weigh_features(
        spark, source, str(tmp_path / "scaled"), steps=3
    ).tables["weighted"]
    weighted_source = write_table_source(
        weighted_df.select("row_id", "a", "class"), tmp_path / "saved"
    )
    weighting.resume_search(
        spark, weighted_source, 0.5, str(tmp_path / "resumed"), steps=3
    )
    assert batch_sizes == [used] * 3 and spark.conf.get(config_key, None) == chosen


def test_resume_search_leaves_null_valued_cells_unchanged(spark, tmp_path):
    cells = [(0.9, 2.0, 1.8, 1.0, 0.0), (0.3, 0.25, 0.1, 1.0, 0.0)]
    cells += [None, (None, None, None, 1.0, 0.0), (0.5, None, 7.0, 0.2, 0.8)]
    rows = [(row_id, cell, 1) for row_id, cell in enumerate(cells)]
    source = write_table_source(
        create_dataframe(spark, rows, f"row_id int, a {CELL_TYPE}, class int"), tmp_path
    )
    weighted_df = weighting.resume_search(
        spark, source, 0.5, str(tmp_path / "out")
    ).tables["weighted"]
    assert rows_of(weighted_df)[2:] == rows[2:]
    products_df = rank_by_weight_product(weighted_df, Layout.of(weighted_df)).select(
        "weight_count", "product"
    )
    assert rows_of(products_df) == [(3, pytest.approx(0.25 * 1 * 0.5))]


def test_partially_written_table_is_neither_read_nor_deleted(spark, tiny, tmp_path):
    source = write_table_source(tiny, tmp_path)
    output = tmp_path / "out"
    with stopped_before("normalized"):
        end_to_end.raw_to_ranking(spark, source, str(output))
    # Simulate the partial output left by an interrupted copy.
    (output / "normalized").mkdir()
    (output / "normalized/part-0.parquet").write_text("cut off")
    assert (
        end_to_end.raw_to_ranking(spark, source, str(output))
        .tables["normalized"]
        .count()
        == 8
    )
    assert (output / "normalized/part-0.parquet").read_text() == "cut off"


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([(0.5, 0), (0.5, 2)], "class is missing"),
        ([(0.5, 1)], "class is missing"),
        ([(0.5, 0), (0.0, 1), (NAN, 1)], "no cut"),
    ],
)
def test_weighting_rejects_invalid_data_without_creating_output(
    spark, tmp_path, rows, complaint
):
    source = write_table_source(
        create_dataframe(spark, rows, "a double, class int"), tmp_path
    )
    with pytest.raises(DataError, match=complaint):
        weighting.weigh_features(spark, source, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("rule", ["sequential", "lagged"])
def test_ranking_matches_stored_cells_for_table_without_ids(spark, tmp_path, rule):
    names = ["a.b", "sum", "index"]
    feature_exprs = [
        "id % 7 / 7 AS `a.b`",
        "IF(id = 5, NULL, id % 4 / 4) AS sum",
        "0D AS index",
    ]
    source = write_table_source(
        spark.range(200).selectExpr(*feature_exprs, "INT(id % 5 = 0) AS class"),
        tmp_path,
    )
    result = weighting.weigh_features(
        spark, source, str(tmp_path / "out"), rule=rule, top=2
    )
    weighted_df = spark.read.parquet(str(tmp_path / "out/weighted"))
    assert weighted_df.columns == [
        "row_id",
        *names,
        "class",
        "weighted_sum",
        "value_sum",
        "gated_sum",
    ]
    assert tuple(weighted_df.schema["a.b"].dataType.names) == CELL_FIELDS
    rows = weighted_df.toArrow().to_pylist()
    assert (result.report["positives"], result.report["negatives"]) == (
        40,
        len(rows) - 40,
    )
    for row in rows:
        if row["sum"]["value"] is None:
            assert row["weighted_sum"] is row["value_sum"] is None
            assert (row["sum"]["weight"] is None) == (rule == "sequential")
        else:
            assert row["weighted_sum"] == pytest.approx(
                sum(row[name]["res"] for name in names)
            )
            assert row["gated_sum"] == pytest.approx(
                sum(row[name]["value"] for name in names) * row["class"]
            )
    products = {
        name: math.prod(row[name]["weight"] or 1 for row in rows) for name in names
    }
    expected = [
        (name, pytest.approx(products[name]))
        for name in sorted(names, key=products.get)[:2]
    ]
    assert [
        (entry["feature"], entry["product"]) for entry in result.report["selected"]
    ] == expected


def test_weigh_mixed_files_accepts_arbitrary_column_names(spark, tmp_path):
    header = "sum|cells|class|scores|line_id|originals|value_sum|a.b"
    (tmp_path / "assays.csv").write_text(
        f"{header}\n8|x|1|1|1|u|1|2\n0|x|0|9|1|u|1|1\n4|y|0|1|1||1|1\n"
    )
    source = LineSource(str(tmp_path / "assays.csv"))
    result = weighting.weigh_mixed_files(
        spark, source, str(tmp_path / "out"), rule="sequential", accumulate=False
    )
    first, _, last = result.tables["weighted"].orderBy("line_id_").toArrow().to_pylist()
    assert result.report["cut"] == 2
    assert (
        first["cells"]["original"],
        first["cells"]["value"],
        last["cells"]["value"],
    ) == ("x", 1, 0)
    assert first["sum"]["weight"] == pytest.approx(0.25)
    assert (first["scores_"]["value_sum"], first["scores_"]["final_score"]) == (
        14,
        pytest.approx(8),
    )
    assert last["scores_"]["final_score"] is None
    assert result.report["products"][0] == {
        "rank": 1,
        "feature": "sum",
        "product": pytest.approx(1 / 8),
        "log_product": pytest.approx(-math.log(8)),
    }


def test_search_resumes_from_latest_checkpoint(spark, odd_dir, tmp_path):
    source = dataset.weighted_pairs(odd_dir)

    def resume(name: str):
        return weighting.resume_search(
            spark, source, 0.5, str(tmp_path / name), save_every=50
        )

    with stopped_before("cells", writes=1):
        resume("stopped")
    [first_checkpoint] = (tmp_path / "stopped/progress").glob("*/snapshot.json")
    assert json.loads(first_checkpoint.read_text())["facts"] == {"steps_done": 50}
    with stopped_before("weighted"):
        resume("stopped")
    resumed = resume("stopped")
    uninterrupted = resume("unbroken")
    assert (
        50 < resumed.report["steps_done"] == uninterrupted.report["steps_done"] < 1000
    )
    # Compare reprs because saved cells may contain NaN, which is not equal to itself.
    assert repr(rows_of(resumed.tables["weighted"])) == repr(
        rows_of(uninterrupted.tables["weighted"])
    )
    assert resumed.tables["weighted"].schema == spark.read.parquet(source.path).schema


def test_split_by_class_supports_partition_pruning(spark, tiny, tmp_path):
    by_class_df = sampling.split_by_class(
        spark, write_table_source(tiny, tmp_path), str(tmp_path / "out")
    ).tables["by_class"]
    positives_df = spark.read.parquet(str(tmp_path / "out/by_class/class=1"))
    assert rows_of(positives_df) == [(1, 2.0, 10, "H"), (2, 10.0, 30, "E")]
    assert "PartitionFilters: [isnotnull(class" in get_query_plan(
        by_class_df.filter("class = 1")
    )


def test_vectors_feed_prototype_selection_and_both_jobs_report_dropped_rows(
    spark, tmp_path
):
    label_expr = "IF(id < 2, NULL, id % 2) AS class"
    df = spark.range(103).selectExpr(
        "id AS row_id", "id / 100 AS a", "nullif(id, 7) AS b", label_expr
    )
    vector_result = reduction.make_vectors(
        spark, write_table_source(df, tmp_path), str(tmp_path / "made")
    )
    assert vector_result.report == {"vectors": 100, "left_out": 3}
    source = PointSource(str(tmp_path / "made/vectors"), 2, key="row_id")
    prototype_result = reduction.select_prototypes(spark, source, str(tmp_path / "out"))
    assert prototype_result.report == {"used": 100, "left_out": 0, "buckets": 1}
    prototypes = rows_of(prototype_result.tables["prototypes"])
    vectors = rows_of(vector_result.tables["vectors"])
    assert len(prototypes) == 15 and all(point in vectors for point in prototypes)


def test_cli_runs_chained_jobs(spark, tiny, tmp_path, capsys):
    data_path, names_path, scaled_path = (
        str(tmp_path / name) for name in ("data", "names.txt", "scaled")
    )
    tiny.drop("row_id").write.csv(data_path)
    (tmp_path / "names.txt").write_text("a,b,cat,class\n")
    cli.main(["normalize-files", data_path, names_path, scaled_path])
    capsys.readouterr()
    weighting_args = [
        "weigh-features",
        f"{scaled_path}/normalized",
        str(tmp_path / "out"),
        "--top",
        "1",
    ]
    cli.main(weighting_args)
    report = json.loads(capsys.readouterr().out)
    assert report["cut"] == pytest.approx(5 / 6) and len(report["selected"]) == 1
    with pytest.raises(SystemExit, match="finished job"):
        cli.main(weighting_args)


@pytest.mark.parametrize(
    ("command", "sizes"),
    [
        (
            "check-files {pair_lines} {name_files} {out} --lines-archived --names-member features.txt",
            {"columns": 121},
        ),
        (
            "check-raw-table {residue_pairs} {out} --source-carry pair_id protein_id computed_at",
            {"profile": 120},
        ),
        (
            "check-scaled-table {scaled_pairs} {out} --source-carry protein_id",
            {"columns": 121, "cut": 1, "scores": 2},
        ),
        (
            "check-search {weighted_pairs} 0.5 {out}",
            {"cells": 8, "ranking": 8, "rules": 24},
        ),
        (
            "check-ranking {scaled_pairs} {out} --runs 2 --source-carry protein_id",
            {"cuts": 600, "samples": 240},
        ),
        ("check-points {labeled_points} 8 {probe_points} 8 {out}", {"recall": 4}),
        ("rank-features {wide_pairs} {out} --estimate", {"ranking": 631}),
        ("classify-points {probe_points} 9 {probe_points} 9 {out}", {"predictions": 0}),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_cli_writes_expected_report_tables(spark, data_dir, tmp_path, command, sizes):
    paths = {path.stem: path for path in (data_dir / "sf0.001").glob("*.parquet")}
    cli.main([arg.format(out=tmp_path, **paths) for arg in command.split()])
    assert {
        name: spark.read.parquet(str(tmp_path / name)).count() for name in sizes
    } == sizes


def test_cli_options_match_job_parameters():
    parse = cli.build_parser().parse_args
    parsed = parse(["balance", "in", "out", "--exact", "--source-carry", "a", "b"])
    assert (parsed.source_path, parsed.exact, parsed.source_carry, parsed.within) == (
        "in",
        True,
        ["a", "b"],
        None,
    )
    parsed = parse(
        ["tune-prototypes", "in", "8", "held", "8", "out", "--shares", "0.1", "0.2"]
    )
    assert (parsed.source_dimensions, parsed.shares) == (8, [0.1, 0.2])
