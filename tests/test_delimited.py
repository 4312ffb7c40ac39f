"""Tests for delimited text parsing. The malformed lines and extra fields are synthetic test data."""

import pyarrow.parquet as pq
import pytest

from tabwinnow import DataError
from tabwinnow.operators import audits
from tabwinnow.plans import loading
from tabwinnow.queries import dataset
from tabwinnow.sources import delimited
from tabwinnow.sources.lines import LINE_SCHEMA, LineSource
from tabwinnow.sources.names import NamesSource, append_label_if_missing
from tabwinnow.sources.quoted import CsvSource
from tests.helpers import assert_same_rows, rows_of, create_dataframe


def create_lines_df(spark, *lines: str):
    return create_dataframe(
        spark,
        [(line_id, "file", line) for line_id, line in enumerate(lines)],
        LINE_SCHEMA,
    )


def inferred_types(lines_df, names: list[str]) -> dict[str, str]:
    return {
        name: column.column_type
        for name, column in delimited.infer_columns(lines_df, names).items()
    }


def test_bounds_include_short_and_long_numbers_but_ignore_overflow(spark):
    lines_df = create_lines_df(spark, "3,-1234.5", "-2,1e999", "1234567,1e+9999", ",7")
    columns = delimited.infer_columns(lines_df, ["a", "b"], bounds=True)
    assert columns == {"a": ("int", -2, 1234567), "b": ("double", -1234.5, 7)}


def test_single_value_widens_inferred_type(spark):
    expected_types = {
        "2147483647": "int",
        "-2147483648": "int",
        "+0000000000000000000007": "int",
        "": "int",
        "2147483648": "bigint",
        "-9223372036854775808": "bigint",
        "9223372036854775808": "double",
        " 7": "double",
        "7.": "double",
        "-.5e-3 ": "double",
        "NaN": "string",
        "1d": "string",
        "7\n": "string",
        "2024-03-01": "string",
        " ": "string",
    }
    lines_df = create_lines_df(
        spark, *[",".join("1" for _ in expected_types)] * 3, ",".join(expected_types)
    )
    assert inferred_types(lines_df, list(expected_types)) == expected_types


def test_empty_column_is_inferred_as_string(spark):
    assert inferred_types(create_lines_df(spark, "1,", "2"), ["a", "b", "c"]) == {
        "a": "int",
        "b": "string",
        "c": "string",
    }
    assert rows_of(audits.describe_columns(create_lines_df(spark), ["a"])) == [
        (0, "a", 0, 0, "string")
    ]


def test_column_count_must_match_most_common_field_count(spark):
    lines_df = create_lines_df(
        spark,
        "1,2",
        "1,2",
        "1,2",
        "1",
        "1",
        "1,2,3",
        "1,2,3",
        "1,2,3,4",
        "1,2,3,4",
        *["  "] * 9,
    )
    delimited.infer_columns(lines_df, ["a", "b"], check_width=True)
    for names in (["a"], ["a", "b", "c"]):
        with pytest.raises(DataError, match="most lines have 2 fields"):
            delimited.infer_columns(lines_df, names, check_width=True)


def test_parse_lines_nulls_invalid_and_missing_fields_and_preserves_strings(spark):
    lines_df = create_lines_df(
        spark, '1,2.5, "x" ', "", "2147483648,?,é", "2147483647", " 1, 2 ,,surplus"
    )
    parsed_df = delimited.parse_lines(
        lines_df, {"a": "int", "b": "double", "c": "string"}
    )
    assert rows_of(parsed_df) == [
        (0, 1, 2.5, ' "x" '),
        (2, None, None, "é"),
        (3, 2147483647, None, None),
        (4, None, 2.0, None),
    ]


def test_clear_null_markers_matches_whole_fields_only(spark):
    cleaned_df = delimited.clear_null_markers(
        create_lines_df(spark, "?|?|a?|??| ?|?", "1|2"), "?", "|"
    )
    assert [row[2] for row in rows_of(cleaned_df)] == ["||a?|??| ?|", "1|2"]


def test_validate_lines_assigns_first_matching_status(spark):
    expected = {
        "1,positive,2": ("ok", None),
        "2147483647,negative,": ("ok", None),
        "  ": ("blank", None),
        "x,maybe": ("field_count", None),
        "1,negative,2,": ("field_count", None),
        "1.0,maybe,?": ("bad_number", "a"),
        "1,negative,?": ("bad_number", "b"),
        "1,Negative,2": ("bad_label", None),
        "1,,2": ("bad_label", None),
    }
    validated_df = delimited.validate_lines(
        create_lines_df(spark, *expected),
        {"a": "int", "class": "string", "b": "double"},
    )
    assert {
        row.line: (row.status, row.bad_column) for row in validated_df.collect()
    } == expected


@pytest.mark.parametrize("content", ["a, b, cat\n", "a,b,cat,class", "a,\tb,\r\ncat"])
def test_column_names_are_trimmed_and_end_with_label(spark, tmp_path, content):
    (tmp_path / "names.txt").write_text(content)
    assert append_label_if_missing(
        NamesSource(str(tmp_path / "names.txt")).read(spark), "class"
    ) == ["a", "b", "cat", "class"]


@pytest.mark.parametrize(
    ("names", "complaint"),
    [("a,,class", "empty"), ("a,A,class", "repeated"), ("a,b,c", "lack")],
)
def test_invalid_column_names_raise_data_error(spark, names, complaint):
    with pytest.raises(DataError, match=complaint):
        delimited.parse_named_lines(create_lines_df(spark, "1,2,3"), names.split(","))


def test_ingest_reads_text_files(spark, tmp_path):
    (tmp_path / "data").mkdir()
    (tmp_path / "data/one.dat").write_text("1,0.5,H,negative\n\n2,1e2,E,positive\n")
    (tmp_path / "data/two.dat").write_text("5000000000,,C\r\n")
    (tmp_path / "names.txt").write_text("a, b, cat\n")
    sources = LineSource(str(tmp_path / "data")), NamesSource(
        str(tmp_path / "names.txt")
    )
    loading.ingest(spark, *sources, str(tmp_path / "out"))
    output_df = spark.read.parquet(str(tmp_path / "out/typed"))
    assert (
        output_df.schema.simpleString()
        == "struct<line_id:bigint,a:bigint,b:double,cat:string,class:string>"
    )
    assert rows_of(output_df.drop("line_id")) == [
        (1, 0.5, "H", "negative"),
        (2, 100.0, "E", "positive"),
        (5000000000, None, "C", None),
    ]
    assert output_df.select("line_id").distinct().count() == 3


def test_load_delimited_preserves_header_column_names(spark, tmp_path):
    header = "mass.kda|melt temp|class|line_id|`odd`"
    (tmp_path / "data").mkdir()
    (tmp_path / "data/one.csv").write_text(f'{header}\n1|a, "b"|1|7|#\n  \n')
    (tmp_path / "data/two.csv").write_text(f"{header}\n2.5| c |x|8\n")
    typed_df = loading.load_delimited(
        spark, LineSource(str(tmp_path / "data")), str(tmp_path / "out")
    ).tables["typed"]
    assert typed_df.columns == ["line_id_", *header.split("|")]
    assert rows_of(typed_df.drop("line_id_")) == [
        (1.0, 'a, "b"', 1.0, 7, "#"),
        (2.5, " c ", None, 8, None),
    ]


def test_load_validated_routes_each_line_to_exactly_one_table(spark, tmp_path):
    lines_df = create_lines_df(spark, "1,positive", " x ,negative", "")
    lines_df.union(lines_df).write.parquet(str(tmp_path / "archive"))
    source = LineSource(str(tmp_path / "archive"), archived=True)
    tables = loading.load_validated(
        spark, source, "a int, class string", str(tmp_path / "out")
    ).tables
    assert rows_of(tables["typed"]) == [(0, "file", 1, "positive")]
    assert rows_of(tables["quarantine"]) == [
        (1, "file", " x ,negative", "bad_number", "a"),
        (2, "file", "", "blank", None),
    ]


def test_quoted_csv_is_imported_with_inferred_or_explicit_schema(spark, tmp_path):
    data_path = tmp_path / "data.csv"
    names_path = tmp_path / "names.txt"
    data_path.write_text('1,"x, y",negative\n2,z,positive\n')
    names_path.write_text("a, b")
    source = CsvSource(str(data_path))
    typed_df = loading.import_csv(
        spark, source, str(tmp_path / "out"), names=str(names_path)
    ).tables["typed"]
    assert typed_df.dtypes == [("a", "int"), ("b", "string"), ("class", "string")]
    assert rows_of(typed_df) == [(1, "x, y", "negative"), (2, "z", "positive")]
    assert source.read(spark, schema="a double, b string, c string").dtypes[0] == (
        "a",
        "double",
    )
    names_path.write_text("a")
    with pytest.raises(DataError, match="2 names, but most lines have 3 fields"):
        loading.import_csv(
            spark, source, str(tmp_path / "other"), names=str(names_path)
        )


def test_column_names_set_csv_column_count_when_first_line_is_short(spark, tmp_path):
    (tmp_path / "data.csv").write_text(
        '1\n2,"say ""x, y""",0.5\n3, b\\ ,1,surplus\n4,,\n5,c,2\n6,d,3\n'
    )
    typed_df = CsvSource(str(tmp_path / "data.csv")).read(spark, ["a", "misfit", "c.d"])
    assert typed_df.dtypes == [("a", "int"), ("misfit", "string"), ("c.d", "double")]
    assert rows_of(typed_df)[:4] == [
        (1, None, None),
        (2, 'say "x, y"', 0.5),
        (3, " b\\ ", 1.0),
        (4, None, None),
    ]


def test_csv_and_line_sources_parse_raw_pair_lines_identically(spark, sf_dir, tmp_path):
    lines = sorted(
        pq.read_table(dataset.table_path(sf_dir, "pair_lines"))["line"].to_pylist(),
        key=len,
    )
    (tmp_path / "pairs.csv").write_text("\n".join(lines), encoding="utf-8")
    path = str(tmp_path / "pairs.csv")
    names = dataset.column_names(sf_dir).read(spark)
    expected_df = delimited.parse_named_lines(
        LineSource(path).read(spark), names
    ).table.drop("line_id")
    assert len(names) == 121 and next(filter(str.strip, lines)).count(",") < 120
    assert_same_rows(
        CsvSource(path).read(spark, names).toArrow(), expected_df.toArrow()
    )


@pytest.mark.parametrize("split_bytes", [50, 777, 10**8])
def test_line_ids_are_sequential_regardless_of_split_size(
    spark, configure, tmp_path, split_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    lines = ["same" if n % 3 else "é" * (n % 40 + 1) for n in range(90)]
    for name, file_lines, line_ending in (
        ("a", lines[:60], "\r\n"),
        ("b", lines[60:], "\n"),
    ):
        (tmp_path / f"{name}.dat").write_bytes(
            line_ending.join(["header", *file_lines]).encode()
        )
    source = LineSource(str(tmp_path))
    assert rows_of(source.read_headed(spark)[1].drop("file_name")) == list(
        enumerate(lines)
    )
    assert rows_of(source.read(spark).filter("line = 'header'").select("line_id")) == [
        (0,),
        (61,),
    ]


def test_lines_are_validated_once_for_both_tables(spark, tmp_path, written_plans):
    create_lines_df(spark, "1,positive", "x,negative").write.parquet(
        str(tmp_path / "archive")
    )
    source = LineSource(str(tmp_path / "archive"), archived=True)
    loading.load_validated(spark, source, "a int, class string", str(tmp_path / "out"))
    assert [
        name for name, plan in written_plans if "RLIKE" in plan or "Exchange" in plan
    ] == ["checked"]
