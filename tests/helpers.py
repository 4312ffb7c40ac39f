"""Test helpers for building DataFrames, comparing results, and checking random samples and query plans."""

import io
import math
import os
import subprocess
import sys
from contextlib import redirect_stdout
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tabwinnow
from tabwinnow.functions import sql

NAN, INF = math.nan, math.inf


def create_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def rows_of(table: DataFrame, *order: str) -> list[tuple]:
    """Collect rows as tuples, sorted by the given columns (the first column by default)."""
    return [
        tuple(row)
        for row in table.orderBy(*(order or [sql.quote(table.columns[0])])).collect()
    ]


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB, with a view for each Parquet file in ``data_dir``."""
    import duckdb

    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(query))


def _sort_key(value):
    if isinstance(value, list):
        return (3, [_sort_key(item) for item in value])
    if value is None or value != value:
        return (int(value is None), 0)
    return (2, float(f"{value:.7g}") if isinstance(value, float) else value)


def _values_match(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and (
            left == right or all(map(_values_match, left, right))
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            left != left and right != right
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same columns and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)

    def to_sorted_rows(table: pa.Table) -> list[list]:
        rows = map(list, zip(*(column.to_pylist() for column in table.columns)))
        return sorted(
            rows,
            key=lambda row: _sort_key(
                [value for value in row[:16] if not isinstance(value, list)]
            ),
        )

    for left, right in zip(to_sorted_rows(actual), to_sorted_rows(expected)):
        assert _values_match(left, right), f"{left} != {right}"


def assert_uniform(samples) -> None:
    """Assert that the samples lie in [0, 1] and their empirical CDF is within 4 / sqrt(n) of the uniform CDF."""
    samples = np.sort(np.asarray(samples, float).ravel())
    assert 0 <= samples[0] and samples[-1] <= 1
    assert np.abs(
        samples - (np.arange(len(samples)) + 0.5) / len(samples)
    ).max() < 4 / math.sqrt(len(samples))


def assert_count_near_expected(count: int, expected: float) -> None:
    """Assert that a count of independent events is within six standard deviations of its expected value."""
    assert abs(count - expected) <= 6 * math.sqrt(expected) + 1


def get_query_plan(table: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        table.explain("formatted")
    return stdout.getvalue()


def run_in_subprocess(module: str, argument: str, work_dir: Path) -> None:
    """Call a module's ``main`` in a subprocess whose Python workers cannot import the library."""
    root = Path(tabwinnow.__file__).resolve().parents[1]
    program = f"import sys; sys.path.append({str(root)!r}); from {module} import main; main(sys.argv[1])"
    paths = (
        Path(path).resolve()
        for path in os.environ.get("PYTHONPATH", "").split(os.pathsep)
        if path
    )
    environment = os.environ | {
        "PYTHONPATH": os.pathsep.join(str(path) for path in paths if path != root)
    }
    command = [sys.executable, "-c", program, argument]
    result = subprocess.run(
        command,
        cwd=work_dir,
        env=environment,
        capture_output=True,
        text=True,
        timeout=900,
    )
    assert result.returncode == 0, result.stderr[-3000:]


def read_feature_matrix(
    path: str,
) -> tuple[dict[str, np.ndarray], list[str], np.ndarray]:
    """Read a scaled table's non-feature columns, feature names and feature matrix (NaN where null or infinite)."""
    pdf = pq.read_table(path).to_pandas()
    non_feature_columns = {
        name: pdf.pop(name).to_numpy()
        for name in ("row_id", "protein_id", "class")
        if name in pdf
    }
    values = pdf.to_numpy(float)
    return (
        non_feature_columns,
        list(pdf.columns),
        np.where(np.isfinite(values), values, np.nan),
    )
