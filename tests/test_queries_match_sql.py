"""Compare each query that has reference SQL with that SQL's result, row by row."""

from importlib import import_module

import pytest

from tests.helpers import assert_same_rows, run_sql


def iter_queries_with_sql():
    for topic in (
        "loading",
        "normalizing",
        "sampling",
        "weighting",
        "ranking",
        "prototypes",
        "streams",
    ):
        query_module, sql_module = (
            import_module(f"tabwinnow.queries.{topic}{suffix}")
            for suffix in ("", "_sql")
        )
        for name, statement in vars(sql_module).items():
            if isinstance(statement, str) and statement.lstrip().startswith(
                ("WITH", "SELECT")
            ):
                yield pytest.param(
                    getattr(query_module, name.lower()), statement, id=name.lower()
                )


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize(("query", "statement"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, request, query, statement, tables):
    folder = request.getfixturevalue(tables)
    expected = run_sql(statement, folder)
    assert len(expected)
    assert_same_rows(query(spark, folder).toArrow(), expected)
