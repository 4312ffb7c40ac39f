"""Contract tests shared by all corpus operators."""

import pytest
from pyspark.sql import functions as F

from tabwinnow.llm import pii, queries
from tabwinnow.llm.byte_bpe import Tokenizer, round_trip
from tabwinnow.llm.decontamination import find_leaks
from tabwinnow.llm.exact_dedup import find_copies
from tabwinnow.llm.jaccard_join import link_similar
from tabwinnow.llm.language_id import fit_language_model, identify_languages
from tabwinnow.llm.lm_scoring import fit_ngram_model, score_texts
from tabwinnow.llm.secret_scan import find_secrets
from tabwinnow.llm.span_tagger import TrainingConfig, fit_tagger
from tabwinnow.llm.token_counts import count_tokens
from tests.helpers import get_query_plan, run_in_subprocess
from tests.llm.corpora import create_corpus, sort_rows, with_clashing_columns

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string",
}

# The email address is synthetic test data.
EDGE_CASE_ROWS = [(1, "write to a@example.org", "en")] * 2 + [
    (1, "other", "de"),
    (None, None, None),
    (2, "", "en"),
]

OPERATORS = {
    "exact_dedup": find_copies,
    "jaccard_join": link_similar,
    "language_id": lambda docs: identify_languages(
        docs, fit_language_model(docs, iterations=1)
    ),
    "secret_scan": find_secrets,
    "token_counts": count_tokens,
    "lm_scoring": lambda docs: score_texts(docs, fit_ngram_model(docs)),
    "personal_data": lambda docs: pii.find_pii(
        docs,
        fit_tagger(pii.label_by_patterns(docs), pii.PII_KINDS, TrainingConfig(steps=5)),
    ),
    "byte_bpe": lambda docs: round_trip(docs, Tokenizer.read()),
    "decontamination": lambda docs: find_leaks(
        docs, docs.toDF("item_id", *docs.columns[1:])
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_with_nulls_duplicates_invalid_utf8_and_clashing_columns(
    spark, name
):
    invalid_utf8_df = spark.range(3, 4).select(
        "id", F.unhex(F.lit("61FF62")).cast("string"), F.lit("en")
    )
    docs = with_clashing_columns(
        create_corpus(spark, EDGE_CASE_ROWS, SCHEMAS["documents"]).union(
            invalid_utf8_df
        )
    )
    result_df = OPERATORS[name](docs)
    assert not any(
        node in get_query_plan(result_df)
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
    assert [row[0] for row in sort_rows(result_df)] == [1, 1, 1, 2, 3, None]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        create_corpus(spark, [], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", [*OPERATORS, "url_filter"])
def test_empty_tables_return_empty_results(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).collect() == []


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="'text'"):
        find_secrets(spark.range(1).toDF("doc_id"))


def test_results_unaffected_by_partitioning_task_retries_and_workers_without_library(
    data_dir, tmp_path
):
    run_in_subprocess("tests.llm.retried_tasks", str(data_dir / "sf0.001"), tmp_path)
