import pytest

import corpus_pipeline
from tabwinnow.llm.byte_bpe import Tokenizer, decode
from tabwinnow.sources.storage import Folder
from tests.llm.corpora import (
    CLASHING_NAMES,
    create_corpus,
    generate_text,
    sort_rows,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
ITEM = generate_text(0, 40)
FIRST = generate_text(1, 200)
SECOND = generate_text(2, 200)
LONG = generate_text(3, 100_000)

ROWS = {
    "clean": (0, FIRST, "en", "a"),
    "repeated": (0, FIRST, "en", "a"),
    "respaced": (1, FIRST.replace(" ", "\n "), "en", None),
    "extended": (2, FIRST + " and more", None, "a"),
    "unnamed": (None, SECOND, "en", "b"),
    "long": (3, LONG, "en", "b"),
    "leaking": (4, f"{generate_text(4, 50)} {ITEM}", "en", "b"),
    "numbers": (5, "1 2 3", "en", "b"),
    "null": (6, None, None, None),
    "empty": (7, "", "en", "b"),
}
DROPPED_BY_STAGE = {
    "language_id": {"numbers", "null", "empty"},
    "exact_dedup": {"repeated", "respaced", "empty"},
    "jaccard_join": {"repeated", "respaced", "extended", "empty"},
    "decontamination": {"leaking"},
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    create_corpus(spark, ROWS.values(), DOCUMENT_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_corpus(spark, [(0, ITEM)], "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_drops_expected_rows_and_preserves_schema(
    spark, folder, name, stage
):
    docs = with_clashing_columns(create_corpus(spark, ROWS.values(), DOCUMENT_SCHEMA))
    filtered_df = stage(spark, docs, folder)
    assert filtered_df.dtypes == docs.dtypes
    assert sort_rows(filtered_df) == sort_rows(
        (*ROWS[case], *CLASHING_NAMES) for case in ROWS.keys() - DROPPED_BY_STAGE[name]
    )


def test_tokenization_is_lossless_for_all_rows(spark, folder):
    docs = with_clashing_columns(create_corpus(spark, ROWS.values(), DOCUMENT_SCHEMA))
    tokenized_df = corpus_pipeline.tokenize(spark, docs, folder).selectExpr(
        "doc_id", "n_tokens > 0", "lossless"
    )
    assert sort_rows(tokenized_df) == sort_rows(
        (doc_id, bool(text), True) for doc_id, text, *_ in ROWS.values()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, folder, name, stage):
    assert (
        stage(spark, create_corpus(spark, [], DOCUMENT_SCHEMA), folder).collect() == []
    )


def test_run_tokenizes_clean_documents_and_deletes_intermediate_outputs(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "shared_folder", lambda _: str(tmp_path))
    decoded_df = decode(corpus_pipeline.run(spark, folder), Tokenizer.read())
    assert dict(decoded_df.collect()) == {
        0: FIRST.encode(),
        None: SECOND.encode(),
        3: LONG.encode(),
    }
    assert (
        sum(name.startswith("corpus-") for name in Folder(spark, str(tmp_path)).names())
        == 1
    )


def test_interrupted_job_resumes_from_completed_stages(
    spark, folder, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise KeyboardInterrupt

    stages = dict(corpus_pipeline.STAGES)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("exact_dedup", stages["exact_dedup"]), ("byte_bpe", interrupt)],
    )
    with pytest.raises(KeyboardInterrupt):
        corpus_pipeline.run_resumable(spark, folder, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("exact_dedup", interrupt), ("byte_bpe", stages["byte_bpe"])],
    )
    assert corpus_pipeline.run_resumable(spark, folder, str(tmp_path)).report == {
        "exact_dedup": 7,
        "byte_bpe": 7,
    }
