import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from tabwinnow.llm import queries
from tabwinnow.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tabwinnow.llm.lattice import Lattice, PieceTrie
from tests.llm.corpora import (
    collect_sorted_by_id,
    create_corpus,
    create_corpus_from_texts,
    generate_text,
    read_parquet_rows,
    sort_rows,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
PIECES = [b" ", b" a", b" ab", b"a", b"aba", b"b", b"ba", b"bbbb"]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_text(n, 80, "abcde"), "front") for n in range(5)]
    rows += [(n, generate_text(n, 80, "vwxyz"), "back") for n in range(5)]
    return fit_language_model(
        create_corpus(
            spark,
            [*rows, (None, None, "front"), (9, "", "back"), (9, "aa", None)],
            LABELLED_SCHEMA,
        )
    )


def segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def test_lattice_sums_over_all_segmentations():
    words = ["a", "abababa", "bbbbbbab", "ba"]
    counts = np.array([3, 1, 2, 5])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    log_likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word, count in zip(words, counts):
        paths = list(segmentations(b" " + word.encode()))
        path_probs = np.array([probabilities[path].prod(axis=0) for path in paths])
        log_likelihoods.append(np.log(path_probs.sum(axis=0)))
        for path, posterior in zip(paths, path_probs[:, 0] / path_probs[:, 0].sum()):
            np.add.at(expected_counts, path, count * posterior)

    trie = PieceTrie(PIECES)
    lattice = Lattice(trie, pa.array(words))
    weights = trie.weights(probabilities)
    np.testing.assert_allclose(lattice.log_likelihoods(weights), log_likelihoods)
    np.testing.assert_allclose(
        lattice.expected_counts(weights[:, 0], counts), expected_counts
    )


def test_lattice_scores_every_byte_of_long_word():
    trie = PieceTrie([b" ", b"a"])
    log_likelihood = Lattice(trie, pa.array(["a" * 100_000])).log_likelihoods(
        trie.weights(np.array([[0.5], [1e-8]]))
    )
    assert log_likelihood.item() == pytest.approx(
        math.log(0.5) + 100_000 * math.log(1e-8)
    )


def test_identifies_language_of_held_out_documents(spark, sf_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_parquet_rows(sf_dir)}
    rows = queries.language_id(spark, sf_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.99
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [zlib.crc32(str(n).encode()) % 4 == 2 for n in range(24)]
    rows = [
        (n, "xyz zyx", "hidden") if is_held_out else (n, "abc cba", "seen")
        for n, is_held_out in enumerate(held_out)
    ]
    create_corpus(spark, rows, LABELLED_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert set(
        collect_sorted_by_id(queries.language_id(spark, str(tmp_path)), "lang_pred")
    ) == {"seen"}


def test_predicts_from_full_text_and_marks_text_without_letters_undetermined(
    spark, model
):
    mixed_text = (
        f"{generate_text(20, 20_000, 'abcde')} {generate_text(21, 150_000, 'vwxyz')}"
    )
    predictions_df = identify_languages(
        create_corpus_from_texts(
            spark, [None, "", "12 + 3 \n", "BAD CAB", mixed_text, "z" * 300_000]
        ),
        model,
    )
    assert collect_sorted_by_id(predictions_df, "lang_pred") == [
        "und",
        "und",
        "und",
        "front",
        "back",
        "back",
    ]
    assert collect_sorted_by_id(predictions_df, "score") == pytest.approx(
        [0, 0, 0, 1, 1, 1]
    )


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    docs = create_corpus(
        spark, [(0, "the same", "second"), (1, "the same", "first")], LABELLED_SCHEMA
    )
    tied_model = fit_language_model(docs)
    assert sort_rows(identify_languages(docs, tied_model)) == [
        (0, "first", 0.5),
        (1, "first", 0.5),
    ]
    assert filter_by_language(docs, tied_model).isEmpty()


def test_filter_keeps_only_requested_languages(spark, model):
    docs = create_corpus_from_texts(spark, ["", "bad cab", "wyz", None, "42"])
    assert collect_sorted_by_id(filter_by_language(docs, model), "doc_id") == [1, 2]
    assert collect_sorted_by_id(
        filter_by_language(docs, model, wanted=["back"]), "doc_id"
    ) == [2]


def test_unlabelled_corpus_is_undetermined_and_filter_keeps_texts_with_letters(spark):
    docs = create_corpus(spark, [(0, "words", None), (1, "123", None)], LABELLED_SCHEMA)
    assert fit_language_model(docs) is None
    assert sort_rows(identify_languages(docs, None)) == [
        (0, "und", 0.0),
        (1, "und", 0.0),
    ]
    assert sort_rows(filter_by_language(docs, None)) == [(0, "words", None)]
