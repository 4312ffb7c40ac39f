"""Tests for PII detection. All addresses, numbers and names are synthetic."""

import hashlib
import random
import re
import tracemalloc
from dataclasses import replace
from itertools import product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tabwinnow.llm import pii, queries
from tabwinnow.llm.lstm_crf import WRONG_TAG_BONUS, LstmCrf
from tabwinnow.llm.span_tagger import CORE, TrainingConfig, fit_tagger
from tests.llm.corpora import (
    collect_sorted_by_id,
    create_corpus,
    create_corpus_from_texts,
    generate_text,
    read_parquet_rows,
)

EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def plain_spans(text: str) -> list[tuple]:
    def extract_digits(candidate: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", candidate)))

    def passes_luhn(candidate: str) -> bool:
        doubled = (
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(extract_digits(candidate)))
        )
        return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda candidate: 13 <= len(extract_digits(candidate)) <= 19
            and passes_luhn(candidate),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def badge(rng: random.Random, num_groups: int = 2) -> str:
    return "ID" + "".join(f"#{rng.randrange(1000, 9999)}" for _ in range(num_groups))


@pytest.fixture(scope="module")
def tagger(spark):
    """Fit a tagger on two entity types that no regex covers: badge numbers and uppercase names."""
    rng = random.Random(0)
    rows = [(None, None), ("no spans", None)]
    for n in range(300):
        kind, entity = (
            ("badge", badge(rng, rng.randint(1, 12)))
            if n % 2
            else ("name", generate_text(-n, 2).upper())
        )
        prefix = f"{generate_text(n, rng.randrange(20))} in {rng.randrange(3000)} {generate_text(n + 300, 3)} "
        spans = [{"kind": kind, "start": len(prefix), "end": len(prefix + entity)}]
        rows.append(
            (
                f"{prefix}{entity} {generate_text(n + 600, rng.randrange(20))}".rstrip(),
                spans,
            )
        )
    return fit_tagger(
        create_corpus(spark, rows, EXAMPLE_SCHEMA),
        ["badge", "name"],
        TrainingConfig(steps=300),
    )


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    untrained = LstmCrf.untrained(rng.normal(size=(2, 4)), hidden=3, tags=3, random=rng)
    return LstmCrf(
        *(
            weight + rng.normal(0, 1, weight.shape)
            for weight in vars(untrained).values()
        )
    )


def path_scores(network: LstmCrf, scores: np.ndarray) -> dict[tuple, float]:
    paths = product(range(scores.shape[1]), repeat=len(scores))
    return {
        p: scores[range(len(p)), p].sum() + network.transitions[p[:-1], p[1:]].sum()
        for p in paths
    }


def test_viterbi_matches_brute_force(network):
    scores = np.random.default_rng(1).normal(0, 3, (5, 3, 40))
    totals = [path_scores(network, scores[:, :, sequence]) for sequence in range(40)]
    assert list(map(tuple, network.best_tags(scores).T)) == [
        max(score_by_path, key=score_by_path.get) for score_by_path in totals
    ]


@pytest.mark.parametrize("steps", [1, 2, 30])
def test_viterbi_prefilter_has_no_false_negatives(network, steps):
    rng = np.random.default_rng(steps)
    for _ in range(50):
        network.transitions[:] = rng.normal(0, 3, (3, 3))
        scores = rng.normal(0, 2, (steps, 3, 200))
        scores[:, 0] += np.linspace(0, 12, 200)
        assert not network.best_tags(scores)[:, ~network.may_be_tagged(scores)].any()


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(2)
    symbols = rng.integers(4, size=(4, 2))
    tags = rng.integers(3, size=(4, 2))

    def compute_loss() -> float:
        scores = network.scores(symbols) + WRONG_TAG_BONUS * (
            tags[:, None] != np.arange(3)[:, None]
        )
        totals = (path_scores(network, scores[:, :, sequence]) for sequence in range(2))
        return sum(
            np.logaddexp.reduce(list(score_by_path.values()))
            - score_by_path[tuple(gold_tags)]
            for score_by_path, gold_tags in zip(totals, tags.T)
        )

    for weight, gradient in zip(
        vars(network).values(), network.gradients(symbols, tags)
    ):
        delta = rng.normal(0, 1e-7, weight.shape)
        loss_before = compute_loss()
        weight += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


@pytest.mark.parametrize("sequences", [1, 7, 300])
def test_inference_scores_exactly_match_training_scores(tagger, sequences):
    network = tagger.network
    symbols = np.random.default_rng(3).integers(128, size=(CORE, sequences))
    assert np.array_equal(
        network.scores(symbols),
        network._project(step.state for step in network._read(symbols)),
    )


def test_scoring_peak_memory_stays_close_to_input_and_output_size(network):
    symbols = np.random.default_rng(4).integers(4, size=(CORE, 300))
    tracemalloc.start()
    try:
        scores = network.scores(symbols)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.25 * (network.embeddings[:, symbols].nbytes + scores.nbytes)


def test_detects_span_at_any_window_offset(tagger):
    filler = generate_text(1, 200)
    badge_id = badge(random.Random(1), 3)
    texts = [
        f"{filler[:length]} {badge_id} {filler}" for length in range(10, 2 * CORE + 20)
    ]
    expected = [
        [("badge", text.index(badge_id), text.index(badge_id) + len(badge_id), False)]
        for text in texts
    ]
    assert tagger.spans(pa.array(texts)) == expected


def test_scores_all_windows_but_skips_decoding_most_without_pii(tagger):
    network_spy = Mock(wraps=tagger.network)
    badge_id = badge(random.Random(4), 3)
    texts = [generate_text(4, 40_000), "", f"see {badge_id}", f"see {badge_id}"]
    spans = replace(tagger, network=network_spy).spans(pa.array(texts))
    assert spans == [[], [], *[[("badge", 4, 4 + len(badge_id), False)]] * 2]

    def count_windows(method: Mock) -> int:
        return sum(call.args[0].shape[-1] for call in method.call_args_list)

    assert count_windows(network_spy.scores) == sum(
        -(-len(text) // CORE) for text in texts
    )
    assert count_windows(network_spy.best_tags) < count_windows(network_spy.scores) / 4


def test_long_span_merges_across_windows_but_not_across_documents(tagger):
    badge_id = badge(random.Random(2), CORE)
    spans = tagger.spans(pa.array([f"see {badge_id}", "", f"also {badge_id} there"]))
    assert spans == [
        [("badge", 4, 4 + len(badge_id), False)],
        [],
        [("badge", 5, 5 + len(badge_id), False)],
    ]


def test_combines_regex_and_tagger_spans_at_end_of_long_text(spark, tagger):
    long_text = generate_text(2, 100_000)
    texts = [
        f"{long_text} ask ADA QUILL at ada@example.org",
        None,
        "",
        generate_text(3, 300),
    ]
    spans = collect_sorted_by_id(
        pii.find_pii(create_corpus_from_texts(spark, texts), tagger), "spans"
    )
    assert [
        [
            (span.kind, texts[0][span.start : span.end], span.by_pattern)
            for span in doc_spans
        ]
        for doc_spans in spans
    ] == [
        [("email", "ada@example.org", True), ("name", "ADA QUILL", False)],
        *[[]] * 3,
    ]


def test_matches_reference_regexes_on_edge_cases(spark):
    parts = [
        *"@@..  -+()a",
        "0",
        "1",
        "25",
        "255",
        "256",
        "0007",
        "1.2.",
        "4111 1111 1111 1111",
        "+1 555",
        "x.org",
    ]
    rng = random.Random(3)
    texts = [
        "".join(rng.choices([*parts, "é", "\N{GRINNING FACE}", "\n"], k=60))
        for _ in range(1500)
    ]
    expected = list(map(plain_spans, texts))
    assert {span[0] for doc_spans in expected for span in doc_spans} == set(
        pii.PII_KINDS
    )
    actual = collect_sorted_by_id(
        pii.find_pii(create_corpus_from_texts(spark, texts), None), "spans"
    )
    assert [[tuple(span)[:3] for span in doc_spans] for doc_spans in actual] == expected


def test_scans_long_character_runs_in_linear_time(spark):
    texts = ["a" * 1_000_000 + " b@c.de", "7" * 500_000 + ".1.1.1"]
    assert [
        len(doc_spans)
        for doc_spans in collect_sorted_by_id(
            pii.find_pii(create_corpus_from_texts(spark, texts), None), "spans"
        )
    ] == [1, 0]


def test_fit_tagger_returns_none_without_labelled_spans(spark):
    assert (
        fit_tagger(
            pii.label_by_patterns(
                create_corpus_from_texts(spark, ["nothing in 2024", None])
            ),
            pii.PII_KINDS,
        )
        is None
    )


def test_keeps_regex_matches_and_detects_mistyped_cards_without_flagging_clean_documents(
    spark, sf_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_parquet_rows(sf_dir)}
    rows = queries.personal_data(spark, sf_dir).collect()
    cards = []
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text, reported_spans = texts[row.doc_id], row.spans.split(",")
        regex_spans = ["{}:{}:{}".format(*span) for span in plain_spans(text)]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in regex_spans) for kind in pii.PII_KINDS
        )
        assert row.base_sha256 == hashlib.sha256(
            ",".join(regex_spans).encode()
        ).hexdigest() and set(regex_spans) <= set(reported_spans)
        assert not row.spans or re.search("[0-9]{2}", text)
        card_text = " ".join(
            text[int(start) : int(end)]
            for start, end in re.findall(r"card:(\d+):(\d+)", row.spans)
        )
        assert card_text.split() == re.findall(r"\b[0-9]{16}\b", text)
        cards += card_text.split()
    assert len(cards) > sum(row.n_card for row in rows)
