"""Tests for secret scanning. All credentials are synthetic."""

import base64
import hashlib
import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabwinnow.llm import queries
from tabwinnow.llm.secret_scan import find_secrets, window_entropies
from tests.llm.corpora import (
    collect_sorted_by_id,
    create_corpus_from_texts,
    generate_text,
    read_parquet_rows,
    sort_rows,
)

FAKE_SECRET_KEY = base64.b64encode(random.Random(0).randbytes(30)).decode()


def build_expected_report(doc_id: int, text: str | None) -> tuple:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text or "")
            if len(match[2]) >= 6
        ],
        "access": [
            match
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 20
        ],
        "hex": [
            match
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 24
        ],
    }
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, kind in enumerate(matches)
        for match in matches[kind]
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    return (
        doc_id,
        *map(len, matches.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


@given(st.text("abc01", max_size=80), st.integers(1, 30))
def test_sliding_window_entropy_matches_reference(text, window_size):
    window_counts = (
        Counter(text[start : start + window_size])
        for start in range(len(text) - window_size + 1)
    )
    expected = [
        -sum(n / window_size * math.log2(n / window_size) for n in counts.values())
        for counts in window_counts
    ]
    assert list(window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


def test_matches_reference_regexes_on_corpus(spark, sf_dir):
    expected = [
        build_expected_report(row["doc_id"], row["text"])
        for row in read_parquet_rows(sf_dir)
    ]
    assert any(row[1] for row in expected)
    assert sort_rows(queries.secret_scan(spark, sf_dir).drop("spans")) == sort_rows(
        expected
    )


def test_matches_reference_regexes_on_edge_cases(spark, tmp_path):
    parts = [
        "PassWord",
        "api_key",
        "apikey",
        "to\N{KELVIN SIGN}en",
        "token",
        "secret",
        *"\"' :=\n",
        "AKIA",
        "Q7" * 8,
    ]
    parts += ["abc12", "0f" * 6, "\N{GRINNING FACE}", "é"]
    rng = random.Random(1)
    texts = [None, "", *("".join(rng.choices(parts, k=40)) for _ in range(400))]
    create_corpus_from_texts(spark, texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [build_expected_report(*row) for row in enumerate(texts)]
    assert sort_rows(
        queries.secret_scan(spark, str(tmp_path)).drop("spans")
    ) == sort_rows(expected)


def test_entropy_scan_detects_standalone_keys_and_skips_allowlisted_or_low_entropy_strings(
    spark,
):
    hex_key = random.Random(2).randbytes(20).hex().upper()
    long_text = generate_text(3, 200_000)
    non_secrets = [
        "1B9D6BCD-BBFD-4B2D-9B5D-ab8dfbbd4bed",
        f"sha384-{FAKE_SECRET_KEY}",
        f"Example{FAKE_SECRET_KEY}",
    ]
    non_secrets += ["A1b" * 20, "Donaudampfschiff" * 3]
    texts = [
        f"é {FAKE_SECRET_KEY} é",
        hex_key,
        f"{long_text} {FAKE_SECRET_KEY}",
        "a" * 200 + FAKE_SECRET_KEY,
        f"token={FAKE_SECRET_KEY}",
        None,
        "",
        *non_secrets,
    ]
    spans = collect_sorted_by_id(
        find_secrets(create_corpus_from_texts(spark, texts)), "spans"
    )
    assert [
        [tuple(span)[:3] for span in doc_spans if not span.by_pattern]
        for doc_spans in spans
    ] == [
        [("entropy_base64", 2, 42)],
        [("entropy_hex", 0, 40)],
        [("entropy_base64", len(long_text) + 1, len(long_text) + 41)],
        [("entropy_base64", 0, 240)],
        *[[]] * 8,
    ]


def test_allow_list_does_not_suppress_regex_matches(spark):
    secrets_df = find_secrets(
        create_corpus_from_texts(
            spark, [FAKE_SECRET_KEY, f"secret: {FAKE_SECRET_KEY}"]
        ),
        allow_list=[re.escape(FAKE_SECRET_KEY[:8])],
    )
    assert [
        [span.kind for span in doc_spans]
        for doc_spans in collect_sorted_by_id(secrets_df, "spans")
    ] == [[], ["assign"]]
