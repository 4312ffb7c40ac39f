"""Decontamination tests. The benchmark items and their corrupted copies are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tabwinnow.llm import qgram_index, queries
from tabwinnow.llm.decontamination import INDEX_CHARACTERS, drop_leaks, find_leaks
from tabwinnow.llm.qgram_index import MatchConfig, QGramIndex
from tests.helpers import get_query_plan
from tests.llm.corpora import (
    collect_sorted_by_id,
    create_corpus,
    create_corpus_from_texts,
    generate_text,
    read_parquet_rows,
    sort_rows,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def corrupt_text(text: str, num_edits: int, rng: random.Random, alphabet: str) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randrange(2) :]
        )
    return text


def min_edit_distance(passage: str, text: str) -> int:
    positions = np.arange(len(text) + 1)
    text_chars = np.array(list(text), str)
    costs = np.zeros_like(positions)
    for row, passage_char in enumerate(passage, start=1):
        candidate_costs = np.append(
            row, np.minimum(costs[:-1] + (text_chars != passage_char), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(candidate_costs - positions) + positions
    return costs.min()


def brute_force_leaks(text: str, items: list[str], config: MatchConfig) -> list[tuple]:
    leaks = []
    for item_id, item in enumerate(items):
        window_size = min(len(item), config.length)
        starts = {
            *range(0, len(item) - window_size, config.stride),
            len(item) - window_size,
        }
        distances = [
            min_edit_distance(item[start : start + window_size], text)
            for start in starts
        ]
        if match_count := sum(
            distance <= config.edit_budget(window_size) for distance in distances
        ):
            leaks.append((item_id, match_count / len(starts), min(distances)))
    return leaks


@pytest.mark.parametrize("hits_at_once", [40, 1 << 18])
@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(20, 3, 0.2, 3), MatchConfig(12, 12, 0, 4)]
)
def test_qgram_filter_matches_brute_force_alignment(
    matching, hits_at_once, monkeypatch
):
    monkeypatch.setattr(qgram_index, "HITS_AT_ONCE", hits_at_once)
    rng, alphabet = random.Random(0), "abé"

    def generate_noise(max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    items = ["", "ab", "a" * 30, *(generate_noise(110) for _ in range(6))]
    excerpts = (rng.choice(items)[rng.randrange(20) :] for _ in range(50))
    texts = [
        generate_noise(30)
        + corrupt_text(excerpt, rng.randrange(16), rng, alphabet)
        + generate_noise(9)
        for excerpt in excerpts
    ] + items
    leaks = (
        QGramIndex(pa.array(range(len(items))), pa.array(items), matching)
        .leaks(pa.array(texts))
        .to_pylist()
    )
    actual = [
        [(leak["item_id"], leak["share"], leak["edits"]) for leak in doc_leaks]
        for doc_leaks in leaks
    ]
    assert actual == [brute_force_leaks(text, items, matching) for text in texts]


def test_flags_exactly_the_documents_containing_benchmark_items(spark, sf_dir):
    items = {
        row["item_id"]: row["text"].upper()
        for row in read_parquet_rows(sf_dir, "benchmark")
    }
    expected_ids = [
        [str(item_id) for item_id, item in items.items() if item in row["text"].upper()]
        for row in read_parquet_rows(sf_dir)
    ]
    result_df = queries.decontamination(spark, sf_dir)
    assert any(expected_ids) and collect_sorted_by_id(result_df, "items") == list(
        map(",".join, expected_ids)
    )
    assert collect_sorted_by_id(result_df, "contaminated") == list(
        map(bool, expected_ids)
    )
    tables = (
        queries.read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    assert "Exchange" not in get_query_plan(find_leaks(*tables))


@pytest.mark.parametrize("index_characters", [150, 10**6])
def test_handles_edits_excerpts_and_edge_cases_in_single_or_multiple_passes(
    spark, configure, index_characters
):
    configure({INDEX_CHARACTERS.setting: index_characters})
    first = generate_text(1, 40)
    second = generate_text(2, 40)
    long_text = generate_text(3, 250_000)
    benchmark = create_corpus(
        spark,
        [(1, first), (1, first), (None, second), (3, None), (4, ""), (5, "a")],
        BENCHMARK_SCHEMA,
    )
    contaminated_texts = [
        f"é!! {first.upper().replace(' ', ',  ')}",
        corrupt_text(first, 12, random.Random(0), "xyz"),
        f"{long_text} {first[70:160]}",
        f"{second} {first}",
    ]
    clean_texts = [
        first[:40],
        first[40:80],
        " ".join(reversed(first.split())),
        long_text,
        None,
        "",
        "a",
    ]
    docs = create_corpus_from_texts(spark, contaminated_texts + clean_texts)
    leaks = collect_sorted_by_id(find_leaks(docs, benchmark), "leaks")
    assert [[leak.item_id for leak in doc_leaks] for doc_leaks in leaks] == [
        [1],
        [1],
        [1],
        [None, 1],
        *[[]] * len(clean_texts),
    ]
    assert (
        leaks[0] == [(1, 4, len(contaminated_texts[0]), 1.0, 0)]
        and leaks[2][0].share < 0.5
    )
    assert collect_sorted_by_id(drop_leaks(docs, benchmark), "text") == clean_texts


def test_empty_benchmark_yields_no_leaks(spark):
    assert sort_rows(
        find_leaks(
            create_corpus_from_texts(spark, ["some text"]),
            create_corpus(spark, [], BENCHMARK_SCHEMA),
        )
    ) == [(0, [])]
