import hashlib
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwinnow.llm import queries, queries_sql
from tabwinnow.llm.exact_dedup import drop_exact_duplicates, find_copies
from tabwinnow.llm.quotient_filter import QuotientFilter
from tests.helpers import assert_same_rows, get_query_plan, run_sql
from tests.llm.corpora import (
    collect_sorted_by_id,
    create_corpus,
    create_corpus_from_texts,
    generate_text,
    sort_rows,
)


@st.composite
def counted_parts(draw):
    bits = draw(st.sampled_from([2, 5, 9, 17, 48, 60]))
    fingerprints = st.integers(0, 2**bits - 1) | st.sampled_from([0, 2**bits - 1])
    entries = st.tuples(fingerprints, st.sampled_from([1, 1, 2, 3, 256, 257, 10**12]))
    return bits, draw(
        st.lists(st.lists(entries, min_size=1, max_size=60), min_size=1, max_size=5)
    )


@settings(deadline=None)
@given(counted_parts())
def test_filter_merge_preserves_fingerprints_and_counts(case):
    bits, partitions = case
    expected = Counter()
    for fingerprint, count in sum(partitions, []):
        expected[fingerprint] += count
    merged = QuotientFilter.merge(
        QuotientFilter.of(*np.array(partition).T, bits) for partition in partitions
    )
    assert list(zip(*merged.entries())) == sorted(expected.items())


def test_filter_is_smaller_than_raw_fingerprints():
    fingerprints = np.random.default_rng(0).integers(2**48, size=110_000)
    quotient_filter = QuotientFilter.of(fingerprints, np.ones_like(fingerprints), 48)
    assert len(
        quotient_filter.slots
        + quotient_filter.occupied
        + quotient_filter.run_ends
        + quotient_filter.digits
    ) < 6 * len(fingerprints)


def test_exact_dedup_matches_reference_sql(spark, sf_dir, either_plan):
    assert_same_rows(
        queries.exact_dedup(spark, sf_dir).toArrow(),
        run_sql(queries_sql.EXACT_DUPLICATES_SQL, sf_dir),
    )


def test_normalizes_only_ascii_whitespace_runs(spark):
    long_text = generate_text(1, 200_000)
    texts = [
        "a b",
        "a \t\r\n\x0b\x0cb",
        "a\nb",
        "a\xa0b",
        "A b",
        " a b",
        "\n\na b",
        None,
        "",
        " ",
    ]
    texts += [long_text, long_text + ".", long_text]
    result_df = find_copies(create_corpus_from_texts(spark, texts))
    assert collect_sorted_by_id(result_df, "keep_id") == [
        0,
        0,
        0,
        3,
        4,
        5,
        5,
        7,
        7,
        9,
        10,
        11,
        10,
    ]
    assert (
        collect_sorted_by_id(result_df, "text_sha256")[1]
        == hashlib.sha256(b"a b").hexdigest()
    )


def test_resolves_fingerprint_collisions_by_comparing_bytes(spark):
    rng = random.Random(0)
    texts = [
        "a third of all rows" if doc_id % 3 == 0 else str(rng.randrange(300))
        for doc_id in range(900)
    ]
    result_df = find_copies(
        create_corpus_from_texts(spark, texts).repartition(5), fingerprint_bits=6
    )
    expected = [
        (doc_id, texts.index(text), texts.count(text), doc_id == texts.index(text))
        for doc_id, text in enumerate(texts)
    ]
    assert sort_rows(result_df.drop("text_sha256")) == sort_rows(expected)


def test_keeps_one_row_per_text_with_duplicate_or_null_ids(spark, either_plan):
    docs = create_corpus(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (None, "a"),
            (1, "b"),
            (0, "b"),
            (None, "c"),
            (None, "c"),
            (1, "d"),
        ],
    )
    assert sort_rows(find_copies(docs).drop("text_sha256")) == sort_rows(
        [
            (1, 1, 3, True),
            (1, 1, 3, False),
            (None, 1, 3, False),
            (1, 0, 2, False),
            (0, 0, 2, True),
        ]
        + [(None, None, 2, True), (None, None, 2, False), (1, 1, 1, True)]
    )
    assert sort_rows(drop_exact_duplicates(docs)) == sort_rows(
        [(1, "a"), (0, "b"), (None, "c"), (1, "d")]
    )


def test_duplicate_candidates_are_not_broadcast_above_size_limit(spark, partitioned):
    assert "Broadcast" not in get_query_plan(
        find_copies(create_corpus_from_texts(spark, ["a", "a", "b"]))
    )
