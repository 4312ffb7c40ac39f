import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tabwinnow.llm import queries
from tabwinnow.llm.lm_scoring import (
    MODEL_BYTES,
    NGramConfig,
    fit_ngram_model,
    score_texts,
)
from tabwinnow.llm.log_bloom import LogFrequencyCode
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    collect_sorted_by_id,
    create_corpus_from_texts,
    generate_text,
    read_parquet_rows,
    sort_rows,
    split_words,
)

END = " "


def tokenize_text(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in split_words(text)] + [END]


def base_score(tokens: list[str], counts: Counter, total: int) -> float:
    return sum(
        math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
        for token in tokens
    )


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    codec = LogFrequencyCode()
    keys = rng.integers(2**64, size=100_000, dtype=np.uint64)
    counts = np.append(rng.zipf(2, 50_000), np.zeros(50_000, int))
    errors = codec.read(codec.write(keys[:50_000], counts[:50_000]), keys) - [
        int(n).bit_length() for n in counts
    ]
    assert (
        errors.min() == 0 and (errors > 0).mean() < 0.02 and (errors > 1).mean() < 0.001
    )


def test_base_scores_match_reference(spark, sf_dir):
    tokens_by_id = {
        row["doc_id"]: tokenize_text(row["text"]) for row in read_parquet_rows(sf_dir)
    }
    held_out = {
        doc_id for doc_id in tokens_by_id if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in tokens_by_id.keys() - held_out
        for token in tokens_by_id[doc_id]
    )
    rows = queries.lm_scoring(spark, sf_dir).collect()
    total = counts.total()
    assert sorted(row.doc_id for row in rows) == sorted(tokens_by_id)
    for row in rows:
        tokens = tokens_by_id[row.doc_id]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        assert (
            row.base_score == pytest.approx(base_score(tokens, counts, total))
            and row.score < 0
        )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_large_bloom_filter_matches_scores_from_exact_quantised_counts(spark, order):
    texts = [generate_text(seed, 60, "aB") for seed in range(40)] + [
        None,
        "",
        "É é\xa0unseen",
        "ab " * 300_000,
    ]
    padded = [(END, *tokenize_text(text)) for text in texts]

    def get_ngram_key(tokens: tuple, position: int, length: int) -> tuple:
        return length, tokens[max(0, position - length + 1) : position + 1]

    lengths = range(1, order + 1)
    counts = Counter(
        get_ngram_key(tokens, position, n)
        for tokens in padded[:30]
        for position in range(1, len(tokens))
        for n in lengths
    )
    unigram_counts = [count for (length, _), count in counts.items() if length == 1]

    def estimate_count(key: tuple) -> float:
        return counts[key] and (3 * 2 ** (counts[key].bit_length() - 1) - 1) / 2

    def compute_log_probability(tokens: tuple, position: int) -> float:
        probability = (estimate_count(get_ngram_key(tokens, position, 1)) + 0.5) / (
            1830 + 0.5 * (len(unigram_counts) + 1)
        )
        for length in lengths[1:]:
            context = (
                get_ngram_key(tokens, position - 1, length - 1)
                if position > 1
                else (1, (END,))
            )
            probability = (
                estimate_count(get_ngram_key(tokens, position, length))
                + 3 * probability
            ) / (estimate_count(context) + 3)
        return math.log10(probability)

    config = NGramConfig(
        order,
        prior_weight=3,
        code=LogFrequencyCode(bits_per_event=4096),
        text_bytes_per_shard=2000,
    )
    model = fit_ngram_model(create_corpus_from_texts(spark, texts[:30]), config)
    assert model.scorer.tokens == sum(unigram_counts) == 1830
    expected = [
        sum(
            compute_log_probability(tokens, position)
            for position in range(1, len(tokens))
        )
        for tokens in padded
    ]
    assert collect_sorted_by_id(
        score_texts(create_corpus_from_texts(spark, texts), model), "score"
    ) == pytest.approx(expected)


def test_word_order_affects_score_but_not_base_score(spark):
    sentence = generate_text(1, 50).split()
    model = fit_ngram_model(create_corpus_from_texts(spark, [" ".join(sentence)] * 200))
    shuffled = random.Random(0).sample(sentence, len(sentence))
    original_row, shuffled_row = sorted(
        score_texts(
            create_corpus_from_texts(spark, map(" ".join, (sentence, shuffled))), model
        ).collect()
    )
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert original_row.score > original_row.base_score > shuffled_row.score


@pytest.mark.parametrize(
    "training",
    [[generate_text(seed, 200, "abc") for seed in range(50)], ["same " * 9000]],
)
@pytest.mark.parametrize("shard_bytes", [4000, 10**6])
def test_scores_match_with_and_without_broadcast(
    spark, configure, training, shard_bytes
):
    docs = create_corpus_from_texts(
        spark,
        [
            None,
            "",
            *training[:9],
            *(generate_text(seed, 99, "abcd") for seed in range(30)),
        ],
    ).repartition(3)
    model = fit_ngram_model(
        create_corpus_from_texts(spark, training),
        NGramConfig(text_bytes_per_shard=shard_bytes),
    )
    broadcast_scores = score_texts(docs, model).toArrow()
    configure({MODEL_BYTES.setting: 0})
    assert_same_rows(score_texts(docs, model).toArrow(), broadcast_scores)


def test_model_fitted_on_empty_corpus_returns_zero_scores(spark):
    scores_df = score_texts(
        create_corpus_from_texts(spark, ["two words", None]),
        fit_ngram_model(create_corpus_from_texts(spark, [])),
    )
    assert sort_rows(scores_df) == [(0, 3, 0, 0.0, 0.0), (1, 1, 0, 0.0, 0.0)]
