import hashlib
import random
import unicodedata

import numpy as np
import pytest
import tiktoken

from tabwinnow.llm import byte_bpe, queries, vocabularies
from tabwinnow.llm.byte_bpe import (
    LONGEST_QUERIED_WORD,
    SPLIT_PATTERN,
    Tokenizer,
    decode,
    encode,
    round_trip,
)
from tests.llm.corpora import (
    collect_sorted_by_id,
    create_corpus,
    create_corpus_from_texts,
    generate_text,
    read_parquet_rows,
    sort_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.read()


@pytest.fixture(scope="module")
def library():
    ranks = vocabularies.read_ranks(vocabularies.MULTILINGUAL_RANKS_FILE)
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_encoding_matches_tiktoken_and_round_trips(spark, sf_dir, library):
    def build_expected_row(row: dict) -> tuple:
        ids = np.array(library(row["text"]), "<u4")
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())),
        )

    assert sort_rows(queries.byte_bpe(spark, sf_dir)) == sort_rows(
        map(build_expected_row, read_parquet_rows(sf_dir))
    )


def test_handles_merge_ties_special_characters_and_long_words(
    spark, tokenizer, library
):
    rng = random.Random(0)
    fragments = [
        *"aaeo  \n\t\r\0\x1c\x85\xa0\u2028'sé中1.!",
        "'ll",
        "\N{GRINNING FACE}",
        "e\u0301",
        "<|endoftext|>",
    ]
    texts = ["", *("".join(rng.choices(fragments, k=80)) for _ in range(200))]
    texts += [
        character * length
        for character in "a !"
        for length in (3, 7, LONGEST_QUERIED_WORD, LONGEST_QUERIED_WORD + 1)
    ]
    texts += [
        generate_text(1, 4000).replace(" ", ""),
        "ha" * 15_000,
        generate_text(2, 150_000, "etaon"),
    ]
    encoded_df = encode(create_corpus_from_texts(spark, [*texts, None]), tokenizer)
    assert collect_sorted_by_id(encoded_df, "token_ids") == [*map(library, texts), []]
    assert collect_sorted_by_id(decode(encoded_df, tokenizer), "decoded") == [
        *map(str.encode, texts),
        b"",
    ]


def test_pretokenization_matches_tiktoken_for_assigned_code_points(
    spark, tokenizer, library
):
    characters = [
        chr(code_point)
        for code_point in range(0x3400)
        if unicodedata.category(chr(code_point)) != "Cn"
    ]
    text = "".join(f"  {character}'s{character}1" for character in characters)
    assert collect_sorted_by_id(
        encode(create_corpus_from_texts(spark, [text]), tokenizer), "token_ids"
    ) == [library(text)]


def test_word_cache_eviction_does_not_change_results(
    spark, tokenizer, library, monkeypatch
):
    for limit_name in (
        "ENCODED_BYTES",
        "CONTRACTED_BYTES",
        "DECODED_TOKENS",
        "REMEMBERED_BYTES",
    ):
        monkeypatch.setattr(byte_bpe, limit_name, 500)
    texts = [generate_text(seed, 60, "abc") for seed in range(20)]
    result_df = round_trip(
        create_corpus_from_texts(spark, texts).coalesce(1), tokenizer
    )
    expected = [(library(text), text.encode()) for text in texts]
    assert [(row.token_ids, row.decoded) for row in result_df.collect()] == expected


def test_invalid_token_sequences_decode_to_null(spark, tokenizer):
    partial_utf8_tokens = [int(tokenizer.byte_tokens[0xC3])]
    rows = enumerate([partial_utf8_tokens, [], None, [0, None], [0, 10**6], [-1]])
    encoded_df = with_clashing_columns(
        create_corpus(spark, rows, "doc_id bigint, token_ids array<int>")
    )
    assert collect_sorted_by_id(decode(encoded_df, tokenizer), "decoded") == [
        b"\xc3",
        b"",
        None,
        None,
        None,
        None,
    ]
