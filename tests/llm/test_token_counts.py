from functools import cache

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tabwinnow.llm import queries, vocabularies
from tabwinnow.llm.token_counts import LongestMatchAutomaton, count_tokens
from tests.llm.corpora import (
    collect_sorted_by_id,
    create_corpus_from_texts,
    generate_text,
    read_parquet_rows,
    sort_rows,
    split_words,
)


def count_tokens_greedily(word: bytes, pieces: set[bytes]) -> int:
    remaining, count = b" " + word, 0
    while remaining:
        length = next(
            (
                length
                for length in range(len(remaining), 0, -1)
                if remaining[:length] in pieces
            ),
            0,
        )
        if not length:
            return 0
        remaining, count = remaining[length:], count + 1
    return count


@given(
    st.sets(st.from_regex(rb" ?[ab]{1,5}| ", fullmatch=True), max_size=25),
    st.text("ab", min_size=1, max_size=25),
)
def test_automaton_count_matches_greedy_reference(pieces, word):
    assert LongestMatchAutomaton(pieces).count(word.encode()) == count_tokens_greedily(
        word.encode(), pieces
    )


def test_corpus_token_counts_match_greedy_reference(spark, sf_dir):
    pieces = set(vocabularies.read_pieces(vocabularies.SENTENCEPIECE_MODEL_FILE))
    count_word_tokens = cache(lambda word: count_tokens_greedily(word.encode(), pieces))
    doc_words = (
        (row["doc_id"], split_words(row["text"])) for row in read_parquet_rows(sf_dir)
    )
    expected = [
        (doc_id, len(words), sum(map(count_word_tokens, words)), 0)
        for doc_id, words in doc_words
    ]
    assert sort_rows(queries.token_counts(spark, sf_dir)) == sort_rows(expected)


def test_wordpiece_counts_match_tokenizers_library(spark, tmp_path):
    pieces = [
        "[UNK]",
        "a",
        "ab",
        "abcab",
        "b",
        "é",
        "##a",
        "##b",
        "##bc",
        "##ca",
        "##é",
        "##éc",
    ]
    (tmp_path / "pieces.txt").write_text("\n".join(pieces), encoding="utf-8")
    tokenizer = Tokenizer(
        models.WordPiece(
            {piece: n for n, piece in enumerate(pieces)}, unk_token="[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    texts = [generate_text(seed, 40, "aabbcé") for seed in range(50)]
    encoded = (encoding.ids for encoding in tokenizer.encode_batch(texts))
    expected = [(n, 40, len(ids), ids.count(0)) for n, ids in enumerate(encoded)]
    assert sort_rows(
        count_tokens(
            create_corpus_from_texts(spark, texts), str(tmp_path / "pieces.txt")
        )
    ) == sort_rows(expected)


def test_empty_and_very_long_texts(spark, tmp_path):
    (tmp_path / "pieces.txt").write_text("a\n##a\n##aa\n##aaab")
    texts = [None, "", " \t\n", "a" * 1_000_001, "a " * 600_000, "a" * 1000 + "x"]
    counts_df = count_tokens(
        create_corpus_from_texts(spark, texts), str(tmp_path / "pieces.txt")
    )
    assert collect_sorted_by_id(counts_df, "n_tokens") == [0, 0, 0, 500_001, 600_000, 1]
