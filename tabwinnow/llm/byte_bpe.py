"""Byte-level BPE implemented in SQL. Each task runs the queries on its own rows in an embedded DuckDB."""

import heapq
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwinnow.limits import KIB, MIB
from tabwinnow.llm import corpus, vocabularies
from tabwinnow.llm.arrays import (
    to_list_array,
    to_struct_array,
    blocks,
    to_ragged,
    ranges,
    segment_sums,
    text_blocks,
    utf8_bytes,
)

# Pre-tokenization pattern used by the public rank files. Merges never cross a word boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The recursive query is quadratic in word length, so longer words use a heap-based merge with the same rule.
LONGEST_QUERIED_WORD = 256

# Input size limits per query, and the size of a task's word cache.
ENCODED_BYTES = 4 * MIB
CONTRACTED_BYTES = 512 * KIB
DECODED_TOKENS = 1 << 18
REMEMBERED_BYTES = 8 * MIB

# Each row holds a token, its position in its word and the next token. Each iteration merges the leftmost
# lowest-rank pair of every word: the left row is dropped and the right row takes the merged token. A word is marked
# settled once it has no mergeable pair.
CONTRACT_WORDS = """
INSERT INTO learned
WITH RECURSIVE state AS (
    SELECT word, position, token, following, false AS settled FROM word_bytes
    UNION ALL (
        WITH chosen AS (
            SELECT word, min(merged::BIGINT << 16 | position) AS pair
            FROM state JOIN merges USING (token, following)
            GROUP BY word
        )
        SELECT
            word,
            CASE WHEN position > place THEN position - 1 ELSE position END,
            CASE WHEN position = place + 1 THEN merged ELSE token END,
            CASE WHEN position = place - 1 THEN merged ELSE following END,
            place IS NULL
        FROM state
        LEFT JOIN (SELECT word, (pair >> 16)::INTEGER AS merged, (pair & 65535)::SMALLINT AS place FROM chosen)
            USING (word)
        WHERE NOT settled AND position IS DISTINCT FROM place
    )
)
SELECT spelling, tokens
FROM (SELECT word, list(token ORDER BY position) AS tokens FROM state WHERE settled GROUP BY word)
JOIN new_words USING (word)
"""

UNKNOWN_WORDS = "SELECT spelling FROM words ANTI JOIN lexicon USING (spelling)"

WORD_TOKENS = "SELECT tokens FROM words JOIN lexicon USING (spelling) ORDER BY word"

DECODED_PARTS = """
SELECT CASE WHEN count(digits) = count(*) THEN unhex(string_agg(digits, '' ORDER BY position)) END
FROM part_tokens LEFT JOIN vocabulary USING (token)
GROUP BY part
ORDER BY part
"""

# A word that is already a vocabulary token skips merging.
TABLES = """
CREATE TABLE vocabulary AS SELECT token, spelling, hex(spelling) AS digits FROM given_vocabulary;
CREATE TABLE merges AS FROM given_merges;
CREATE TABLE learned (spelling BLOB, tokens INTEGER[]);
CREATE VIEW lexicon AS FROM learned UNION ALL SELECT spelling, [token] FROM vocabulary;
"""


@dataclass(frozen=True)
class Tokenizer:
    """A BPE vocabulary whose token ids are ranks, with its merge table and pre-tokenization pattern."""

    vocabulary: pa.Table
    merges: pa.Table
    byte_tokens: np.ndarray
    pattern: str

    @classmethod
    def read(
        cls,
        file: str = vocabularies.MULTILINGUAL_RANKS_FILE,
        pattern: str = SPLIT_PATTERN,
    ) -> "Tokenizer":
        """Load a ``.tiktoken`` file. Two tokens can merge whenever their concatenated bytes are also a token."""
        ranks = vocabularies.read_ranks(file)
        merges = [
            (ranks[token_bytes[:split]], ranks[token_bytes[split:]], rank)
            for token_bytes, rank in ranks.items()
            for split in range(1, len(token_bytes))
            if token_bytes[:split] in ranks and token_bytes[split:] in ranks
        ]
        return cls(
            pa.table(
                {"token": np.int32(list(ranks.values())), "spelling": list(ranks)}
            ),
            pa.table(
                list(np.int32(merges).reshape(-1, 3).T),
                ["token", "following", "merged"],
            ),
            np.int32([ranks[bytes([byte])] for byte in range(256)]),
            pattern,
        )


class Codec:
    """Per-task encoder and decoder backed by DuckDB. Caches up to :data:`REMEMBERED_BYTES` of tokenized words."""

    def __init__(self, database: duckdb.DuckDBPyConnection, tokenizer: Tokenizer):
        self.database = database
        self.tokenizer = tokenizer
        self.find_words = regex.compile(tokenizer.pattern).findall
        self.remembered_bytes = 0
        self._run(
            TABLES, given_vocabulary=tokenizer.vocabulary, given_merges=tokenizer.merges
        )

    def _run(self, statement: str, **tables: pa.Table | dict) -> pa.Array | None:
        """Register ``tables`` and execute a SQL statement. For a query, return its single result column."""
        for name, table in tables.items():
            self.database.register(name, pa.table(table))
        result = self.database.sql(statement)
        return None if result is None else result.to_arrow_table()[0].combine_chunks()

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Encode the texts to token ids, one block at a time."""
        return (
            self._encode(texts[block]) for block in text_blocks(texts, ENCODED_BYTES)
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        split_texts = [
            pa.array(self.find_words(text.as_py()), pa.binary()) for text in texts
        ]
        words = pa.concat_arrays(split_texts).dictionary_encode()
        distinct_words = {
            "word": np.arange(len(words.dictionary)),
            "spelling": words.dictionary,
        }
        if self.remembered_bytes > REMEMBERED_BYTES:
            self._run("CREATE OR REPLACE TABLE learned AS FROM learned LIMIT 0")
            self.remembered_bytes = 0
        self._learn(self._run(UNKNOWN_WORDS, words=distinct_words))
        tokens, word_lengths = to_ragged(
            self._run(WORD_TOKENS, words=distinct_words).take(words.indices)
        )
        return to_list_array(
            tokens,
            segment_sums(
                word_lengths, np.array([len(pieces) for pieces in split_texts])
            ),
        )

    def _learn(self, words: pa.Array) -> None:
        lengths = utf8_bytes(words)[1]
        self.remembered_bytes += lengths.sum()
        too_long = lengths > LONGEST_QUERIED_WORD
        short_words = words.filter(~too_long)
        long_words = words.filter(too_long)
        for block in text_blocks(short_words, CONTRACTED_BYTES):
            self._contract(short_words[block])
        if len(long_words):
            left, right, merged = self.tokenizer.merges.to_pydict().values()
            merges = dict(zip(zip(left, right), merged))
            unmerged = (
                self.tokenizer.byte_tokens[list(word)].tolist()
                for word in long_words.to_pylist()
            )
            encoded = {
                "spelling": long_words,
                "tokens": [
                    merge_pairs_with_heap(tokens, merges) for tokens in unmerged
                ],
            }
            self._run("INSERT INTO learned FROM contracted", contracted=encoded)

    def _contract(self, words: pa.Array) -> None:
        data, lengths = utf8_bytes(words)
        word_ids = np.arange(len(lengths), dtype=np.int32)
        tokens = self.tokenizer.byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[np.cumsum(lengths) - 1] = -1
        word_bytes = {
            "word": np.repeat(word_ids, lengths),
            "position": ranges(0, lengths).astype(np.int16),
            "token": tokens,
            "following": next_tokens,
        }
        self._run(
            CONTRACT_WORDS,
            word_bytes=word_bytes,
            new_words={"word": word_ids, "spelling": words},
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode lists of token ids to bytes. Long lists are decoded in parts."""
        lengths = sequences.value_lengths().fill_null(0).to_numpy()
        part_counts = -(-lengths // DECODED_TOKENS)
        sizes = np.minimum(
            np.repeat(lengths, part_counts) - ranges(0, part_counts) * DECODED_TOKENS,
            DECODED_TOKENS,
        )
        parts = to_list_array(sequences.flatten(), sizes)
        decoded = [pa.array([], pa.binary())]
        for block in blocks(sizes, DECODED_TOKENS):
            tokens = parts[block].flatten()
            part_ids = np.repeat(
                np.arange(block.start, block.stop, dtype=np.int32), sizes[block]
            )
            rows = {
                "part": part_ids,
                "position": np.arange(len(tokens), dtype=np.int32),
                "token": tokens,
            }
            decoded.append(self._run(DECODED_PARTS, part_tokens=rows))
        return pc.if_else(
            sequences.is_valid(),
            pc.binary_join(to_list_array(pa.concat_arrays(decoded), part_counts), b""),
            None,
        )


def merge_pairs_with_heap(
    tokens: list[int], merges: dict[tuple[int, int], int]
) -> list[int]:
    """Repeatedly merge the leftmost lowest-rank pair until no merge applies, in O(n log n)."""
    tokens = [None, *tokens, None]
    prev_pos = list(range(-1, len(tokens) - 1))
    next_pos = list(range(1, len(tokens) + 1))
    heap = sorted(
        (merges[pair], pos)
        for pos, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    )
    while heap:
        merged, pos = heapq.heappop(heap)
        right = next_pos[pos]
        if merges.get((tokens[pos], tokens[right])) != merged:
            continue
        tokens[pos], tokens[right] = merged, None
        next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
        for left in (prev_pos[pos], pos):
            if (pair := (tokens[left], tokens[next_pos[left]])) in merges:
                heapq.heappush(heap, (merges[pair], left))
    return [token for token in tokens if token is not None]


def _make_codec_udf(
    spark: SparkSession,
    tokenizer: Tokenizer,
    compute: Callable[[Codec, pa.Array], Iterable[pa.Array]],
    returns: str,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``compute`` to each input batch, reusing one codec per task."""
    broadcast_tokenizer = corpus.share(spark, tokenizer)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with duckdb.connect(config={"threads": 1, "temp_directory": ""}) as database:
            codec = Codec(database, broadcast_tokenizer.value)
            for batch in batches:
                yield from compute(codec, batch)

    return F.arrow_udf(process_batches, returns)


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return the ``doc_id`` and ``token_ids`` of each row. Special token strings are encoded as ordinary text.

    Null and empty texts produce no tokens. Texts are never truncated, duplicate rows and rows with a null id each get
    their own result, other columns are ignored, and empty input produces empty output. No shuffle is required.
    """
    encode_udf = _make_codec_udf(
        docs.sparkSession, tokenizer, Codec.encode, "array<int>"
    )
    return corpus.texts(docs).select("doc_id", encode_udf("text").alias("token_ids"))


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each row's ``doc_id`` and ``decoded`` bytes (null if ``token_ids`` is null or contains an invalid id)."""
    decode_udf = _make_codec_udf(
        encoded.sparkSession,
        tokenizer,
        lambda codec, ids: [codec.decode(ids)],
        "binary",
    )
    return corpus.columns(encoded, "doc_id", "token_ids").select(
        "doc_id", decode_udf("token_ids").alias("decoded")
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Run :func:`encode` followed by :func:`decode` in a single Python worker.

    Returns ``doc_id``, ``text``, ``token_ids``, ``packed`` (the ids as little-endian 32-bit integers) and ``decoded``.
    """

    def encode_and_decode(codec: Codec, texts: pa.Array) -> Iterator[pa.Array]:
        for token_ids in codec.encode(texts):
            packed = pa.array(
                (ids.values.to_numpy().astype("<u4").tobytes() for ids in token_ids),
                pa.binary(),
            )
            yield to_struct_array(
                token_ids=token_ids, packed=packed, decoded=codec.decode(token_ids)
            )

    returns = "token_ids array<int>, packed binary, decoded binary"
    round_trip_udf = _make_codec_udf(
        docs.sparkSession, tokenizer, encode_and_decode, returns
    )
    return (
        corpus.texts(docs)
        .withColumn("trip", round_trip_udf("text"))
        .select("doc_id", "text", "trip.*")
    )
