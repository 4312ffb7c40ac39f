"""Count greedy WordPiece tokens in linear time (Song et al., "Fast WordPiece Tokenization", EMNLP 2021)."""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabwinnow.llm import corpus, vocabularies
from tabwinnow.llm.arrays import to_struct_array, split_words, segment_sums

ROOT, DEAD_END = 0, -1


class LongestMatchAutomaton:
    """A trie of vocabulary pieces that counts longest matches without backtracking.

    Each node represents bytes that have been read but not yet tokenized. If the next byte has no transition,
    longest-match-first tokenization emits ``pops[node]`` pieces and continues from ``failure[node]``.
    """

    def __init__(self, pieces: Iterable[bytes]):
        self.children: list[dict[int, int]] = [{}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self.failure = [DEAD_END] * len(self.children)
        self.pops = [0] * len(self.children)

        queue = deque([ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self.children[parent].items():
                queue.append(node)
                self.failure[node], self.pops[node] = (
                    (ROOT, 1) if node in terminal_nodes else self._fail(parent, byte)
                )

    def _insert(self, piece: bytes) -> int:
        node = ROOT
        for byte in piece:
            node = self.children[node].setdefault(byte, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _fail(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until ``byte`` has a transition. Return its target and the number of pieces emitted."""
        num_pieces = 0
        while True:
            node, num_pieces = self.failure[node], num_pieces + self.pops[node]
            if node == DEAD_END:
                return DEAD_END, 0
            if byte in self.children[node]:
                return self.children[node][byte], num_pieces

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if longest-match-first tokenization fails."""
        children = self.children
        failure = self.failure
        pops = self.pops
        node, num_pieces = ROOT, 0
        for byte in b" " + word:
            while byte not in children[node]:
                node, num_pieces = failure[node], num_pieces + pops[node]
                if node == DEAD_END:
                    return 0
            node = children[node][byte]
        while node > ROOT:
            node, num_pieces = failure[node], num_pieces + pops[node]
        return num_pieces if node == ROOT else 0


def count_tokens(
    docs: DataFrame, vocabulary: str = vocabularies.SENTENCEPIECE_MODEL_FILE
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` per row, using greedy WordPiece tokenization.

    Text is split on ASCII whitespace. Each word, regardless of length, is tokenized left to right into the longest
    pieces in ``vocabulary`` (see :func:`~tabwinnow.llm.vocabularies.read_pieces`). A word that cannot be tokenized
    counts as one unknown token. Null and empty texts have counts of 0, and texts are never truncated. Duplicate rows
    and rows with null ids are kept, other columns are ignored, and empty input produces empty output.

    No shuffle is required, and each distinct word is tokenized once per block of texts.
    """
    automaton = corpus.share(
        docs.sparkSession, LongestMatchAutomaton(vocabularies.read_pieces(vocabulary))
    )

    def count_block_tokens(texts: pa.Array) -> pa.Array:
        words, word_indices, word_counts = split_words(texts)
        piece_counts = np.fromiter(
            map(automaton.value.count, words.cast(pa.binary()).to_pylist()), np.int64
        )[word_indices]
        unknown_counts = segment_sums((piece_counts == 0).astype(np.int64), word_counts)
        return to_struct_array(
            n_words=word_counts,
            n_tokens=segment_sums(piece_counts, word_counts) + unknown_counts,
            n_unknown=unknown_counts,
        )

    counts = corpus.map_text_blocks(
        count_block_tokens, "n_words bigint, n_tokens bigint, n_unknown bigint"
    )
    return (
        corpus.texts(docs)
        .select("doc_id", counts.alias("counts"))
        .select("doc_id", "counts.*")
    )
