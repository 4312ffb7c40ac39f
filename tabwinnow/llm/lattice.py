"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tabwinnow.llm.arrays import (
    ranges,
    run_starts,
    start_offsets,
    segment_sums,
    utf8_bytes,
)

# Words are split into segments that no piece can cross. With per-byte scaling, this keeps all sums in float64 range.
SEGMENT_BYTES = 64
SCALE_PER_BYTE = 1e4


class PieceTrie:
    """A byte trie that stores each node's edges as a 256-bit mask. The n-th set bit overall points to node n."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        node_by_prefix = {
            prefix: node
            for node, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        edge_bits = np.uint64(
            [
                node_by_prefix[prefix[:-1]] << 8 | prefix[-1]
                for prefix in node_by_prefix
                if prefix
            ]
        )
        self.masks = np.zeros(4 * len(node_by_prefix), np.uint64)
        np.bitwise_or.at(self.masks, edge_bits >> 6, 1 << (edge_bits & 63))
        self.bits_before = start_offsets(np.bitwise_count(self.masks).astype(np.int64))
        self.piece_at = np.full(len(node_by_prefix), -1)
        self.piece_at[[node_by_prefix[piece] for piece in pieces]] = np.arange(
            len(pieces)
        )
        self.piece_lengths = np.array([len(piece) for piece in pieces])

    def step(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the nodes that have an edge for their next byte, and the corresponding child nodes."""
        mask_indices = 4 * nodes + (next_bytes >> 6)
        shifted_masks = self.masks[mask_indices] << (63 - (next_bytes & 63))
        has_edge = shifted_masks.view(np.int64) < 0
        return (
            has_edge,
            (self.bits_before[mask_indices] + np.bitwise_count(shifted_masks))[
                has_edge
            ],
        )

    def weights(self, probabilities: np.ndarray) -> np.ndarray:
        """Scale piece probabilities (one column per model) for use as lattice edge weights."""
        return (
            probabilities
            * SCALE_PER_BYTE ** np.minimum(self.piece_lengths, SEGMENT_BYTES)[:, None]
        )


class Lattice:
    """A graph with a node at each byte boundary of each word and an edge per piece. Each path is a segmentation.

    Each word is prefixed with a space. The vocabulary must contain all single-byte pieces.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, lengths = utf8_bytes(words)
        data = np.insert(data, start_offsets(lengths), ord(" "))
        self.word_bytes = lengths + 1
        offsets = (ranges(0, self.word_bytes) % SEGMENT_BYTES).astype(np.int8)
        segment_starts = np.flatnonzero(offsets == 0)
        segment_sizes = np.diff(segment_starts, append=len(data))
        segment_ids = np.repeat(np.arange(len(segment_sizes)), segment_sizes)
        remaining_bytes = (
            np.repeat(segment_sizes.astype(np.int8), segment_sizes) - offsets
        )

        edges = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(starts):
            length = len(edges) + 1
            has_edge, nodes = trie.step(nodes, data[starts + (length - 1)])
            starts = starts[has_edge]
            pieces = trie.piece_at[nodes]
            matches = np.flatnonzero(pieces >= 0)
            edges.append(
                (
                    starts[matches],
                    pieces[matches],
                    np.full(len(matches), length, np.int8),
                )
            )
            can_extend = remaining_bytes[starts] > length
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        starts, self.pieces, edge_lengths = map(np.concatenate, zip(*edges))

        self.stretches = segment_ids[starts]
        self.sources = starts + self.stretches
        self.source_offsets = offsets[starts]
        self.targets, self.target_offsets = (
            self.sources + edge_lengths,
            self.source_offsets + edge_lengths,
        )
        self.entries = segment_starts + np.arange(len(segment_sizes))
        self.exits = self.entries + segment_sizes
        self.word_stretches = -(-self.word_bytes // SEGMENT_BYTES)

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word under each model, marginalised over all segmentations."""
        segment_scores = np.log(self._forward(weights)[self.exits])
        return (
            segment_sums(segment_scores, self.word_stretches)
            - np.log(SCALE_PER_BYTE) * self.word_bytes[:, None]
        )

    def expected_counts(
        self, weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece across the words under a single model."""
        forward = self._forward(weights)
        backward = self._sweep(
            weights, self.exits, self.targets, self.sources, -self.target_offsets
        )
        scale = np.repeat(word_counts, self.word_stretches) / forward[self.exits]
        edge_counts = (
            forward[self.sources]
            * weights[self.pieces]
            * backward[self.targets]
            * scale[self.stretches]
        )
        return np.bincount(self.pieces, edge_counts, len(weights))

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            weights, self.entries, self.sources, self.targets, self.source_offsets
        )

    def _sweep(
        self,
        weights: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: np.ndarray,
    ) -> np.ndarray:
        """Sum the weights of all paths from a start node to each node. Edges in the same step never share a target."""
        mass = np.zeros((self.exits[-1] + 1, *weights.shape[1:]))
        mass[start_nodes] = 1
        order = np.argsort(steps, kind="stable")
        for edges in np.split(order, run_starts(steps[order])[1:]):
            reached = targets[edges]
            mass[reached] = mass.take(reached, 0) + mass.take(
                sources[edges], 0
            ) * weights.take(self.pieces[edges], 0)
        return mass
