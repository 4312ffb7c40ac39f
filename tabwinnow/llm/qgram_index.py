"""Approximate passage matching: a q-gram filter on diagonal bands (Rasmussen et al., 2006), then banded alignment.

A passage of m characters that matches with k edits shares at least ``m - q + 1 - k * q`` q-grams with the matched
text, all on k + 1 adjacent diagonals. The filter therefore has no false negatives within the edit budget.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tabwinnow.llm.arrays import (
    to_list_array,
    to_struct_array,
    blocks,
    map_characters,
    ranges,
    run_starts,
    start_offsets,
)

GAP, SPACE = 0, ord(" ")
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
HITS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class MatchConfig:
    """Matching parameters for leak detection.

    Each item is split into passages of ``length`` characters: one every ``stride`` characters, plus one at its end.
    A shorter item is a single passage, or has none if it is under ``q`` characters. A passage's edit budget is
    ``error_rate`` times its length, capped so that at least one q-gram stays intact.
    """

    length: int = 64
    stride: int = 16
    error_rate: float = 0.1
    q: int = 8

    def __post_init__(self):
        if not (
            2 <= self.q <= self.length and self.stride >= 1 and 0 <= self.error_rate < 1
        ):
            raise ValueError(f"{self} describes no passages")

    def edit_budget(self, lengths: np.ndarray | int) -> np.ndarray:
        return np.minimum(
            np.int64(lengths * self.error_rate + 1e-9), lengths // self.q - 1
        )


def normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase texts, drop leading non-alphanumeric characters, and collapse other runs of them to a single space.

    Returns a ragged array (symbols and lengths), followed by each symbol's offset in its original text.
    """
    symbols, lengths = map_characters(
        texts, lambda char: ord(char.lower()[0]) if char.isalnum() else SPACE
    )
    in_word = symbols != SPACE
    after_word = np.append(False, in_word)
    after_word[start_offsets(lengths)] = False
    keep_indices = np.flatnonzero(in_word | after_word[:-1])
    new_lengths = np.diff(np.searchsorted(keep_indices, np.cumsum(lengths)), prepend=0)
    return (
        symbols[keep_indices],
        new_lengths,
        keep_indices - np.repeat(start_offsets(lengths), new_lengths),
    )


class QGramIndex:
    """Inverted q-gram index over item passages. A site is a q-gram's position in the concatenated item texts."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, config: MatchConfig):
        self.item_ids, self.matching = item_ids, config
        self.band_step = max(1, int(config.edit_budget(config.length)))
        self.symbols, lengths, _ = normalise_texts(texts)
        starts = start_offsets(lengths)
        lengths = lengths - (np.append(GAP, self.symbols)[starts + lengths] == SPACE)

        sizes = np.minimum(lengths, config.length)
        self.item_passages = np.where(
            lengths >= config.q, 1 - (sizes - lengths) // config.stride, 0
        )
        self.items = np.repeat(np.arange(len(lengths)), self.item_passages)
        offsets = np.minimum(
            ranges(0, self.item_passages) * config.stride, (lengths - sizes)[self.items]
        )
        self.starts, self.sizes = starts[self.items] + offsets, sizes[self.items]

        qgram_counts = np.maximum(lengths - config.q + 1, 0)
        sites = ranges(starts, qgram_counts)
        self.hits_needed = np.zeros(len(self.symbols), np.int32)
        self.hits_needed[sites] = np.repeat(
            sizes - config.q + 1 - config.q * config.edit_budget(sizes), qgram_counts
        )
        self.slot_bits = min(max((16 * len(sites)).bit_length(), 8), 24)
        slots = self._slots(self.symbols)[sites]
        self.sites = sites[np.argsort(slots, kind="stable")].astype(np.int32)
        self.slot_starts = np.append(
            0, np.cumsum(np.bincount(slots, minlength=1 << self.slot_bits))
        ).astype(np.int32)
        self.slot_used = np.diff(self.slot_starts) > 0

    def _slots(self, symbols: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position to a slot. Collisions only add false-positive hits."""
        hashes = np.zeros(max(len(symbols) - self.matching.q + 1, 0), np.uint32)
        for offset in range(self.matching.q):
            hashes += symbols[offset : offset + len(hashes)]
            hashes *= HASH_MULTIPLIER
        return hashes >> (32 - self.slot_bits)

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return a list per text, with one entry for each item that has a matching passage in it."""
        symbols, lengths, original_offsets = normalise_texts(texts)
        gap = self.band_step + 1
        padded = np.insert(
            symbols,
            np.repeat(np.append(start_offsets(lengths), len(symbols)), gap),
            GAP,
        )
        padded_starts = start_offsets(lengths + gap) + gap

        passages, ends, edits = self._occurrences(padded)
        docs = (
            np.searchsorted(
                padded_starts, ends - 1 - self.sizes[passages] // 2, "right"
            )
            - 1
        )
        order = np.lexsort((ends, edits, passages, docs))
        best = order[run_starts((docs * len(self.starts) + passages)[order])]
        docs, passages, edits, ends = (
            docs[best],
            passages[best],
            edits[best],
            (ends - padded_starts[docs])[best],
        )
        first_offsets, last_offsets = (
            original_offsets[
                start_offsets(lengths)[docs] + np.clip(positions, 0, lengths[docs] - 1)
            ]
            for positions in (ends - self.sizes[passages], ends - 1)
        )

        group_starts = run_starts(docs * len(self.item_ids) + self.items[passages])
        items = self.items[passages[group_starts]]
        entries = to_struct_array(
            item_id=self.item_ids.take(items),
            start=np.minimum.reduceat(first_offsets, group_starts),
            end=np.maximum.reduceat(last_offsets, group_starts) + 1,
            share=np.diff(group_starts, append=len(docs)) / self.item_passages[items],
            edits=np.minimum.reduceat(edits, group_starts),
        )
        return to_list_array(
            entries, np.bincount(docs[group_starts], minlength=len(lengths))
        )

    def _occurrences(self, text: np.ndarray) -> np.ndarray:
        """Return the passage index, end offset and edit distance of each band's best match within the edit budget."""
        slots = self._slots(text)
        positions = np.flatnonzero(self.slot_used.take(slots))
        posting_starts = self.slot_starts.take(slots[positions])
        hit_counts = self.slot_starts[1:].take(slots[positions]) - posting_starts
        matches = [np.empty((3, 0), np.int64)]
        for block in blocks(hit_counts, HITS_AT_ONCE):
            # Overlap blocks by the length of a match so that all of its hits fall within a single block.
            block = slice(
                block.start, block.stop + self.matching.length + self.band_step
            )
            sites = self.sites[ranges(posting_starts[block], hit_counts[block])]
            passages, diagonals = self._regions(
                np.repeat(positions[block], hit_counts[block]) - sites, sites
            )
            if len(passages):
                matches.append(self._align(text, passages, diagonals))
        return np.concatenate(matches, axis=1)

    def _regions(
        self, diagonals: np.ndarray, sites: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate passages that meet the hit threshold in a band, each with that band's lowest diagonal.

        Bands are two steps wide and start at every step. Even bands are counted first, then odd bands.
        """
        regions = []
        for parity in (0, 1):
            bands = (diagonals - parity * self.band_step) // (
                2 * self.band_step
            ) * 2 + parity
            hits = np.sort(bands << 32 | sites)
            first_sites = hits & 0xFFFFFFFF
            last_indices = np.arange(len(hits)) + self.hits_needed[first_sites] - 1
            distances = hits.take(last_indices, mode="clip") - hits
            candidates = np.flatnonzero(
                (distances <= self.matching.length - self.matching.q)
                & (last_indices < len(hits))
            )

            first_passages = np.searchsorted(
                self.starts + self.sizes,
                first_sites[candidates] + distances[candidates] + self.matching.q,
            )
            passage_counts = np.maximum(
                np.searchsorted(self.starts, first_sites[candidates], "right")
                - first_passages,
                0,
            )
            regions.append(
                np.repeat(hits[candidates] - first_sites[candidates], passage_counts)
                | ranges(first_passages, passage_counts)
            )
        regions = np.unique(np.concatenate(regions))
        return regions & 0xFFFFFFFF, (regions >> 32) * self.band_step

    def _align(
        self, text: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Compute banded edit distances for all candidates, one DP row at a time. A match may start anywhere."""
        starts = self.starts[passages]
        sizes = self.sizes[passages]
        band_offsets = np.arange(2 * self.band_step, dtype=np.int32)[:, None]
        passage_symbols = self.symbols.take(
            starts + np.arange(sizes.max())[:, None], mode="clip"
        )
        text_symbols = text.take(
            starts + diagonals + np.arange(sizes.max() + len(band_offsets))[:, None],
            mode="clip",
        )
        costs = np.zeros((len(band_offsets), len(passages)), np.int32)
        for row, symbols in enumerate(passage_symbols):
            next_costs = costs + (
                text_symbols[row : row + len(band_offsets)] != symbols
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            np.copyto(
                costs,
                np.minimum.accumulate(next_costs - band_offsets) + band_offsets,
                where=row < sizes,
            )
        matches = np.stack(
            [
                passages,
                starts + diagonals + sizes + costs.argmin(axis=0),
                costs.min(axis=0),
            ]
        )
        return matches[:, matches[2] <= self.matching.edit_budget(sizes)]
