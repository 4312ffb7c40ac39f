"""A Bloom filter that stores counts on a logarithmic scale (Talbot and Osborne, EMNLP 2007)."""

import math
from dataclasses import dataclass

import numpy as np

from tabwinnow.llm.arrays import GOLDEN, mix64

BITS_SET_PER_EVENT = 5


@dataclass(frozen=True)
class LogFrequencyCode:
    """Encodes counts into a bit array and decodes them.

    A count is quantised to level ``1 + floor(log(count, base))``, and its key is inserted once per level up to that.
    A lookup probes successive levels until one is missing. Levels are therefore never underestimated, and the chance
    of an overestimate, about 1% at 12 ``bits_per_event``, decays geometrically with its size. All bits of an event
    (a key and level pair) are in one 64-bit word, so each probe needs a single memory access.
    """

    base: float = 2.0
    bits_per_event: int = 12

    def __post_init__(self):
        if self.base < 1.2 or self.bits_per_event < 1:
            raise ValueError(
                f"{self} needs a base of at least 1.2 and at least one bit per event"
            )

    @property
    def floors(self) -> np.ndarray:
        """The minimum count of each level, starting at level 1. Levels that contain no integer are omitted."""
        return np.unique(
            np.ceil(
                float(self.base) ** np.arange(math.ceil(math.log(2**63, self.base)) + 1)
            )
        )

    def write(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a filter sized to fit the counts and return its 64-bit words."""
        levels = np.searchsorted(self.floors, counts, "right")
        words = np.zeros(levels.sum() * self.bits_per_event // 64 + 1, np.uint64)
        for level in range(1, levels.max(initial=0) + 1):
            np.bitwise_or.at(words, *_event_bits(keys, level, len(words)))
            keys = keys[levels > level]
            levels = levels[levels > level]
        return words

    def read(self, words: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the level of each key, or 0 if the key is not in the filter."""
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.arange(len(keys))
        for level in range(1, len(self.floors)):
            word_indices, masks = _event_bits(keys[active_indices], level, len(words))
            active_indices = active_indices[words[word_indices] & masks == masks]
            if not len(active_indices):
                break
            levels[active_indices] = level
        return levels

    def estimates(self, levels: np.ndarray) -> np.ndarray:
        """Estimate counts as the midpoint of each level's range."""
        floors = self.floors
        return np.append(0, (floors[:-1] + floors[1:] - 1) / 2)[levels]


def _event_bits(
    keys: np.ndarray, level: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each key at the given level."""
    hashes = mix64(keys + np.uint64([level]) * GOLDEN)
    masks = np.zeros_like(hashes)
    for shift in range(0, 6 * BITS_SET_PER_EVENT, 6):
        masks |= 1 << (hashes >> shift & 63)
    return ((hashes >> 32) * num_words >> 32).view(np.int64), masks
