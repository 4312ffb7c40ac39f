"""A counting quotient filter, built and read in bulk (Pandey et al., SIGMOD 2017)."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tabwinnow.llm.arrays import ranges, start_offsets, segment_sums, sum_by_key

MAX_LOAD = 0.9


@dataclass(frozen=True)
class QuotientFilter:
    """Stores fingerprint counts losslessly, so filters of different sizes can be merged.

    The high bits of a fingerprint (the quotient) select its home slot; a slot stores only the remainder. Remainders
    with the same quotient form a sorted run, which starts at the home slot or directly after the previous run.
    A count above one is stored after its remainder, one digit per slot. Three bit vectors mark the ``occupied``
    quotients, the last slot of each run (``run_ends``), and the slots that hold counter ``digits``.
    """

    quotient_bits: int
    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    digits: bytes
    slots: bytes

    SCHEMA = "quotient_bits bigint, remainder_bits bigint, occupied binary, run_ends binary, digits binary, slots binary"

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
    ) -> "QuotientFilter":
        """Build the smallest filter for a non-empty array of fingerprints, summing the counts of duplicates."""
        fingerprints, counts = sum_by_key(fingerprints, counts)
        quotient_bits = min(
            int((len(counts) + (counts > 1).sum()) / MAX_LOAD).bit_length(),
            fingerprint_bits - 1,
        )
        remainder_bits = fingerprint_bits - quotient_bits
        quotients = fingerprints >> remainder_bits

        widths = 1 + sum(
            (counts - 1) >> shift > 0 for shift in range(0, 63, remainder_bits)
        )
        packed_starts = start_offsets(widths)
        entry_starts = packed_starts + np.maximum.accumulate(quotients - packed_starts)
        positions = ranges(entry_starts, widths)
        offsets = ranges(0, widths)
        count_digits = np.repeat(counts - 1, widths) >> (
            np.maximum(offsets - 1, 0) * remainder_bits
        )

        slots = np.zeros(positions[-1] + 1, "<i8")
        slots[positions] = np.where(
            offsets, count_digits, np.repeat(fingerprints, widths)
        ) & ((1 << remainder_bits) - 1)
        is_run_end = np.append(quotients[1:] != quotients[:-1], True)
        return cls(
            quotient_bits,
            remainder_bits,
            occupied=_to_bit_vector(quotients),
            run_ends=_to_bit_vector((entry_starts + widths - 1)[is_run_end]),
            digits=_to_bit_vector(positions[offsets > 0]),
            slots=slots.view(np.uint8)
            .reshape(-1, 8)[:, : (remainder_bits + 7) // 8]
            .tobytes(),
        )

    @classmethod
    def merge(cls, filters: Iterable["QuotientFilter"]) -> "QuotientFilter":
        """Merge filters by summing their counts. Each yields its entries in order, so this merges sorted lists."""
        filters = list(filters)
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        return cls.of(
            fingerprints, counts, filters[0].quotient_bits + filters[0].remainder_bits
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted fingerprints and their counts. The n-th occupied quotient maps to the n-th run."""
        quotients = _set_bit_positions(self.occupied)
        ends = _set_bit_positions(self.run_ends) + 1
        starts = np.maximum(quotients, np.append(0, ends[:-1]))
        positions = ranges(starts, ends - starts)

        slot_bytes = np.frombuffer(self.slots, np.uint8).reshape(ends[-1], -1)[
            positions
        ]
        values = slot_bytes.astype(np.int64) @ (1 << 8 * np.arange(slot_bytes.shape[1]))
        entry_starts = np.flatnonzero(
            ~np.isin(positions, _set_bit_positions(self.digits))
        )
        widths = np.diff(entry_starts, append=len(positions)) - 1
        extra_counts = segment_sums(
            values[ranges(entry_starts + 1, widths)]
            << (ranges(0, widths) * self.remainder_bits),
            widths,
        )
        return (
            np.repeat(quotients, ends - starts)[entry_starts] << self.remainder_bits
            | values[entry_starts],
            1 + extra_counts,
        )


def _to_bit_vector(positions: np.ndarray) -> bytes:
    return np.packbits(np.bincount(positions) > 0).tobytes()


def _set_bit_positions(vector: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(vector, np.uint8)))
