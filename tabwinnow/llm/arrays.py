"""Helpers for processing texts as flat NumPy arrays. A ragged array is a pair of flattened values and item lengths."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_FIRST, MIX_SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + GOLDEN
    for shift, multiplier in ((30, MIX_FIRST), (27, MIX_SECOND)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each item."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each item of a ragged array. Empty items sum to 0."""
    totals = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    totals[lengths > 0] = np.add.reduceat(values, start_offsets(lengths)[lengths > 0])
    return totals


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]])
    )


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each. The sort merges runs that are already sorted."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = run_starts(keys)
    return keys[group_starts], np.add.reduceat(
        counts[order].astype(np.int64), group_starts
    )


def blocks(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total weight, excluding the last item, is at most ``limit``."""
    boundaries = [*run_starts(start_offsets(weights) // limit).tolist(), len(weights)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def text_blocks(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return blocks(pc.binary_length(texts).to_numpy().astype(np.int64) + 1, max_bytes)


def to_ragged(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert numeric lists to a ragged array. Null lists are treated as empty."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).fill_null(
        0
    ).to_numpy().astype(np.int64)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of the texts as a ragged array. The input must not contain nulls."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def map_characters(
    texts: pa.Array, char_to_int: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Map characters to a ragged array of integers. ``char_to_int`` is called once per distinct character."""
    code_points = np.frombuffer(
        str(utf8_bytes(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    lookup = np.bincount(code_points).astype(bool).astype(np.uint32)
    present = np.flatnonzero(lookup)
    lookup[present] = [char_to_int(chr(code_point)) for code_point in present.tolist()]
    return lookup.take(code_points), pc.utf8_length(texts).to_numpy().astype(np.int64)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace. Return the distinct words, the flattened indices into them and per-text lengths."""
    fields = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(fields.flatten()).to_numpy() > 0
    words = fields.flatten().filter(non_empty).dictionary_encode()
    lengths = segment_sums(
        non_empty.astype(np.int64), pc.list_value_length(fields).to_numpy()
    )
    return words.dictionary, words.indices.to_numpy(), lengths


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word by summing the hashes of its (position, byte) pairs."""
    data, lengths = utf8_bytes(words)
    return segment_sums(mix64(ranges(0, lengths) << 8 | data), lengths)
