"""Word n-gram shingling, MinHash signatures and pairwise set intersection sizes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabwinnow.llm.arrays import (
    to_list_array,
    to_struct_array,
    hash_words,
    mix64,
    to_ragged,
    ranges,
    run_starts,
    split_words,
    start_offsets,
)

# Number of incidence matrix cells to multiply per block.
INCIDENCE_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, shingle_size: int) -> pa.Array:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_size`` lowercase words.

    A shorter text, even an empty one, produces a single shingle containing all its words.
    """
    words, word_indices, lengths = split_words(pc.utf8_lower(texts))
    starts = start_offsets(lengths + shingle_size)
    padded = np.zeros(len(word_indices) + shingle_size * len(texts), np.uint64)
    padded[ranges(starts, lengths)] = hash_words(words)[word_indices]
    hashes = padded[: len(padded) - shingle_size + 1]
    for offset in range(1, shingle_size):
        hashes = mix64(hashes) + padded[offset : offset + len(hashes)]

    stops = starts + np.maximum(lengths - shingle_size + 1, 1)
    sorted_hashes = (
        np.sort(hashes[start:stop].view(np.int64))
        for start, stop in zip(starts.tolist(), stops.tolist())
    )
    sets = [text_hashes[run_starts(text_hashes)] for text_hashes in sorted_hashes]
    return to_list_array(
        np.concatenate(sets), np.array([len(shingles) for shingles in sets])
    )


def summarise_sets(sets: pa.Array, num_hashes: int, seed: int) -> pa.Array:
    """Return each set's 128-bit ``digest``, ``size``, MinHash ``signature`` and ``sketch`` (one byte per hash)."""
    shingles, sizes = to_ragged(sets)
    starts = start_offsets(sizes)
    tokens = shingles.astype(np.uint32)
    multipliers = (
        mix64(mix64(np.int64([seed])) + np.arange(num_hashes, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    signatures = np.stack(
        [
            np.minimum.reduceat(tokens * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )
    return to_struct_array(
        digest=pa.array(
            [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, starts[1:])
            ]
        ),
        size=sizes,
        signature=to_list_array(
            signatures.view(np.int32).ravel(), np.full(len(sizes), num_hashes)
        ),
        sketch=pa.array([row.tobytes() for row in mix64(signatures).astype(np.uint8)]),
    )


def intersection_sizes(sets: pa.Array) -> np.ndarray:
    """Return pairwise intersection sizes. Elements unique to one set are skipped, so the diagonal undercounts."""
    elements, sizes = to_ragged(sets)
    order = np.argsort(elements)
    frequencies = np.diff(run_starts(elements[order]), append=len(elements))
    rows = np.repeat(np.arange(len(sizes)), sizes)[
        order[np.repeat(frequencies > 1, frequencies)]
    ]
    columns = np.repeat(
        np.arange((frequencies > 1).sum()), frequencies[frequencies > 1]
    )

    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)
    block_starts = run_starts(columns // max(1, INCIDENCE_CELLS // len(sizes)))
    for block_rows, block_columns in zip(
        np.split(rows, block_starts)[1:], np.split(columns, block_starts)[1:]
    ):
        incidence = np.zeros(
            (len(sizes), block_columns[-1] - block_columns[0] + 1), np.float32
        )
        incidence[block_rows, block_columns - block_columns[0]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps
