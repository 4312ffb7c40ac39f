"""Vectorized multi-step weight search over a batch of cells.

A batch is a matrix with one row per field, in the order weight, value, res, max, min. NaN represents null.
Each cell has its own RNG stream, so its result does not depend on the other cells in the batch.
"""

import numpy as np

# A 64-bit multiplicative generator from Steele and Vigna, "Computationally easy, spectrally good
# multipliers for congruential pseudorandom number generators", 2022. Its state must be odd.
MULTIPLIER = 0xF1357AEA2E62A9C5

CELLS_IN_CACHE = 8192
STEPS_PER_CHECK = 24


def advance_streams(streams: np.ndarray, num_draws: int) -> np.ndarray:
    """Return the RNG states after skipping ahead by ``num_draws`` draws."""
    return (streams | np.uint64(1)) * np.uint64(pow(MULTIPLIER, num_draws, 2**64))


def draw(streams: np.ndarray) -> np.ndarray:
    """Sample a uniform value in [0, 1) from each RNG stream, advancing its state in place."""
    uniform = (streams >> np.uint64(11)).view(np.int64) * 2.0**-53
    streams *= np.uint64(MULTIPLIER)
    return uniform


def advance(
    cells: np.ndarray, streams: np.ndarray, cut: float, rule: str, steps: int
) -> np.ndarray:
    """Run ``steps`` update steps without skipping any and return the updated cells."""
    weight, value, res, high, low = cells
    streams = advance_streams(streams, 0)
    for _ in range(steps):
        above, below = res > cut, res < cut
        new_high = np.where(above, weight, high)
        new_low = np.where(below, weight, low)
        if rule == "lagged":
            weight, res = low + (high - low) * draw(streams), weight * value
        else:
            weight = new_low + (new_high - new_low) * draw(streams)
            if rule == "null_on_tie":
                weight[~(above | below)] = np.nan
            res = weight * value
        high, low = new_high, new_low
    return np.stack([weight, value, res, high, low])


def is_settled(cells: np.ndarray, cut: float, rule: str) -> np.ndarray:
    """Flag cells where no further step can change the bracket or null the weight. Assumes at least one prior step."""
    weight, value, res, high, low = cells
    is_null = np.isnan(res) & (np.isnan(value) | np.isnan(weight))
    if rule == "lagged":
        collapsed = (low == high) & (weight == low)
        only_ties = (
            (res == cut)
            & (weight * value == cut)
            & (low * value == cut)
            & (high * value == cut)
        )
        return is_null | collapsed | only_ties
    min_res_above_low = np.minimum(np.nextafter(low, high) * value, high * value)
    max_res_below_high = np.maximum(np.nextafter(high, low) * value, low * value)
    if rule == "null_on_tie":
        return (
            is_null
            | ((low == high) & (res != cut))
            | ((min_res_above_low > cut) & (max_res_below_high < cut))
        )
    return (
        is_null
        | (low == high)
        | ((min_res_above_low >= cut) & (max_res_below_high <= cut))
    )


def search(
    cells: np.ndarray, streams: np.ndarray, cut: float, rule: str, steps: int
) -> np.ndarray:
    """Return a result bitwise identical to :func:`advance`, skipping steps that cannot affect it.

    A bracket shrinks to adjacent doubles in about a hundred steps. After that, a cell's state depends
    only on its last two random draws, so the search skips ahead to those.
    """
    cells = cells.copy()
    skippable_steps = max(0, steps - 2)
    active = np.arange(cells.shape[1])
    for step in range(0, skippable_steps, STEPS_PER_CHECK):
        num_steps = min(STEPS_PER_CHECK, skippable_steps - step)
        settled = np.zeros(len(active), bool)
        for start in range(0, len(active), CELLS_IN_CACHE):
            chunk = active[start : start + CELLS_IN_CACHE]
            updated = advance(
                cells.take(chunk, axis=1),
                advance_streams(streams[chunk], step),
                cut,
                rule,
                num_steps,
            )
            cells[:, chunk] = updated
            settled[start : start + CELLS_IN_CACHE] = is_settled(updated, cut, rule)
        active = active[~settled]
    return advance(
        cells,
        advance_streams(streams, skippable_steps),
        cut,
        rule,
        steps - skippable_steps,
    )


def trace_convergence(
    values: np.ndarray,
    streams: np.ndarray,
    cut: float,
    rule: str,
    eval_steps: list[int],
    tolerance: float,
):
    """Run the search from scratch and count the converged, nulled and inverted cells at each of ``eval_steps``."""
    counts = np.zeros((len(eval_steps), 3), np.int64)
    for start in range(0, len(values), CELLS_IN_CACHE):
        value = values[start : start + CELLS_IN_CACHE]
        chunk_streams = advance_streams(streams[start : start + CELLS_IN_CACHE], 0)
        target = np.divide(cut, value, out=np.ones_like(value), where=value > cut)
        weight = draw(chunk_streams)
        cells = np.stack(
            [weight, value, weight * value, np.ones_like(value), np.zeros_like(value)]
        )
        for i, (prev_step, step) in enumerate(zip([0, *eval_steps], eval_steps)):
            cells = advance(
                cells,
                advance_streams(chunk_streams, prev_step),
                cut,
                rule,
                step - prev_step,
            )
            weight, _, _, high, low = cells
            counts[i] += np.sum(
                [abs(weight - target) <= tolerance, np.isnan(weight), low > high],
                axis=1,
            )
    return counts
