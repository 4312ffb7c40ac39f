"""Deterministic random values derived from a seed and a row key.

Unlike ``rand()``, they do not depend on row order or partitioning. Task retries, job restarts and
micro-batch replays all produce the same values, so no caching is needed for consistency.
"""

from tabwinnow.functions import sql

DEFAULT_SEED = 42

# A double can represent 53 random bits exactly.
RANDOM_BITS = 53


def keyed_hash(seed: int, salt: str, *keys: str) -> str:
    """Hash the keys to 64 random bits. Different salts give independent values, even with the same seed."""
    return f"xxhash64(xxhash64({int(seed)}L, {sql.text(salt)}), {', '.join(keys)})"


def ticket(seed: int, salt: str, *keys: str) -> str:
    """Return a uniform random integer in [0, 2**RANDOM_BITS)."""
    return f"shiftrightunsigned({keyed_hash(seed, salt, *keys)}, {64 - RANDOM_BITS})"


def uniform(seed: int, salt: str, *keys: str) -> str:
    """Return a uniform random double in [0, 1)."""
    return f"({ticket(seed, salt, *keys)} * {sql.double(2.0**-RANDOM_BITS)})"


def between(start: str, end: str, random_value: str) -> str:
    """Scale a ``uniform`` value to the range between two bounds, which may be given in either order."""
    return f"({start} + ({end} - {start}) * {random_value})"
