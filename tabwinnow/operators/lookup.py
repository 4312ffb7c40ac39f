"""Key-value lookup joins that handle high-cardinality and skewed join keys."""

from bisect import bisect_right
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwinnow import limits
from tabwinnow.functions import sql

# In a shuffle join, each of the MAX_HOT_KEYS most frequent keys is spread over NUM_SALTS salts. Any other key
# accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1024
NUM_SALTS = 256

# Size of one entry in a join's hash table, excluding string data.
ENTRY_BYTES = 64

WORKING_COLUMNS = ("key", "value", "salt", "row_salt")


@dataclass(frozen=True)
class Lookup:
    """A left join to ``entries`` on the join key ``column`` that writes the matched value to the column ``into``.

    ``entries`` has two columns, a unique key and its value, and ``size_bytes`` is its measured size.
    The join is null-safe, and unmatched rows get null. ``tallies`` holds row counts per key for hot key
    detection. If omitted, the counts are computed from the input, which is not possible for a stream.
    """

    column: str
    into: str
    entries: DataFrame
    size_bytes: int
    tallies: DataFrame | None = None


def apply_lookups(df: DataFrame, lookups: Iterable[Lookup], row_key: str) -> DataFrame:
    """Apply lookups, broadcasting those that together fit the limit and using salted shuffle joins for the rest."""
    lookups = sorted(lookups, key=lambda lookup: lookup.size_bytes)
    cumulative_bytes = list(accumulate(lookup.size_bytes for lookup in lookups))
    num_broadcast = bisect_right(
        cumulative_bytes, limits.BROADCAST_BYTES.of(df.sparkSession)
    )
    key, value, salt, row_salt = (
        sql.unique_name(f"lookup_{suffix}", df.columns) for suffix in WORKING_COLUMNS
    )
    result = df
    if num_broadcast < len(lookups):
        # Hashing the partition id spreads duplicate rows across salts and is stable across task retries.
        salt_expr = (
            f"pmod(xxhash64({sql.quote(row_key)}, spark_partition_id()), {NUM_SALTS})"
        )
        result = df.selectExpr("*", f"{salt_expr} AS {row_salt}")
    for index, lookup in enumerate(lookups):
        join_key = sql.quote(lookup.column)
        entries = lookup.entries.toDF(key, value)
        condition = f"{join_key} <=> {key}"
        if index < num_broadcast:
            entries = F.broadcast(entries)
        else:
            hot_hashes = _hot_key_hashes(
                df.groupBy(join_key).count()
                if lookup.tallies is None
                else lookup.tallies
            )
            salts = f"sequence(0L, IF(xxhash64({key}) IN ({hot_hashes}), {NUM_SALTS - 1}, 0))"
            entries = entries.selectExpr("*", f"explode_outer({salts}) AS {salt}").hint(
                "merge"
            )
            condition += f" AND {salt} = IF(xxhash64({join_key}) IN ({hot_hashes}), {row_salt}, 0)"
        joined = result.join(entries, F.expr(condition), "left")
        result = joined.withColumn(lookup.into, F.expr(value)).drop(key, value, salt)
    return result.drop(row_salt)


def _hot_key_hashes(key_counts: DataFrame) -> str:
    """Return the hashes of null and the most frequent keys as a SQL list."""
    repeated_keys = (
        key_counts.toDF("key", "times")
        .filter("times > 1")
        .selectExpr("xxhash64(key) AS code", "times")
    )
    hot_keys = (
        repeated_keys.orderBy(F.desc("times"), "code").limit(MAX_HOT_KEYS).collect()
    )
    return ", ".join(["xxhash64(NULL)", *(f"{row.code}L" for row in hot_keys)])
