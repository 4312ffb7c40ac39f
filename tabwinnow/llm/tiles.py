"""Split buckets of sets into bounded-size tiles so that each unresolved candidate pair is compared exactly once."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tabwinnow.limits import TASK_BYTES
from tabwinnow.llm import corpus
from tabwinnow.llm.arrays import utf8_bytes
from tabwinnow.llm.shingles import intersection_sizes
from tabwinnow.sources.workspace import checkpoint_with_metrics

SETS_PER_BLOCK = 512
TILE = ("bucket", "first_block", "second_block")


def block_count(spark: SparkSession, members: Column, elements: Column) -> Column:
    """Return the number of blocks needed for the given set and element counts so that two blocks fit in one task."""
    return F.ceil(
        F.greatest(members / SETS_PER_BLOCK, elements / (TASK_BYTES.of(spark) / 16))
    )


def assign_block(blocks: Column) -> Column:
    """Hash ``set_id`` to a 1-based block number."""
    return F.pmod(F.xxhash64("set_id"), blocks) + 1


def assign_tiles(members: DataFrame) -> DataFrame:
    """Return one row per set and tile, given the set's ``buckets`` and whether it is ``in_core`` of the first.

    Each row lists the set's ``earlier`` buckets. Two sets that share one are resolved without the current bucket.
    A bucket's core counts as an earlier bucket with the same name.

    Each bucket is hash-partitioned into blocks, and every pair of blocks, including self-pairs, forms a tile. The
    largest group of sets with the same first earlier bucket (``party``) gets dedicated blocks, which are only
    paired with blocks outside that group.
    """
    memberships = members.select(
        "*", F.posexplode("buckets").alias("rank", "own")
    ).select(
        F.col("own.name").alias("bucket"),
        F.slice(
            "buckets.name", 1, F.greatest("rank", F.col("in_core").cast("int"))
        ).alias("earlier"),
        *(
            "own.members",
            "own.elements",
            "set_id",
            "row_key",
            "copies",
            "size",
            "sketch",
        ),
    )
    memberships = memberships.join(
        _largest_groups(memberships), "bucket", "left"
    ).fillna(0, ["party_members", "party_elements"])
    spark = members.sparkSession
    in_group = F.get("earlier", 0) == F.col("party")
    group_blocks = block_count(spark, F.col("party_members"), F.col("party_elements"))
    other_blocks = block_count(
        spark, F.expr("members - party_members"), F.expr("elements - party_elements")
    )
    with_blocks = memberships.select(
        "*",
        F.when(in_group, other_blocks + assign_block(group_blocks))
        .otherwise(assign_block(other_blocks))
        .alias("block"),
        F.when(in_group, other_blocks)
        .otherwise(other_blocks + group_blocks)
        .alias("others"),
    )
    block_pairs = with_blocks.filter("others > 0").withColumn(
        "other", F.explode(F.sequence(F.lit(1), "others"))
    )
    return block_pairs.select(
        F.least("block", "other").alias("first_block"),
        F.greatest("block", "other").alias("second_block"),
        *(
            "bucket",
            "earlier",
            "block",
            "set_id",
            "row_key",
            "copies",
            "size",
            "sketch",
        ),
    )


def _largest_groups(memberships: DataFrame) -> DataFrame:
    """Return the largest group (``party``) of each multi-block ``bucket``, with its set and element counts."""
    group_members = memberships.filter(
        f"members > {SETS_PER_BLOCK} AND size(earlier) > 0"
    ).withColumn("party", F.get("earlier", 0))
    group_sizes = group_members.groupBy("bucket", "party").agg(
        F.count("*").alias("party_members"), F.sum("size").alias("party_elements")
    )
    largest = group_sizes.groupBy("bucket").agg(
        F.max(F.struct("party_members", "party_elements", "party")).alias("top")
    )
    return corpus.with_join_hint(
        *checkpoint_with_metrics(largest.select("bucket", "top.*"), "count(*)")
    )


def group_by_tile(tile_assignments: DataFrame) -> GroupedData:
    """Group by tile. Range partitioning balances rows across tasks; hashing could put several full tiles in one."""
    return tile_assignments.repartitionByRange(*TILE).groupBy(*TILE)


def candidate_pair_mask(
    tile: pa.Table, threshold: float, min_agreement: int
) -> np.ndarray:
    """Return a mask of the pairs to compare in this tile: those that may be similar and share no earlier bucket."""
    sizes = tile["size"].to_numpy()
    blocks = tile["block"].to_numpy()
    mask = intersection_sizes(tile["earlier"]) == 0
    mask &= np.minimum.outer(sizes, sizes) / np.maximum.outer(sizes, sizes) >= threshold
    if tile["first_block"][0] != tile["second_block"][0]:
        mask &= np.not_equal.outer(blocks, blocks)

    sketches = utf8_bytes(tile["sketch"].combine_chunks())[0].reshape(len(tile), -1)
    mask = np.triu(mask, 1)
    for row in np.flatnonzero(mask.any(axis=1)):
        candidates = np.flatnonzero(mask[row])
        match_counts = np.bitwise_count(
            (sketches[candidates] == sketches[row]).view(np.uint64)
        ).sum(axis=1)
        mask[row, candidates] = match_counts >= min_agreement
    return mask | mask.T
