"""Count the links within a large group of near-duplicates without pairwise comparisons.

Jaccard distance is a metric, so by the triangle inequality any two sets within half the maximum distance of a third
set are linked. That third set is the bucket's centre: the shingles present in a majority of its sets. The sets within
this radius form the bucket's core, and finding them takes one comparison per set.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwinnow.llm import corpus, tiles
from tabwinnow.sources.workspace import checkpoint, checkpoint_with_metrics


def link_cores(sets: DataFrame, threshold: float) -> DataFrame:
    """For each ``set_id`` in a core, return the number of ``rows`` in the rest of the core and one ``connected`` set.

    Each row of ``sets`` has the set's ``copies`` and ``shingles``, and the ``name``, ``members`` and ``elements`` of
    one bucket. The centre is replicated to every block of its bucket, so no task processes more than a block.
    """
    num_blocks = tiles.block_count(
        sets.sparkSession, F.col("members"), F.col("elements")
    )
    sets = checkpoint(
        sets.withColumns(
            {"blocks": num_blocks, "block": tiles.assign_block(num_blocks)}
        )
    )
    centres = _bucket_centres(sets).select(
        "name", "centre", F.explode(F.sequence(F.lit(1), "blocks")).alias("block")
    )

    intersection_size = F.size(F.array_intersect("shingles", "centre"))
    similarity = intersection_size / (
        F.size("shingles") + F.size("centre") - intersection_size
    )
    core_sets = sets.join(centres.hint("shuffle_hash"), ["name", "block"]).filter(
        similarity > (1 + threshold) / 2
    )
    core_sets = checkpoint(core_sets.select("name", "set_id", "copies"))

    core_stats = core_sets.groupBy("name").agg(
        F.sum("copies").alias("core_rows"), F.min("set_id").alias("connected")
    )
    linked = core_sets.join(
        corpus.with_join_hint(*checkpoint_with_metrics(core_stats, "count(*)")), "name"
    )
    return checkpoint(
        linked.selectExpr("set_id", "core_rows - copies AS rows", "connected")
    )


def _bucket_centres(sets: DataFrame) -> DataFrame:
    """Compute the ``centre`` of each bucket that has one. Its size is at most twice the bucket's mean set size."""
    counts = (
        sets.withColumn("shingle", F.explode("shingles"))
        .groupBy("name", "members", "blocks", "shingle")
        .count()
    )
    return (
        counts.filter("2 * count > members")
        .groupBy("name", "blocks")
        .agg(F.collect_list("shingle").alias("centre"))
    )
