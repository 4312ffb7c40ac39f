"""Jaccard similarity self-join on word n-grams, and near-duplicate removal based on it.

1. Texts with identical shingle sets are collapsed into one set.
2. :mod:`~tabwinnow.llm.chosen_path` assigns the sets to buckets.
3. In oversized buckets, :mod:`~tabwinnow.llm.cores` counts the guaranteed links. All other pairs are assigned to tiles.
4. Each tile compares the sketches of its sets pairwise and keeps only the sets that are in a candidate pair.
5. The candidates' texts are read again, and the tile computes the exact similarities.
6. Instead of pairs, a tile emits a link count and one connected set per set. Connected components form the clusters.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwinnow.limits import KIB
from tabwinnow.llm import components, corpus
from tabwinnow.llm.chosen_path import SIGNATURE_SAMPLES, ChosenPath, buckets_of
from tabwinnow.llm.components import label_components
from tabwinnow.llm.cores import link_cores
from tabwinnow.llm.shingles import intersection_sizes, shingle_sets, summarise_sets
from tabwinnow.llm.tiles import group_by_tile, candidate_pair_mask, assign_tiles
from tabwinnow.session import with_default_settings
from tabwinnow.sources.workspace import checkpoint, checkpoint_with_metrics

SHINGLE_BLOCK_BYTES = 512 * KIB


def link_similar(
    docs: DataFrame, width: int = 5, search: ChosenPath = ChosenPath()
) -> DataFrame:
    """Link rows whose sets of ``width``-word shingles meet the similarity threshold, and cluster the linked rows.

    Returns one row per input row: ``doc_id``; ``class_id``, the smallest id in its cluster; ``n_links``, the number of
    other rows that meet the threshold with it, including duplicates; ``class_size``; and ``kept``, true for the row
    with the smallest id and its exact duplicates. Null ids sort last. Every link is verified against the full shingle
    sets, and ``search`` controls the false negative rate.

    Words are split on ASCII whitespace and are case-insensitive. Texts shorter than a shingle are linked only if their
    words are identical, so null and empty texts form one cluster. Texts are never truncated, duplicate rows and rows
    with a null id each get an output row, other columns are ignored, and empty input gives empty output.
    """
    return _dedup_decisions(docs, width, search).select(
        "row_key.doc_id", "class_id", "n_links", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, search: ChosenPath = ChosenPath()
) -> DataFrame:
    """Keep only the row with the smallest id in each cluster found by :func:`link_similar`."""
    return corpus.apply_dedup_decisions(
        docs, _dedup_decisions(docs, width, search).filter("class_size > 1")
    )


def _dedup_decisions(docs: DataFrame, width: int, search: ChosenPath) -> DataFrame:
    if width < 1:
        raise ValueError("a shingle needs at least one word")
    texts_df = corpus.texts(docs).select(corpus.row_key().alias("row_key"), "text")
    seed = search.seed
    summary = corpus.map_text_blocks(
        lambda texts: summarise_sets(
            shingle_sets(texts, width), SIGNATURE_SAMPLES, seed
        ),
        "digest binary, size bigint, signature array<int>, sketch binary",
        block_bytes=SHINGLE_BLOCK_BYTES,
    )
    with with_default_settings(docs.sparkSession, corpus.SHUFFLE_CLEANUP_CONF):
        summaries_df = checkpoint(
            texts_df.select("row_key", summary.alias("summary")).select(
                "row_key", "summary.*"
            )
        )
        distinct_df = summaries_df.groupBy("digest").agg(
            F.min("row_key").alias("row_key"),
            F.count("*").alias("copies"),
            *(
                F.any_value(name).alias(name)
                for name in ("size", "signature", "sketch")
            ),
        )
        sets_df = checkpoint(
            distinct_df.withColumn("set_id", F.monotonically_increasing_id())
        )
        clusters_df = _build_clusters(
            sets_df, _find_links(texts_df, sets_df, width, search)
        )
    return summaries_df.join(clusters_df, "digest").selectExpr(
        "row_key",
        "winner.doc_id AS class_id",
        "n_links",
        "class_size",
        "row_key = winner AS kept",
    )


def _find_links(
    texts_df: DataFrame, sets_df: DataFrame, width: int, search: ChosenPath
) -> DataFrame:
    """Return the number of linked ``rows`` and one ``connected`` set for each linked ``set_id``, per core or tile."""
    is_oversized = f"buckets[0].members > {search.bucket_limit}"
    members_df = sets_df.drop("digest", "signature").join(
        buckets_of(sets_df, search).hint("shuffle_hash"), "set_id"
    )
    members_df, oversized_count = checkpoint_with_metrics(
        members_df, f"count_if({is_oversized})"
    )
    if not oversized_count:
        return _link_tiles(
            texts_df,
            assign_tiles(members_df.withColumn("in_core", F.lit(False))),
            width,
            search,
        )

    oversized_df = members_df.filter(is_oversized).select(
        "set_id", "row_key", "copies", F.inline(F.slice("buckets", 1, 1))
    )
    core_links_df = link_cores(
        _with_shingles(oversized_df, oversized_count, texts_df, width), search.threshold
    )
    in_core_df = core_links_df.select("set_id", F.lit(True).alias("in_core"))
    flagged_df = members_df.join(
        in_core_df.hint("shuffle_hash"), "set_id", "left"
    ).fillna(False, "in_core")
    return core_links_df.unionByName(
        _link_tiles(texts_df, assign_tiles(flagged_df), width, search)
    )


def _with_shingles(
    df: DataFrame, row_count: int, texts_df: DataFrame, width: int
) -> DataFrame:
    """Add a ``shingles`` column to ``df``, joined on ``row_key``. Its ``row_count`` determines the join hint."""
    shingles = corpus.map_text_blocks(
        lambda texts: shingle_sets(texts, width),
        "array<bigint>",
        block_bytes=SHINGLE_BLOCK_BYTES,
    )
    matched_df = texts_df.join(
        corpus.with_join_hint(df.select("row_key"), row_count), "row_key", "left_semi"
    )
    shingles_df = matched_df.dropDuplicates(["row_key"]).select(
        "row_key", shingles.alias("shingles")
    )
    return shingles_df.join(df.hint("shuffle_hash"), "row_key")


def _link_tiles(
    texts_df: DataFrame, tiled_df: DataFrame, width: int, search: ChosenPath
) -> DataFrame:
    threshold = search.threshold
    min_agreement = search.min_agreement

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.filter(
            candidate_pair_mask(tile, threshold, min_agreement).any(axis=1)
        )

    def verify_candidates(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("set_id")
        ids = tile["set_id"].to_numpy()
        sizes = tile["size"].to_numpy()
        overlaps = intersection_sizes(tile["shingles"])
        linked = candidate_pair_mask(tile, threshold, min_agreement)
        linked &= overlaps / (np.add.outer(sizes, sizes) - overlaps) >= threshold
        columns = {
            "set_id": ids,
            "rows": linked @ tile["copies"].to_numpy(),
            "connected": ids[label_components(linked)],
        }
        return pa.table(columns).filter(linked.any(axis=1))

    filtered_df = group_by_tile(tiled_df).applyInArrow(
        filter_candidates, tiled_df.schema
    )
    candidates_df, candidate_count = checkpoint_with_metrics(filtered_df, "count(*)")
    candidate_tiles = group_by_tile(
        _with_shingles(candidates_df, candidate_count, texts_df, width)
    )
    return checkpoint(
        candidate_tiles.applyInArrow(
            verify_candidates, "set_id bigint, rows bigint, connected bigint"
        )
    )


def _build_clusters(sets_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return each set's ``digest``, the ``n_links`` of its rows, and its cluster's ``winner`` and ``class_size``."""
    roots_df = components.find_component_roots(
        links_df.select("set_id", "connected")
    ).toDF("set_id", "root")
    link_counts_df = links_df.groupBy("set_id").agg(F.sum("rows").alias("rows"))
    joined_df = sets_df.join(link_counts_df, "set_id", "left").join(
        roots_df, "set_id", "left"
    )
    members_df = checkpoint(
        joined_df.selectExpr(
            "digest",
            "row_key",
            "copies",
            "coalesce(root, set_id) AS root",
            "copies - 1 + coalesce(rows, 0) AS n_links",
        )
    )
    clusters_df = members_df.groupBy("root").agg(
        F.min("row_key").alias("winner"), F.sum("copies").alias("class_size")
    )
    # Checkpoint both join sides so Spark can split partitions skewed by a very large cluster or a heavily duplicated set.
    return checkpoint(
        members_df.join(checkpoint(clusters_df), "root").select(
            "digest", "n_links", "winner", "class_size"
        )
    )
