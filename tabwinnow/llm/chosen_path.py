"""Chosen Path candidate buckets for set similarity joins (Christiani, Pagh and Sivertsen, ICDE 2018).

A run starts with all sets in one node. A node samples ``1 / threshold`` positions of the MinHash signature on
average, and partitions its sets by their token at each of those positions. Two sets at the threshold therefore share
one child on average, while less similar sets tend to be separated.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwinnow.llm import corpus
from tabwinnow.sources.workspace import checkpoint, checkpoint_with_metrics

SIGNATURE_SAMPLES = 128

# Counting node members requires a shuffle, so it is done only after this many splits.
SPLITS_PER_ROUND = 3

# Each set carries one bit from each of this many samples, used to estimate the similarity within a node.
SAMPLED_BITS = 32


@dataclass(frozen=True)
class ChosenPath:
    """Search parameters for finding sets with a Jaccard similarity of at least ``threshold``.

    A node becomes a bucket if it has at most ``bucket_limit`` sets, is ``max_rounds`` deep, or is dense.
    ``recall`` is a worst-case bound, for a pair exactly at the threshold in the deepest nodes. Pairs that are more
    similar, or have few neighbours, are missed far less often.
    """

    threshold: float = 0.8
    recall: float = 0.999
    bucket_limit: int = 1024
    max_rounds: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (0.1 <= self.threshold <= 1 and 0 < self.recall <= 0.99999):
            raise ValueError(
                "the threshold must be from 0.1 to 1, and the recall above 0 and at most 0.99999"
            )
        if min(self.bucket_limit, self.max_rounds) < 1:
            raise ValueError("bucket_limit and max_rounds must be at least 1")

    @property
    def min_agreement(self) -> int:
        """Minimum matching signature positions for a pair to be compared. Uses 1% of the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()), (1 - self.recall) / 100, "right"
            )
        )

    @property
    def runs(self) -> int:
        """Number of independent runs needed to reach the target recall."""
        agreement = np.linspace(0, 1, SIGNATURE_SAMPLES + 1)
        min_children, extra_child_prob = divmod(1 / self.threshold, 1)
        miss_prob = np.zeros_like(agreement)
        for _ in range(self.max_rounds * SPLITS_PER_ROUND):
            child_miss_prob = 1 - agreement * (1 - miss_prob)
            miss_prob = child_miss_prob**min_children * (
                1 - extra_child_prob * (1 - child_miss_prob)
            )
        miss_prob[: self.min_agreement] = 1
        agreement_pmf = self._agreement_chances()
        return next(
            num_runs
            for num_runs in count(1)
            if agreement_pmf @ miss_prob**num_runs <= 1 - self.recall
        )

    @property
    def dense_similarity(self) -> float:
        """Mean similarity from which all runs combined would compare more pairs than the node contains."""
        return self.threshold * self.runs ** (-1 / (self.max_rounds * SPLITS_PER_ROUND))

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching signature positions for a pair at the threshold."""
        n, p = SIGNATURE_SAMPLES, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
        )


def buckets_of(sets: DataFrame, config: ChosenPath) -> DataFrame:
    """Return the ``buckets`` that each ``set_id`` shares with other sets, given its ``size`` and ``signature``.

    A bucket has a count of ``members``, their total ``elements``, and a ``name`` derived only from its membership,
    so a bucket found by several runs is listed once. Buckets are sorted largest first. All runs are processed
    together, and a node's members are never collected: their count is aggregated and joined back.

    A large group of near-duplicates ends up in a dense node in every run. Those nodes share a centre and are
    merged on it, so the group is compared only once.
    """
    active = sets.select(
        "set_id",
        "size",
        "signature",
        F.sequence(F.lit(1), F.lit(config.runs)).alias("nodes"),
    )
    oversized = f"members > {config.bucket_limit}"
    leaf_dfs, dense_dfs = [], []
    for rounds_left in reversed(range(config.max_rounds)):
        paths, num_oversized_rows = checkpoint_with_metrics(
            _with_node_stats(_expand_paths(active, config)), f"count_if({oversized})"
        )
        if not (num_oversized_rows and rounds_left):
            leaf_dfs.append(paths)
            break
        leaf_dfs.append(paths.filter(f"NOT {oversized}"))

        oversized_nodes = _summarise_nodes(
            paths.filter(oversized), config.dense_similarity
        )
        oversized_nodes, num_nodes, num_dense = checkpoint_with_metrics(
            oversized_nodes, "count(*)", "count_if(dense)"
        )
        members = paths.filter(oversized).join(
            corpus.with_join_hint(oversized_nodes, num_nodes), "node"
        )
        if num_dense:
            dense_dfs.append(
                members.filter("dense").selectExpr(
                    "centre AS node", "set_id", "size", "bits"
                )
            )
        if num_dense == num_nodes:
            break
        nodes_to_split = (
            members.filter("NOT dense")
            .groupBy("set_id")
            .agg(F.collect_list("node").alias("nodes"))
        )
        active = checkpoint(
            active.drop("nodes").join(nodes_to_split.hint("shuffle_hash"), "set_id")
        )
    if dense_dfs:
        leaf_dfs.append(
            _with_node_stats(checkpoint(reduce(DataFrame.union, dense_dfs).distinct()))
        )

    buckets = F.sort_array(
        F.collect_set(F.struct("members", "elements", "name")), asc=False
    )
    return (
        reduce(DataFrame.unionByName, leaf_dfs)
        .groupBy("set_id")
        .agg(buckets.alias("buckets"))
    )


def _expand_paths(active: DataFrame, config: ChosenPath) -> DataFrame:
    """Return a row for each ``node`` that a set reaches in one round, with the set's sampled ``bits``."""
    bits = F.expr(
        " | ".join(
            f"shiftleft(xxhash64(signature[{pos}]) & 1, {pos})"
            for pos in range(SAMPLED_BITS)
        )
    )
    paths = (
        active.withColumn("bits", bits)
        .withColumn("node", F.explode("nodes"))
        .drop("nodes")
    )
    for _ in range(SPLITS_PER_ROUND):
        uniform_sample = F.pmod(
            F.xxhash64(F.lit(config.seed), "node"), F.lit(1 << 32)
        ) / (1 << 32)
        branch = F.explode(
            F.sequence(F.lit(1), F.floor(uniform_sample + 1 / config.threshold))
        )
        pos = F.pmod(
            F.xxhash64(F.lit(config.seed), "node", "branch"), F.lit(SIGNATURE_SAMPLES)
        )
        child = F.xxhash64("node", "branch", F.get("signature", pos.cast("int")))
        paths = paths.withColumn("branch", branch).withColumn("node", child)
    return paths.select("node", "set_id", "size", "bits")


def _with_node_stats(paths: DataFrame) -> DataFrame:
    """Add each node's ``members``, ``elements`` and ``name`` to its rows, and drop singleton nodes."""
    node_stats = paths.groupBy("node").agg(
        F.count("*").alias("members"),
        F.sum("size").alias("elements"),
        F.bit_xor(F.xxhash64("set_id")).alias("name"),
    )
    return paths.join(
        checkpoint(node_stats.filter("members > 1")).hint("shuffle_hash"), "node"
    )


def _summarise_nodes(paths: DataFrame, dense_similarity: float) -> DataFrame:
    """Compute the ``dense`` flag and the ``centre`` (a hash of the majority bits) of each ``node``.

    Two sets agree on a sampled bit with probability (1 + similarity) / 2, so the mean squared bit bias estimates the
    mean similarity.
    """
    bit_biases = [
        2 * F.avg(F.bit_get("bits", F.lit(pos))) - 1 for pos in range(SAMPLED_BITS)
    ]
    return paths.groupBy("node").agg(
        (
            sum(bias * bias for bias in bit_biases) / SAMPLED_BITS >= dense_similarity
        ).alias("dense"),
        F.xxhash64(*(bias > 0 for bias in bit_biases)).alias("centre"),
    )
