"""Exact deduplication: counting quotient filters find candidate duplicates, and a byte comparison verifies them."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwinnow.llm import corpus
from tabwinnow.llm.arrays import run_starts
from tabwinnow.llm.quotient_filter import QuotientFilter
from tabwinnow.sources.workspace import checkpoint, checkpoint_with_metrics

# Matches any run of ASCII whitespace except a single space, which is already normalised.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

# Target number of fingerprints both for one partition's filters and for one shard's merged filter.
FINGERPRINTS_PER_TASK = 2_000_000


def find_copies(docs: DataFrame, fingerprint_bits: int = 48) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to a single space.

    Returns one row per input row: ``doc_id``; ``keep_id``, the smallest id in its group; ``group_size``; ``kept``;
    and ``text_sha256`` of the normalised text. Null and empty texts form one group. Exactly one row per group is
    kept, even with duplicate rows or ids; null ids sort last. Texts are compared without truncation, other columns
    are ignored, and empty input produces empty output.

    Only texts with a duplicate fingerprint are compared, so fewer ``fingerprint_bits`` (2 to 60) mean smaller
    filters and more comparisons, but never change the result.
    """
    return _dedup_decisions(docs, fingerprint_bits).select(
        "row_key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 48) -> DataFrame:
    """Return the rows that :func:`find_copies` marks as ``kept``."""
    return corpus.apply_dedup_decisions(
        docs, _dedup_decisions(docs, fingerprint_bits).filter("group_size > 1")
    )


def _normalised_text() -> Column:
    return F.regexp_replace("text", IRREGULAR_WHITESPACE_PATTERN, " ").cast("binary")


def _dedup_decisions(docs: DataFrame, num_bits: int) -> DataFrame:
    if not 2 <= num_bits <= 60:
        raise ValueError(f"fingerprint_bits must be from 2 to 60, not {num_bits}")
    texts_df = corpus.texts(docs).select(corpus.row_key().alias("row_key"), "text")
    fingerprint = F.shiftright(
        F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("bigint"), 60 - num_bits
    )
    digests = texts_df.select(
        "row_key", F.sha2(_normalised_text(), 256).alias("text_sha256")
    )
    digests, num_rows = checkpoint_with_metrics(
        digests.withColumn("fingerprint", fingerprint), "count(*)"
    )

    # Both sides of this join are checkpointed, which lets Spark split the skewed partition of a common fingerprint.
    duplicates = checkpoint(
        find_duplicate_fingerprints(digests.select("fingerprint"), num_rows, num_bits)
    )
    joined, num_candidates = checkpoint_with_metrics(
        digests.join(duplicates, "fingerprint", "left"), "count(occurrences)"
    )

    unique = joined.filter("occurrences IS NULL").selectExpr(
        "row_key",
        "row_key.doc_id AS keep_id",
        "1L AS group_size",
        "true AS kept",
        "text_sha256",
    )
    candidates = (
        joined.filter("occurrences IS NOT NULL")
        .select("row_key", "fingerprint", "occurrences")
        .distinct()
    )
    return unique.unionByName(
        _group_by_bytes(
            texts_df.join(corpus.with_join_hint(candidates, num_candidates), "row_key")
        )
    )


def find_duplicate_fingerprints(
    fingerprints: DataFrame, num_rows: int, num_bits: int
) -> DataFrame:
    """Return each ``fingerprint`` that occurs more than once in the ``num_rows`` rows, with its ``occurrences``.

    Each partition counts its fingerprints in one filter per shard, and only the filters are shuffled. A fingerprint
    takes one entry per partition, regardless of its frequency.
    """
    num_tasks = max(
        fingerprints.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_rows / FINGERPRINTS_PER_TASK),
    )
    suffix_bits = max(2, num_bits - (num_tasks - 1).bit_length())

    def build_partition_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sorted_values = np.sort(
            np.concatenate(
                [np.empty(0, np.int64), *(batch[0].to_numpy() for batch in batches)]
            )
        )
        shards, suffixes = np.divmod(sorted_values, 1 << suffix_bits)
        shard_starts = run_starts(shards)
        filters = [
            {
                "shard": shard,
                **vars(
                    QuotientFilter.of(
                        shard_suffixes, np.ones_like(shard_suffixes), suffix_bits
                    )
                ),
            }
            for shard, shard_suffixes in zip(
                shards[shard_starts].tolist(), np.split(suffixes, shard_starts[1:])
            )
        ]
        if filters:
            yield pa.RecordBatch.from_pylist(filters)

    def merge_shard(filters: pa.Table) -> pa.Table:
        merged = QuotientFilter.merge(
            QuotientFilter(**row) for row in filters.drop_columns("shard").to_pylist()
        )
        suffixes, counts = merged.entries()
        full_fingerprints = filters["shard"][0].as_py() << suffix_bits | suffixes
        return pa.table(
            {
                "fingerprint": full_fingerprints[counts > 1],
                "occurrences": counts[counts > 1],
            }
        )

    filters = fingerprints.coalesce(num_tasks).mapInArrow(
        build_partition_filters, f"shard bigint, {QuotientFilter.SCHEMA}"
    )
    return filters.groupBy("shard").applyInArrow(
        merge_shard, "fingerprint bigint, occurrences bigint"
    )


def _group_by_bytes(candidates: DataFrame) -> DataFrame:
    """Group candidate duplicates by the bytes of their normalised text.

    To limit skew, the n rows of a fingerprint are first aggregated with about sqrt(n) salt values, and then one text
    per salt is grouped again. No task receives more than about sqrt(n) rows of the same text.
    """
    salt = F.pmod(F.xxhash64("row_key"), F.floor(F.sqrt("occurrences")))
    salted_groups = candidates.groupBy(
        "fingerprint", salt.alias("slice"), _normalised_text().alias("bytes")
    ).agg(F.sort_array(F.collect_list("row_key")).alias("members"))
    text_window = Window.partitionBy("fingerprint", "bytes")
    groups = salted_groups.select(
        "members",
        F.min(F.col("members")[0]).over(text_window).alias("winner"),
        F.sum(F.size("members")).over(text_window).alias("group_size"),
        F.sha2("bytes", 256).alias("text_sha256"),
    )
    return groups.select(
        "*", F.posexplode("members").alias("place", "row_key")
    ).selectExpr(
        "row_key",
        "winner.doc_id AS keep_id",
        "group_size",
        "place = 0 AND row_key = winner AS kept",
        "text_sha256",
    )
