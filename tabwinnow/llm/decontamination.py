"""Detect and remove documents that contain benchmark passages, allowing for small edits."""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwinnow.limits import ConfigLimit
from tabwinnow.llm import corpus
from tabwinnow.llm.qgram_index import MatchConfig, QGramIndex
from tabwinnow.sources.workspace import checkpoint, checkpoint_with_metrics

# Benchmark characters per index (about 130 MB at the default). Larger benchmarks are searched in multiple passes.
INDEX_CHARACTERS = ConfigLimit("spark.tabwinnow.llm.indexCharacters", 4_000_000)

LEAKS_TYPE = "array<struct<item_id: bigint, start: bigint, end: bigint, share: double, edits: bigint>>"


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and sorted ``leaks`` from a benchmark with ``item_id`` and ``text`` columns.

    Case, punctuation and spacing are ignored; :class:`~tabwinnow.llm.qgram_index.MatchConfig` defines a passage.
    A leak has the ``item_id``, the ``share`` of that item's passages that match, the minimum ``edits`` of any match,
    and the ``start`` and ``end`` of the span covered by their best matches, accurate to within those edits.

    Null and empty texts never match on either side, and duplicate items count once. Texts are never truncated,
    duplicate rows and rows with a null id each get their own result, other columns are ignored, and empty input
    produces empty output. No shuffle is required as long as the benchmark fits in one index.
    """
    texts_df = corpus.texts(docs)
    partitions = _partition_benchmark(benchmark)
    if len(partitions) == 1:
        return texts_df.select(
            "doc_id",
            F.sort_array(_make_leak_finder(partitions[0], config)("text")).alias(
                "leaks"
            ),
        )
    row_keys = texts_df.select(corpus.row_key().alias("row_key"))
    return row_keys.join(
        _search_in_passes(texts_df, partitions, config), "row_key", "left"
    ).select(
        "row_key.doc_id", F.coalesce("leaks", F.array().cast(LEAKS_TYPE)).alias("leaks")
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows in which :func:`find_leaks` finds no leaks."""
    partitions = _partition_benchmark(benchmark)
    if len(partitions) == 1:
        return corpus.filter_by_text(
            docs,
            lambda text: F.size(_make_leak_finder(partitions[0], config)(text)) == 0,
        )
    contaminated = _search_in_passes(corpus.texts(docs), partitions, config)
    return corpus.apply_dedup_decisions(
        docs, contaminated.withColumn("kept", F.lit(False))
    )


def _partition_benchmark(benchmark: DataFrame) -> list[DataFrame]:
    """Deduplicate the benchmark items and hash-partition them into one DataFrame per index."""
    items, num_chars = checkpoint_with_metrics(
        corpus.texts(benchmark, key="item_id").distinct(), "sum(length(text))"
    )
    num_parts = max(
        1, math.ceil((num_chars or 0) / INDEX_CHARACTERS.of(benchmark.sparkSession))
    )
    return [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts)) == part)
        for part in range(num_parts)
    ]


def _make_leak_finder(
    items: DataFrame, config: MatchConfig
) -> Callable[[Column | str], Column]:
    item_ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    index = corpus.share(items.sparkSession, QGramIndex(item_ids, texts, config))
    return lambda text: corpus.map_text_blocks(
        lambda block: index.value.leaks(block),
        LEAKS_TYPE,
        text,
        corpus.BLOCK_BYTES // 4,
    )


def _search_in_passes(
    texts_df: DataFrame, partitions: list[DataFrame], config: MatchConfig
) -> DataFrame:
    """Return the ``row_key`` and ``leaks`` of contaminated rows, using one pass per benchmark partition."""
    leak_dfs = []
    for items in partitions:
        leaks = F.explode(_make_leak_finder(items, config)("text")).alias("leak")
        leak_dfs.append(
            checkpoint(texts_df.select(corpus.row_key().alias("row_key"), leaks))
        )
    return (
        reduce(DataFrame.union, leak_dfs)
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("leak")).alias("leaks"))
    )
