"""Text scoring with an n-gram model of the corpus that stores its counts in log-frequency Bloom filters.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token, which also serves as the
context of the first word. Tokens and n-grams are identified by 64-bit hash keys.

The model is sharded by key, and the number of shards grows with the corpus. It is broadcast if it fits in
:data:`MODEL_BYTES`. Otherwise the lookups are shuffled to the shards, which gives the same result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwinnow.limits import MIB, ConfigLimit
from tabwinnow.llm import corpus
from tabwinnow.llm.arrays import (
    to_struct_array,
    hash_words,
    mix64,
    run_starts,
    split_words,
    start_offsets,
    segment_sums,
    text_blocks,
    sum_by_key,
    utf8_bytes,
)
from tabwinnow.llm.log_bloom import LogFrequencyCode
from tabwinnow.session import with_default_settings
from tabwinnow.sources.workspace import checkpoint, checkpoint_with_metrics

# Maximum size of a model that is broadcast. Every Python worker holds its own copy.
MODEL_BYTES = ConfigLimit("spark.tabwinnow.llm.modelBytes", 256 * MIB)

# The model uses much of a worker's memory, so text blocks are smaller than usual.
BLOCK_BYTES = 2 * MIB

# Maximum number of tasks that build shards, and the number of partitions used to collect a model for broadcast.
MAX_TASKS = 200_000
FETCHES = 16

# Token keys are odd, and higher-order n-gram keys are even.
END_KEY = np.uint64(1)

SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"

# Takes sorted keys and returns the filter level of every key and the exact count of every token key.
Lookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class NGramConfig:
    """Configuration of an n-gram model.

    The probability of a token is ``(count(context, token) + prior_weight * p) / (count(context) + prior_weight)``,
    where p is its probability given a context that is one token shorter. The model has one shard for every
    ``text_bytes_per_shard`` of training text.
    """

    order: int = 2
    prior_weight: float = 500.0
    code: LogFrequencyCode = LogFrequencyCode()
    text_bytes_per_shard: int = 8 * MIB

    def __post_init__(self):
        if min(self.order, self.prior_weight, self.text_bytes_per_shard) <= 0:
            raise ValueError(
                "the order, the prior weight and the size of a shard must be above 0"
            )

    def keys(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram keys (a row per order, a column per end position) and the token count of each text."""
        words, word_indices, lengths = split_words(pc.ascii_lower(texts))
        keys = [
            np.insert(
                (hash_words(words) | 1)[word_indices], np.cumsum(lengths), END_KEY
            )
        ]
        for order in range(2, self.order + 1):
            context_keys = _shift_right(keys[-1], lengths + 1, END_KEY)
            keys.append(mix64(mix64(context_keys) + keys[0] + order) << 1)
        return np.stack(keys), lengths + 1


@dataclass(frozen=True)
class Scorer:
    """Scores texts from model metadata: the config, shard count, and total and ``distinct`` training ``tokens``."""

    form: NGramConfig
    shards: int
    tokens: int
    distinct: int

    def score(self, texts: pa.Array, lookup: Lookup) -> pa.Array:
        keys, lengths = self.form.keys(texts)
        unique_keys, key_indices = np.unique(keys, return_inverse=True)
        exact_counts = np.zeros(len(unique_keys), np.int64)
        levels, exact_counts[unique_keys & 1 == 1] = lookup(unique_keys)
        exact_counts = exact_counts[key_indices[0]]
        estimates = self.form.code.estimates(levels)[key_indices]

        smoothed_total = self.tokens + 0.5 * (self.distinct + 1)
        prior_weight = self.form.prior_weight
        counts, end_count = estimates[0], estimates[0, -1]
        probabilities = (counts + 0.5) / smoothed_total
        for higher_order_counts in estimates[1:]:
            context_counts = _shift_right(counts, lengths, end_count)
            # An n-gram cannot be more frequent than its prefix or suffix, so capping it corrects many false positives.
            counts = np.minimum(higher_order_counts, np.minimum(counts, context_counts))
            probabilities = (counts + prior_weight * probabilities) / (
                context_counts + prior_weight
            )
        return to_struct_array(
            n_tokens=lengths,
            n_known=segment_sums(np.minimum(exact_counts, 1), lengths),
            base_score=segment_sums(
                np.log10((exact_counts + 0.5) / smoothed_total), lengths
            ),
            score=segment_sums(np.log10(np.minimum(probabilities, 1)), lengths),
        )


@dataclass(frozen=True)
class NGramModel:
    """A fitted model. Each row of ``shards`` holds an n-gram ``filter`` and its ``tokens`` with exact ``counts``."""

    scorer: Scorer
    shards: DataFrame
    stored_bytes: int


def _shift_right(
    values: np.ndarray, lengths: np.ndarray, fill_value: float
) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[start_offsets(lengths)] = fill_value
    return shifted


def _count_keys_by_shard(
    keys: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the shards that the sorted keys map to, and the number of keys in each."""
    shard_ids = ((keys >> 32) * shards >> 32).astype(np.int32)
    starts = run_starts(shard_ids)
    return shard_ids[starts], np.diff(starts, append=len(keys))


def _pack_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each row of a ragged array into a binary value."""
    offsets = np.append(0, np.cumsum(lengths) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a column produced by :func:`_pack_binary` into a flat array."""
    return np.frombuffer(utf8_bytes(column.combine_chunks())[0], dtype)


def _probe_shard(
    shard: dict | None, code: LogFrequencyCode, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a :data:`Lookup` against one shard. ``shard`` is None if no training n-gram mapped to it."""
    token_keys = keys[keys & 1 == 1]
    if shard is None:
        return np.zeros(len(keys), np.uint8), np.zeros(len(token_keys), np.int64)
    tokens = np.frombuffer(shard["tokens"], np.uint64)
    counts = np.zeros(len(token_keys), np.int64)
    if len(tokens):
        indices = np.minimum(np.searchsorted(tokens, token_keys), len(tokens) - 1)
        counts = np.where(
            tokens[indices] == token_keys,
            np.frombuffer(shard["counts"], np.int64)[indices],
            0,
        )
    return code.read(np.frombuffer(shard["filter"], np.uint64), keys), counts


def fit_ngram_model(docs: DataFrame, config: NGramConfig = NGramConfig()) -> NGramModel:
    """Count the n-grams in all rows, including duplicates, and store the counts. Null texts are treated as empty.

    Counts are pre-aggregated per batch, so frequent n-grams do not skew the shuffle.
    """
    texts_df = corpus.texts(docs).select("text")
    text_bytes = texts_df.select(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(1, math.ceil(text_bytes / config.text_bytes_per_shard))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = (
                batch["text"][block]
                for block in text_blocks(batch["text"], BLOCK_BYTES)
            )
            keys, counts = np.unique(
                np.hstack([config.keys(block)[0] for block in blocks]),
                return_counts=True,
            )
            shard_ids, sizes = _count_keys_by_shard(keys, num_shards)
            columns = {
                "shard": shard_ids,
                "keys": _pack_binary(keys, sizes),
                "counts": _pack_binary(np.uint32(counts), sizes),
            }
            yield pa.record_batch(columns)

    def build_shard(partials: pa.Table) -> pa.Table:
        keys, counts = sum_by_key(
            _unpack_binary(partials["keys"], np.uint64),
            _unpack_binary(partials["counts"], np.uint32),
        )
        is_token = keys & 1 == 1
        shard = {
            "shard": np.int32(partials["shard"][0].as_py()),
            "filter": config.code.write(keys, counts).tobytes(),
            "tokens": keys[is_token].tobytes(),
            "counts": counts[is_token].tobytes(),
            "total": counts[is_token].sum(),
        }
        return pa.Table.from_pylist([shard])

    partial_counts_df = texts_df.mapInArrow(
        count_ngrams, "shard int, keys binary, counts binary"
    )
    # Shards are equally sized, so assigning them round-robin balances tasks better than hash partitioning.
    partitioned_df = partial_counts_df.repartitionById(
        min(num_shards, MAX_TASKS), "shard"
    )
    schema = "shard int, filter binary, tokens binary, counts binary, total bigint"
    shards_df = partitioned_df.groupBy("shard").applyInArrow(build_shard, schema)
    metrics = (
        "sum(total)",
        "sum(length(tokens) DIV 8)",
        "sum(length(filter) + length(tokens) + length(counts))",
    )
    with with_default_settings(docs.sparkSession, corpus.SHUFFLE_CLEANUP_CONF):
        checkpointed_df, token_count, vocab_size, stored_bytes = (
            checkpoint_with_metrics(shards_df, *metrics)
        )
    return NGramModel(
        Scorer(config, num_shards, token_count or 0, vocab_size or 0),
        checkpointed_df,
        stored_bytes or 0,
    )


def score_texts(docs: DataFrame, model: NGramModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the log10 probability of its text under the model.

    Also returns ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the log10 probability under
    exact token counts with add-0.5 smoothing. A null or empty text consists of just the end token, and a model fitted
    on an empty corpus scores everything 0. Texts are never truncated, duplicate rows and rows with a null id each get
    an output row, other columns are ignored, and empty input gives empty output.
    """
    can_broadcast = model.stored_bytes <= MODEL_BYTES.of(docs.sparkSession)
    return (_score_by_broadcast if can_broadcast else _score_by_shuffle)(
        corpus.texts(docs), model.scorer, model.shards
    )


def _score_by_broadcast(
    rows: DataFrame, scorer: Scorer, shards: DataFrame
) -> DataFrame:
    """Score texts with a broadcast model. Scores are checkpointed eagerly so that executors can release the model."""
    shard_rows = shards.coalesce(FETCHES).toLocalIterator(prefetchPartitions=True)
    broadcast_shards = rows.sparkSession.sparkContext.broadcast(
        {shard.shard: shard.asDict() for shard in shard_rows}
    )

    def lookup(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shard_ids, sizes = _count_keys_by_shard(keys, scorer.shards)
        groups = zip(shard_ids.tolist(), np.split(keys, start_offsets(sizes)[1:]))
        results = [
            _probe_shard(
                broadcast_shards.value.get(shard), scorer.form.code, shard_keys
            )
            for shard, shard_keys in groups
        ]
        return tuple(map(np.concatenate, zip(*results)))

    scores = corpus.map_text_blocks(
        lambda texts: scorer.score(texts, lookup),
        SCORES_SCHEMA,
        block_bytes=BLOCK_BYTES,
    )
    scored_df = checkpoint(
        rows.select("doc_id", scores.alias("scores")).select("doc_id", "scores.*")
    )
    broadcast_shards.destroy()
    return scored_df


def _score_by_shuffle(rows: DataFrame, scorer: Scorer, shards: DataFrame) -> DataFrame:
    """Shuffle each text block's distinct keys to their shards, then score the block using the lookup results."""

    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as stream:
                stream.write_batch(batch)
            yield pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})

    def deserialise_batch(payload: pa.Scalar) -> pa.RecordBatch:
        return pa.ipc.open_stream(payload.as_py()).read_next_batch()

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(batch["block"].to_pylist(), batch["rows"]):
                keys = np.unique(
                    scorer.form.keys(deserialise_batch(payload)["text"])[0],
                    return_counts=True,
                )[0]
                shard_ids, sizes = _count_keys_by_shard(keys, scorer.shards)
                yield pa.record_batch(
                    {
                        "block": [block_id] * len(shard_ids),
                        "shard": shard_ids,
                        "keys": _pack_binary(keys, sizes),
                    }
                )

    def run_lookups(requests: pa.Table, shard_table: pa.Table) -> pa.Table:
        keys = _unpack_binary(requests["keys"], np.uint64)
        sizes = pc.binary_length(requests["keys"]).to_numpy() // 8
        levels, counts = _probe_shard(
            next(iter(shard_table.to_pylist()), None), scorer.form.code, keys
        )
        columns = {
            "levels": _pack_binary(levels, sizes),
            "counts": _pack_binary(counts, segment_sums(np.int64(keys & 1), sizes)),
        }
        return pa.table(
            {"block": requests["block"], "shard": requests["shard"], **columns}
        )

    def score_block(block: pa.Table, results: pa.Table) -> pa.Table:
        batch = deserialise_batch(block["rows"][0])
        results = results.sort_by("shard")
        levels_and_counts = _unpack_binary(results["levels"], np.uint8), _unpack_binary(
            results["counts"], np.int64
        )
        scores = pa.Table.from_struct_array(
            scorer.score(batch["text"], lambda keys: levels_and_counts)
        )
        return scores.add_column(0, "doc_id", batch["doc_id"])

    with with_default_settings(rows.sparkSession, corpus.SHUFFLE_CLEANUP_CONF):
        serialised_df = rows.mapInArrow(serialise_batches, "rows binary")
        blocks_df, num_blocks = checkpoint_with_metrics(
            serialised_df.withColumn("block", F.monotonically_increasing_id()),
            "count(*)",
        )
        # When scoring more text than the model was fitted on, replicate the shards to bound the requests per replica.
        num_replicas = max(1, math.ceil(num_blocks / scorer.shards))
        requests_df = blocks_df.mapInArrow(
            build_requests, "block bigint, shard int, keys binary"
        )
        grouped_requests = requests_df.selectExpr(
            "*", f"pmod(hash(block), {num_replicas}) AS copy"
        ).groupBy("shard", "copy")
        grouped_shards = shards.selectExpr(
            "*", f"explode(sequence(0, {num_replicas - 1})) AS copy"
        ).groupBy("shard", "copy")
        cogrouped = grouped_requests.cogroup(grouped_shards)
        results_df = checkpoint(
            cogrouped.applyInArrow(
                run_lookups, "block bigint, shard int, levels binary, counts binary"
            )
        )
    return (
        blocks_df.groupBy("block")
        .cogroup(results_df.groupBy("block"))
        .applyInArrow(score_block, f"doc_id bigint, {SCORES_SCHEMA}")
    )
