"""Shared operator helpers for reading a corpus, running UDFs on its texts and applying deduplication decisions."""

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwinnow.limits import BROADCAST_BYTES, MIB
from tabwinnow.llm.arrays import text_blocks
from tabwinnow.sources.workspace import checkpoint_with_metrics

# Tasks receive texts in Arrow batches and process each batch in blocks. These sizes bound task memory.
BATCH_BYTES = 8 * MIB
BLOCK_BYTES = 4 * MIB
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Conservative size estimate for a row of a few numeric columns in a join's hash table.
NARROW_ROW_BYTES = 128

# For plans that end in a checkpoint and no longer need their shuffle files. Applies to plans built while it is set.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _with_positional_names(df: DataFrame) -> tuple[DataFrame, Callable[[str], Column]]:
    """Return ``df`` with unique positional column names, and a function to resolve a column by exact original name."""

    def resolve_column(name: str) -> Column:
        if name not in df.columns:
            raise ValueError(f"the table needs a column {name!r}, but has {df.columns}")
        return F.col(f"_{df.columns.index(name)}")

    return df.toDF(*(f"_{pos}" for pos in range(len(df.columns)))), resolve_column


def _sanitize_text(text: Column) -> Column:
    """Replace null with an empty string, and invalid UTF-8 with the replacement character."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def _set_default_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size if unset. Spark's default is costly, as batches are copied several times to reach Python.

    The setting cannot be restored afterwards, because it is read only when a plan executes.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def columns(df: DataFrame, *names: str) -> DataFrame:
    """Select columns by exact name, taking the first match if a name is duplicated."""
    renamed_df, resolve_column = _with_positional_names(df)
    return renamed_df.select(*(resolve_column(name).alias(name) for name in names))


def texts(
    df: DataFrame, *extra_cols: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Select the id as a bigint, the sanitized text and any extra columns."""
    _set_default_batch_size(df.sparkSession)
    selected_df = columns(df, key, text, *extra_cols)
    return selected_df.withColumns(
        {key: F.col(key).cast("bigint"), text: _sanitize_text(F.col(text))}
    )


def map_text_blocks(
    compute: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``compute`` as an Arrow UDF. It takes a block of texts and returns one value per text."""

    def compute_in_blocks(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(batch[block]) for block in text_blocks(batch, block_bytes)]
        )

    return F.arrow_udf(compute_in_blocks, return_type)(text)


class _PickledWithClass:
    """Pickles a value together with its class definition. A plain broadcast would pickle the class by reference."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size to the executors."""
    return spark.sparkContext.broadcast(_PickledWithClass(model))


def filter_by_text(docs: DataFrame, predicate: Callable[[Column], Column]) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``."""
    _set_default_batch_size(docs.sparkSession)
    renamed_df, resolve_column = _with_positional_names(docs)
    return renamed_df.filter(predicate(_sanitize_text(resolve_column("text")))).toDF(
        *docs.columns
    )


def row_key(doc_id: Column | str = "doc_id", text: Column | str = "text") -> Column:
    """Build a key that distinguishes rows with duplicate ids. It sorts by id (nulls last), then by text hash."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id.cast("bigint")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
    )


def with_join_hint(df: DataFrame, num_rows: int) -> DataFrame:
    """Hint a broadcast join if the narrow ``df`` is small, otherwise a shuffle hash join to avoid sorting texts."""
    can_broadcast = num_rows * NARROW_ROW_BYTES <= BROADCAST_BYTES.of(df.sparkSession)
    return df.hint("broadcast" if can_broadcast else "shuffle_hash")


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` by each candidate row's ``row_key`` and ``kept`` flag, retaining one row per kept key."""
    per_key = decisions.groupBy("row_key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys, num_keys, num_kept_keys = checkpoint_with_metrics(
        per_key.filter("NOT kept OR rows > 1"), "count(*)", "count_if(kept)"
    )
    renamed_df, resolve_column = _with_positional_names(docs)
    keyed = renamed_df.withColumn(
        "row_key",
        row_key(resolve_column("doc_id"), _sanitize_text(resolve_column("text"))),
    )
    deduplicated = keyed.join(
        with_join_hint(affected_keys, num_keys), "row_key", "left_anti"
    ).drop("row_key")
    if num_kept_keys:
        row_struct = F.struct(*renamed_df.columns)
        duplicates = keyed.join(
            with_join_hint(affected_keys.filter("kept"), num_kept_keys),
            "row_key",
            "left_semi",
        )
        first_per_key = duplicates.groupBy("row_key").agg(
            F.min_by(row_struct, F.to_json(row_struct)).alias("first")
        )
        deduplicated = deduplicated.union(first_per_key.select("first.*"))
    return deduplicated.toDF(*docs.columns)
