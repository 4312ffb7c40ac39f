"""Language identification using unigram models over a fixed, shared vocabulary of subword pieces.

Each language has its own piece probabilities. The likelihood of a text is summed over all its segmentations, so
languages are not tied to one tokenisation. Texts are lowercased, and words without a letter are ignored.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwinnow.errors import DataError
from tabwinnow.limits import KIB
from tabwinnow.llm import corpus, vocabularies
from tabwinnow.llm.arrays import to_struct_array, split_words, segment_sums, text_blocks
from tabwinnow.llm.lattice import Lattice, PieceTrie
from tabwinnow.sources.workspace import checkpoint

UNDETERMINED = "und"

# Limits the size of the model, which stores a probability for each piece and language.
MAX_LANGUAGES = 256

# Smoothing: the probability mass each language spreads uniformly to cover pieces missing from its training texts.
UNSEEN_PROBABILITY_MASS = 1e-3

LATTICE_BYTES = 64 * KIB


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``weights`` has a row per piece in ``trie`` and a column per entry in ``languages``."""

    languages: tuple[str, ...]
    priors: np.ndarray
    trie: PieceTrie
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        words, word_indices, lengths = split_words(pc.utf8_lower(texts))
        word_has_letter = pc.match_substring_regex(words, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        log_likelihoods = np.zeros((len(self.languages), len(words)))
        for block in text_blocks(words, LATTICE_BYTES):
            log_likelihoods[:, block] = (
                Lattice(self.trie, words[block]).log_likelihoods(self.weights).T
                * word_has_letter[block]
            )

        log_joint = (
            np.array(
                [segment_sums(row[word_indices], lengths) for row in log_likelihoods]
            )
            + np.log(self.priors)[:, None]
        )
        text_has_letter = segment_sums(word_has_letter[word_indices], lengths)
        return to_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.languages]).take(
                (log_joint.argmax(axis=0) + 1) * text_has_letter
            ),
            score=text_has_letter
            / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0),
        )


def fit_language_model(
    labelled_df: DataFrame,
    vocabulary: str = vocabularies.MULTILINGUAL_RANKS_FILE,
    docs_per_language: int = 1000,
    iterations: int = 4,
) -> LanguageModel | None:
    """Fit piece probabilities to ``text`` and ``lang`` by expectation maximisation. Return None if no row is labelled.

    Languages with more than ``docs_per_language`` rows are downsampled to that expected size using a hash of each
    row. Each iteration runs a Spark job over the word counts of the sample. Priors are computed from all rows.
    """
    labelled_df = (
        corpus.texts(labelled_df, "lang")
        .withColumn("lang", F.col("lang").cast("string"))
        .dropna(subset="lang")
    )
    doc_counts = dict(
        sorted(labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise DataError(f"the labels name more than {MAX_LANGUAGES} languages")
    if not doc_counts:
        return None

    language_index = (
        F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1
    ).cast("int")
    language_doc_count = F.get(F.lit(list(doc_counts.values())), language_index)
    sample_df = labelled_df.filter(
        F.pmod(F.xxhash64("doc_id", "text"), language_doc_count) < docs_per_language
    )
    words_df = sample_df.select(
        language_index.alias("language"),
        F.explode(F.split("text", r"\s+")).alias("word"),
    )
    word_counts_df = checkpoint(
        words_df.groupBy("language", "word")
        .count()
        .filter(F.col("word").rlike(r"\p{L}"))
    )

    pieces = sorted(
        {*vocabularies.read_pieces(vocabulary), *(bytes([byte]) for byte in range(256))}
    )
    trie = PieceTrie(pieces)
    weights = trie.weights(np.full((len(pieces), len(doc_counts)), 1 / len(pieces)))
    for _ in range(iterations):
        expected = _expected_counts(word_counts_df, trie, weights)
        probabilities = expected / np.maximum(expected.sum(axis=0), 1)
        weights = trie.weights(
            (1 - UNSEEN_PROBABILITY_MASS) * probabilities
            + UNSEEN_PROBABILITY_MASS / len(pieces)
        )
    return LanguageModel(
        tuple(doc_counts),
        np.array(list(doc_counts.values())) / sum(doc_counts.values()),
        trie,
        weights,
    )


def _expected_counts(
    word_counts_df: DataFrame, trie: PieceTrie, weights: np.ndarray
) -> np.ndarray:
    broadcast_model = corpus.share(word_counts_df.sparkSession, (trie, weights))

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_trie, local_weights = broadcast_model.value
        expected = np.zeros_like(local_weights)
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                group = batch.filter(pc.equal(batch["language"], language))
                for block in text_blocks(group["word"], LATTICE_BYTES):
                    lattice = Lattice(local_trie, pc.utf8_lower(group["word"][block]))
                    counts = group["count"][block]
                    expected[:, language] += lattice.expected_counts(
                        local_weights[:, language], counts.to_numpy()
                    )
        nonzero_indices = np.flatnonzero(expected)
        yield pa.record_batch(
            {"cell": nonzero_indices, "uses": expected.flat[nonzero_indices]}
        )

    partial_counts_df = word_counts_df.mapInArrow(
        run_e_step, "cell bigint, uses double"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    broadcast_model.unpersist()
    return np.bincount(
        totals["cell"].to_numpy(), totals["uses"].to_numpy(), weights.size
    ).reshape(weights.shape)


def _predict_language(
    spark: SparkSession, model: LanguageModel | None, text: Column | str
) -> Column:
    if model is None:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    broadcast_model = corpus.share(spark, model)
    return corpus.map_text_blocks(
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
        text,
    )


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Return each row's ``doc_id``, most likely language (``lang_pred``) and that language's posterior (``score``).

    Ties go to the language that sorts first. Texts that are null, empty or contain no letter get ``und`` with score 0,
    as do all texts if ``model`` is None. Texts are never truncated, duplicate rows and rows with a null id each get an
    output row, other columns are ignored, and empty input gives empty output. No shuffle is required.
    """
    prediction = _predict_language(docs.sparkSession, model, "text")
    return (
        corpus.texts(docs)
        .select("doc_id", prediction.alias("prediction"))
        .select("doc_id", "prediction.*")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel | None,
    min_score: float = 0.65,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in a ``wanted`` language (default: any in the model) with at least ``min_score``.

    Texts that are null, empty or contain no letter are always dropped. If ``model`` is None, all other rows are kept.
    """

    def should_keep(text: Column) -> Column:
        if model is None:
            return text.rlike(r"\p{L}")
        prediction = _predict_language(docs.sparkSession, model, text)
        languages = model.languages if wanted is None else wanted
        return (
            prediction.lang_pred.isin(*languages)
            & (prediction.lang_pred != UNDETERMINED)
            & (prediction.score >= min_score)
        )

    return corpus.filter_by_text(docs, should_keep)
