"""Character-level span tagger: training from labelled examples and windowed inference on texts of any length."""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwinnow.llm import corpus
from tabwinnow.llm.arrays import map_characters, ranges, run_starts, start_offsets
from tabwinnow.llm.lstm_crf import LstmCrf
from tabwinnow.llm.spans import Span
from tabwinnow.sources.workspace import checkpoint

# Each ASCII character has its own symbol. Others map to one of these Unicode categories or to a final fallback symbol.
OTHER_CATEGORIES = ("Ll", "Lu", "Lo", "Nd", "Zs")
PADDING = ord("\n")

# Each window predicts tags for its core. The margins on either side overlap the adjacent windows.
CORE, MARGIN = 256, 32
WINDOWS_PER_BATCH = 768
TRAINING_WINDOW = 64
SPANS_PER_EXAMPLE = 4


def _encode_character(character: str) -> int:
    if character.isascii():
        return ord(character)
    category = unicodedata.category(character)
    return 128 + (*OTHER_CATEGORIES, category).index(category)


@dataclass(frozen=True)
class TrainingConfig:
    """Network and training hyperparameters. Training runs on the driver.

    Up to ``snippets`` samples are taken from each of three groups: around spans, around digits and at random offsets.
    """

    snippets: int = 2000
    steps: int = 500
    batch: int = 48
    rate: float = 0.08
    features: int = 6
    hidden: int = 10
    seed: int = 0


@dataclass(frozen=True)
class SpanTagger:
    kinds: tuple[str, ...]
    network: LstmCrf

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Predict the spans in each text.

        Each window is first decoded independently. The scores of consecutive tagged windows are then merged and
        decoded as one sequence, so a span that crosses a window boundary gets a single kind, start and end.
        """
        symbols, lengths = map_characters(texts, _encode_character)
        window_counts = -(-lengths // CORE)
        padded_lengths = window_counts * CORE + MARGIN
        padded = np.full(padded_lengths.sum() + CORE + 2 * MARGIN, PADDING, np.uint8)
        padded[ranges(start_offsets(padded_lengths) + MARGIN, lengths)] = symbols
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        offsets = ranges(0, window_counts) * CORE
        windows = sliding_window_view(padded, CORE + 2 * MARGIN)[
            start_offsets(padded_lengths)[text_indices] + offsets
        ]

        spans_by_text = [[] for _ in range(len(texts))]
        scores = dict(self._tagged_windows(windows))
        tagged_indices = np.array(list(scores), np.int64)
        run_offsets = run_starts(
            tagged_indices
            - np.arange(len(tagged_indices))
            + text_indices[tagged_indices]
        )
        run_sizes = np.diff(run_offsets, append=len(tagged_indices))
        for size in np.unique(run_sizes):
            first_windows = tagged_indices[run_offsets[run_sizes == size]]
            merged_scores = [
                _merge_window_scores([scores[i] for i in range(first, first + size)])
                for first in first_windows
            ]
            for first, tags in zip(
                first_windows, self.network.best_tags(np.stack(merged_scores, axis=2)).T
            ):
                tag_starts = run_starts(tags)
                boundaries = np.clip(
                    np.append(tag_starts, len(tags)) + offsets[first] - MARGIN,
                    0,
                    lengths[text_indices[first]],
                )
                spans_by_text[text_indices[first]] += [
                    (self.kinds[tag - 1], start, end, False)
                    for tag, start, end in zip(
                        tags[tag_starts].tolist(),
                        boundaries.tolist(),
                        boundaries[1:].tolist(),
                    )
                    if tag and start < end
                ]
        return spans_by_text

    def _tagged_windows(self, windows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index and scores of each window with a tagged character in its core."""
        candidates = self._candidates(windows)
        while scores := dict(islice(candidates, WINDOWS_PER_BATCH)):
            tags = self.network.best_tags(np.stack(list(scores.values()), axis=2))
            yield from compress(scores.items(), tags[MARGIN:-MARGIN].any(axis=0))

    def _candidates(self, windows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Score every window and yield the index and scores of those that may decode to a span."""
        for batch_start in range(0, len(windows), WINDOWS_PER_BATCH):
            scores = self.network.scores(
                windows[batch_start : batch_start + WINDOWS_PER_BATCH].T
            )
            for i in np.flatnonzero(self.network.may_be_tagged(scores)):
                yield batch_start + i, scores[:, :, i].copy()


def _merge_window_scores(scores: list[np.ndarray]) -> np.ndarray:
    """Merge the scores of consecutive windows, using the window with the most context for each character."""
    return np.concatenate(
        [
            scores[0][:MARGIN],
            *(window[MARGIN:-MARGIN] for window in scores),
            scores[-1][-MARGIN:],
        ]
    )


def fit_tagger(
    examples: DataFrame, kinds: Sequence[str], config: TrainingConfig = TrainingConfig()
) -> SpanTagger | None:
    """Train on rows of ``text`` and ``spans``, where each span has a ``kind`` and code point ``start`` and ``end``.

    Spans not in ``kinds`` are ignored, and null ``spans`` count as empty. Returns None if there are no spans to learn.
    """
    snippets = _sample_snippets(examples, kinds, config)
    if not any(snippet["spans"] for snippet in snippets):
        return None
    symbols = np.full((len(snippets), 2 * TRAINING_WINDOW), PADDING, np.uint8)
    tags = np.zeros_like(symbols)
    for row, snippet in enumerate(snippets):
        offset = snippet["anchor"] - TRAINING_WINDOW
        symbols[row, max(-offset, 0) :][: len(snippet["text"])] = list(
            map(_encode_character, snippet["text"])
        )
        for span in snippet["spans"]:
            tags[row, max(span["start"] - offset, 0) : span["end"] - offset] = (
                1 + kinds.index(span["kind"])
            )

    rng = np.random.default_rng(config.seed)

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while True:
            rows = rng.integers(len(snippets), size=config.batch)
            columns = (
                rng.integers(TRAINING_WINDOW + 1, size=config.batch)
                + np.arange(TRAINING_WINDOW)[:, None]
            )
            yield symbols[rows, columns], tags[rows, columns]

    network = LstmCrf.untrained(
        _init_embeddings(config.features, rng), config.hidden, 1 + len(kinds), rng
    )
    network.train(
        generate_batches(), np.linspace(config.rate, 0, config.steps, endpoint=False)
    )
    return SpanTagger(tuple(kinds), network)


def _init_embeddings(embedding_dim: int, rng: np.random.Generator) -> np.ndarray:
    """Initialise random embeddings, sharing one initial vector each for digits, whitespace and each letter case."""
    characters = map(chr, range(128))
    groups = [
        (
            "Zs"
            if char.isspace()
            else unicodedata.category(char) if char.isalnum() else char
        )
        for char in characters
    ]
    group_ids = np.unique([*groups, *OTHER_CATEGORIES, "other"], return_inverse=True)[1]
    return rng.normal(size=(embedding_dim, group_ids.max() + 1))[:, group_ids]


def _sample_snippets(
    examples: DataFrame, kinds: Sequence[str], config: TrainingConfig
) -> list[dict]:
    """Collect a bounded sample of snippets: the ``text`` around an ``anchor`` and the ``spans`` that overlap it."""
    valid_spans = F.filter(
        "spans", lambda span: span.kind.isin(*kinds) & (span.start < span.end)
    )
    labelled_df = corpus.columns(examples, "text", "spans").filter("text != ''")
    labelled_df = labelled_df.withColumn("spans", F.coalesce(valid_spans, F.array()))

    def sample_index(salt: int, num_choices: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(config.seed), F.lit(salt), "text"),
            F.greatest(num_choices, F.lit(1)),
        )

    sampled_spans = [
        F.get("spans", sample_index(i, F.size("spans")).cast("int"))
        for i in range(SPANS_PER_EXAMPLE)
    ]
    anchors = {
        "span": F.array_distinct(
            F.array(*(F.floor((span.start + span.end) / 2) for span in sampled_spans))
        ),
        "digit": F.array(F.regexp_instr("text", F.lit("[0-9]")) - 1),
        "anywhere": F.array(sample_index(-1, F.length("text"))),
    }
    anchor_map = F.create_map(
        *(
            expr
            for group, positions in anchors.items()
            for expr in (F.lit(group), positions)
        )
    )
    start = F.greatest(F.col("anchor") - TRAINING_WINDOW, F.lit(0))
    end = F.col("anchor") + TRAINING_WINDOW
    anchors_df = labelled_df.select(
        "*", F.explode(anchor_map).alias("group", "places")
    ).withColumn("anchor", F.explode("places"))
    snippets_df = anchors_df.filter("anchor >= 0").select(
        "group",
        "anchor",
        F.make_valid_utf8(F.substr("text", start + 1, end - start)).alias("text"),
        F.filter("spans", lambda span: (span.end > start) & (span.start < end)).alias(
            "spans"
        ),
    )
    hashed_df = checkpoint(snippets_df).withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "anchor", "text")
    )
    sample_dfs = (
        hashed_df.filter(F.col("group") == group).orderBy("draw").limit(config.snippets)
        for group in anchors
    )
    return [
        snippet.asDict(recursive=True)
        for sample_df in sample_dfs
        for snippet in sample_df.collect()
    ]
