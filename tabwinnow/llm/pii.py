"""PII detection using validated regex patterns, plus a character-level tagger that catches what they miss."""

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwinnow.llm import corpus
from tabwinnow.llm.span_tagger import SpanTagger
from tabwinnow.llm.spans import (
    ARROW_SPANS_TYPE,
    SPANS_TYPE,
    Span,
    coverage_mask,
    search_with_prefilter,
)


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in found.split(".")]
    return len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def _has_card_length(found: str) -> bool:
    return 13 <= len(_extract_digits(found)) <= 19


def _passes_luhn(found: str) -> bool:
    digits = _extract_digits(found)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


# Maps each PII kind to a regex and a validator. The email and IP regexes also match their first component alone, which
# then fails validation. This consumes a long run in one pass instead of rescanning it from every character.
Patterns = dict[str, tuple[re.Pattern, Callable[[str], bool]]]
PATTERNS: Patterns = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)?"),
        lambda found: "@" in found,
    ),
    "ip": (re.compile(r"[0-9]+((\.[0-9]+){3})?"), _is_ip_address),
    "card": (
        re.compile(r"[0-9]+([ -][0-9]+)*"),
        lambda found: _has_card_length(found) and _passes_luhn(found),
    ),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda found: 9 <= len(_extract_digits(found)) <= 15,
    ),
}
PREFILTER_PATTERN = "[0-9@]"
PII_KINDS = tuple(PATTERNS)


def _match_patterns(texts: pa.Array, patterns: Patterns) -> list[list[Span]]:
    def search(text: str) -> list[Span]:
        return [
            (kind, *match.span(), True)
            for kind, (pattern, is_valid) in patterns.items()
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]

    return search_with_prefilter(texts, PREFILTER_PATTERN, search)


def label_by_patterns(docs: DataFrame, sample_size: int = 20_000) -> DataFrame:
    """Build weakly labelled examples for :func:`~tabwinnow.llm.span_tagger.fit_tagger` when no manual labels exist.

    Returns ``text`` and ``spans`` for a hash-based sample with an expected size of at most ``sample_size`` rows.
    Card numbers are labelled even if their checksum fails, so the tagger learns to detect mistyped ones too.
    """
    lenient_patterns = PATTERNS | {"card": (PATTERNS["card"][0], _has_card_length)}
    texts_df = corpus.texts(docs)
    sample_df = texts_df.filter(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(texts_df.count(), 1)))
        < sample_size
    )
    spans = corpus.map_text_blocks(
        lambda texts: pa.array(
            _match_patterns(texts, lenient_patterns), ARROW_SPANS_TYPE
        ),
        SPANS_TYPE,
    )
    return sample_df.select("text", spans.alias("spans"))


def find_pii(
    docs: DataFrame, tagger: SpanTagger | None, min_length: int = 7
) -> DataFrame:
    """Return the ``doc_id`` and PII ``spans`` of each row, with spans sorted by kind order and then start offset.

    Every valid match of :data:`PATTERNS` is reported. The optional tagger scans every character, and its spans are
    added if they have at least ``min_length`` characters and overlap no such match. Null and empty texts have no spans.
    Texts are never truncated, duplicate rows and rows with a null id each produce an output row, other columns are
    ignored, and empty input gives empty output. No shuffle is required.
    """
    kinds = (*PII_KINDS, *(tagger.kinds if tagger else ()))

    def merge_spans(pattern_spans: list[Span], tagger_spans: list[Span]) -> list[Span]:
        covered = coverage_mask(
            pattern_spans, max((span[2] for span in pattern_spans), default=0)
        )
        new_spans = [
            span
            for span in tagger_spans
            if span[2] - span[1] >= min_length and not any(covered[span[1] : span[2]])
        ]
        return sorted(
            pattern_spans + new_spans, key=lambda span: (kinds.index(span[0]), span[1])
        )

    def scan_batch(texts: pa.Array) -> pa.Array:
        pattern_spans = _match_patterns(texts, PATTERNS)
        return pa.array(
            (
                map(merge_spans, pattern_spans, tagger.spans(texts))
                if tagger
                else pattern_spans
            ),
            ARROW_SPANS_TYPE,
        )

    return corpus.texts(docs).select(
        "doc_id", corpus.map_text_blocks(scan_batch, SPANS_TYPE).alias("spans")
    )
