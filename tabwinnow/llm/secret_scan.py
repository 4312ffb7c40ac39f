"""Secret detection using regex patterns for known credential formats and an entropy check for random strings."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame

from tabwinnow.llm import corpus
from tabwinnow.llm.spans import (
    ARROW_SPANS_TYPE,
    SPANS_TYPE,
    Span,
    coverage_mask,
    search_with_prefilter,
)

SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"

# Maps each credential kind to a regex and the minimum length of the secret, which is the last capture group.
PATTERNS = {
    "assign": (
        re.compile(
            rf"""({SECRET_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
PREFILTER_PATTERN = f"(?i:{SECRET_KEYWORDS})|AKIA|[0-9a-f]{{24}}"


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule that flags a run of ``characters`` if any sliding ``window`` reaches ``min_bits`` per character.

    A candidate run must also match every regex in ``mixes``, which excludes plain words and numbers.
    """

    kind: str
    characters: str
    window: int
    min_bits: float
    mixes: tuple[str, ...] = ("[0-9]", "[A-Za-z]")

    @property
    def run(self) -> str:
        return f"[{self.characters}]{{{self.window},}}"


# About 99% of random keys with at least 32 characters meet the threshold of their class.
CHARACTER_CLASSES = (
    CharacterClass(
        "entropy_base64", "A-Za-z0-9+/_-", 24, 4.0, ("[0-9]", "[A-Z]", "[a-z]")
    ),
    CharacterClass("entropy_base32", "A-Z2-7", 24, 3.6),
    CharacterClass("entropy_hex", "0-9A-Fa-f", 24, 3.0),
)

# High-entropy strings that are not secrets: UUIDs, alphabets, placeholders and subresource integrity hashes.
ALLOW_LIST = (
    "(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    "(?i)abcdefghij|0123456789",
    "(?i)example|placeholder|changeme",
    "^sha(256|384|512)-",
)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return the ``doc_id`` and secret ``spans`` of each row, with spans sorted by start offset and then kind order.

    Every match of :data:`PATTERNS` is reported. A candidate from one of the ``classes`` is added in full if any window
    meets the entropy threshold, unless it is already fully covered or contains a match of an ``allow_list`` regex.
    Null and empty texts have no spans. Texts are never truncated, duplicate rows and rows with a null id each produce
    an output row, other columns are ignored, and empty input gives empty output. No shuffle is required.
    """
    prefilter = "|".join(
        [PREFILTER_PATTERN, *(char_class.run for char_class in classes)]
    )
    allow_patterns = [re.compile(pattern) for pattern in allow_list]

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            search_with_prefilter(
                texts,
                prefilter,
                lambda text: _find_secret_spans(text, classes, allow_patterns),
            ),
            ARROW_SPANS_TYPE,
        )

    return corpus.texts(docs).select(
        "doc_id", corpus.map_text_blocks(scan_batch, SPANS_TYPE).alias("spans")
    )


def _find_secret_spans(
    text: str, classes: Sequence[CharacterClass], allow_patterns: Sequence[re.Pattern]
) -> list[Span]:
    spans = [
        (kind, *match.span(), True)
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    for char_class in classes:
        covered = coverage_mask(spans, len(text))
        spans += [
            (char_class.kind, *match.span(), False)
            for match in re.finditer(char_class.run, text)
            if not all(covered[match.start() : match.end()])
            and _has_high_entropy(match[0], char_class)
            and not any(pattern.search(match[0]) for pattern in allow_patterns)
        ]
    return sorted(spans, key=lambda span: span[1])


def _has_high_entropy(candidate: str, char_class: CharacterClass) -> bool:
    if not all(
        re.search(required_pattern, candidate) for required_pattern in char_class.mixes
    ):
        return False
    return any(
        entropy >= char_class.min_bits
        for entropy in window_entropies(candidate, char_class.window)
    )


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window in bits per character, in constant time per step.

    For window size n and counts c, the entropy is ``log2(n) - sum(c * log2(c)) / n``. A step updates only two counts.
    """
    entropy_terms = [count * log2(count or 1) for count in range(window_size + 1)]
    counts, total = dict.fromkeys(text, 0), 0.0
    for end, char_in in enumerate(text, start=1):
        counts[char_in] += 1
        total += entropy_terms[counts[char_in]] - entropy_terms[counts[char_in] - 1]
        if end >= window_size:
            yield log2(window_size) - total / window_size
            char_out = text[end - window_size]
            total -= (
                entropy_terms[counts[char_out]] - entropy_terms[counts[char_out] - 1]
            )
            counts[char_out] -= 1
