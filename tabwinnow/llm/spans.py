"""Types and helpers for detected text spans. Offsets are in code points, and the end is exclusive."""

from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# (kind, start, end, by_pattern), where by_pattern is True for a fixed pattern and False for a statistic or a model.
Span = tuple[str, int, int, bool]

SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)
ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)


def search_with_prefilter(
    texts: pa.Array, prefilter: str, search: Callable[[str], list[Span]]
) -> list[list[Span]]:
    """Run ``search`` only on texts matching the ``prefilter`` regex, which must match every text that has a span."""
    candidate_mask = pc.match_substring_regex(texts, prefilter).to_pylist()
    return [
        search(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def coverage_mask(spans: Iterable[Span], length: int) -> bytearray:
    """Return a mask over the first ``length`` characters of a text, set to 1 wherever a span covers the character."""
    mask = bytearray(length)
    for _, start, end, _ in spans:
        mask[start:end] = b"\1" * (end - start)
    return mask


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
