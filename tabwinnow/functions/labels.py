"""Encode raw labels as the binary classes 0 and 1."""

from tabwinnow.functions import sql

# Label values as they appear in raw data.
NEGATIVE = "negative"
POSITIVE = "positive"


def binary_class(
    label: str, negative: str = NEGATIVE, positive: str | None = None
) -> str:
    """Encode an exact match of ``negative`` as 0 and anything else, including null, as 1.

    If ``positive`` is given, encode an exact match of it as 1 and anything else as 0.
    """
    label_str = f"CAST({label} AS STRING)"
    if positive is not None:
        return f"IF({label_str} = {sql.text(positive)}, 1, 0)"
    return f"IF({label_str} = {sql.text(negative)}, 0, 1)"
