"""Allow or block URLs using glob rules, all matched at once by a bit-parallel automaton."""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwinnow.llm import corpus
from tabwinnow.llm.arrays import to_struct_array, map_characters, start_offsets

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
GLOB_ELEMENT = re.compile(r"\*+|\\.|.", re.DOTALL)

# Limits on the number of state words a task updates at once and on the size of the masks sent to tasks.
STATE_WORDS = 1 << 16
MAX_MASK_BYTES = 256 << 20


@dataclass(frozen=True)
class Rule:
    """A rule that assigns a verdict to URLs whose canonical form matches a glob.

    The canonical form is a dot, the lowercase host and the path: ``.www.example.org/en/index.html``. In a glob,
    ``?`` matches one non-slash character, ``*`` matches any number of them, ``**`` matches anything, and a backslash
    escapes the next character.
    """

    name: str
    glob: str
    verdict: str

    @classmethod
    def for_site(cls, host: str, path: str, verdict: str) -> "Rule":
        """Create a rule that matches a path prefix on a host and its subdomains."""
        name = host.lower() + path
        return cls(name, "*." + re.sub(r"[*?\\]", r"\\\g<0>", name) + "**", verdict)

    @classmethod
    def for_hosts(cls, glob: str, verdict: str) -> list["Rule"]:
        """Create rules for all URLs whose host matches a glob, with or without a path."""
        return [cls(glob, glob, verdict), cls(glob, f"{glob}/**", verdict)]


def sort_longest_first(rules: Sequence[Rule]) -> list[Rule]:
    """Sort rules so that the longest name takes precedence."""
    return sorted(rules, key=lambda rule: -len(rule.name))


class GlobAutomaton:
    """A Shift-And matcher for multiple globs, with their states packed into an array of 64-bit words.

    Each glob has a start bit and one bit per character it consumes. Reading a character shifts an active bit
    left where that character's ``advance`` mask allows it, and keeps it set where a star's ``stay`` mask does.
    """

    def __init__(self, globs: Sequence[str]):
        # Row 0 of the masks covers all characters that do not appear in any glob.
        self.alphabet = {
            char: row
            for row, char in enumerate(sorted({"/", *"".join(globs)}), start=1)
        }
        num_rows = len(self.alphabet) + 1
        num_words = sum(len(glob) + 1 for glob in globs) // 64 + 1
        if 2 * num_rows * num_words * 8 > MAX_MASK_BYTES:
            raise ValueError(
                "too many rules for one automaton; judge the URLs by a part of them at a time"
            )
        self.advance, self.stay = np.zeros((2, num_rows, num_words), np.uint64)
        self.first, self.final = np.zeros((2, num_words), np.uint64)
        self.final_bits = np.zeros(len(globs), np.int64)

        non_slash = np.arange(num_rows) != self.alphabet["/"]
        bit = -1
        for glob_index, glob in enumerate(globs):
            bit += 1
            self.first[bit // 64] |= 1 << bit % 64
            for element in GLOB_ELEMENT.findall(glob):
                if element.startswith("*"):
                    self.stay[
                        non_slash if element == "*" else slice(None), bit // 64
                    ] |= (1 << bit % 64)
                else:
                    bit += 1
                    self.advance[
                        non_slash if element == "?" else self.alphabet[element[-1]],
                        bit // 64,
                    ] |= (
                        1 << bit % 64
                    )
            self.final[bit // 64] |= 1 << bit % 64
            self.final_bits[glob_index] = bit

    def first_match(self, strings: pa.Array) -> np.ndarray:
        """Return the index of the first glob that fully matches each string, or the number of globs if none does."""
        symbols, lengths = map_characters(
            strings, lambda char: self.alphabet.get(char, 0)
        )
        starts = start_offsets(lengths)
        order = np.argsort(-lengths)
        match_indices = np.empty(len(lengths), np.int64)
        batch_size = max(1, STATE_WORDS // len(self.first))
        for batch in np.split(order, range(batch_size, len(order), batch_size)):
            accepted = self._run(symbols, starts[batch], lengths[batch]) & self.final
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(batch)), word_index]
            lowest_bit = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
            match_indices[batch] = np.where(
                bits, np.searchsorted(self.final_bits, lowest_bit), len(self.final_bits)
            )
        return match_indices

    def _run(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the states after reading a batch of strings in lockstep. Strings must be sorted longest first."""
        states = np.tile(self.first, (len(starts), 1))
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            state = states[:num_active]
            symbol = symbols[starts[:num_active] + step]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self.stay[symbol]
            state |= shifted & self.advance[symbol]
        return states


def apply_url_rules(
    pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW
) -> DataFrame:
    """Match each row's ``url`` and return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The first matching rule applies. If none matches, ``rule`` is null and the verdict is ``default``.
    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    runs from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. URLs are never
    truncated. Duplicate rows and rows with null ids are kept, other columns are ignored, and empty input produces
    empty output. No shuffle is required.
    """
    outcomes = to_struct_array(
        rule=pa.array([*(rule.name for rule in rules), None], pa.string()),
        verdict=pa.array([*(rule.verdict for rule in rules), default]),
    )
    compiled_rules = corpus.share(
        pages.sparkSession, (GlobAutomaton([rule.glob for rule in rules]), outcomes)
    )

    def match_urls(urls: pa.Array) -> pa.Array:
        automaton, rule_outcomes = compiled_rules.value
        return rule_outcomes.take(automaton.first_match(urls))

    host, path = (
        F.regexp_extract("url", HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed_urls = corpus.texts(pages, key="page_id", text="url").select(
        "page_id",
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    )
    outcome = corpus.map_text_blocks(
        match_urls, "rule string, verdict string", F.concat(F.lit("."), "host", "path")
    )
    return parsed_urls.withColumn("outcome", outcome).select(
        "page_id", "host", "path", "outcome.*"
    )
