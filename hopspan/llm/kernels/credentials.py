"""Find candidate credentials in text and reduce them to character-class shapes."""

from __future__ import annotations

import re
import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hopspan.llm.kernels.grammars import Automaton

# Each rule is (kind, pattern, minimum credential length); the last group captures the credential.
# The final rule only generates unclassified candidates, so it has no kind.
RULES = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", r"(AKIA[A-Z0-9]{14,})", 18),
    ("hex", r"([0-9a-f]{16,})", 16),
    (None, r"([A-Za-z0-9][A-Za-z0-9+/_.-]{15,}={0,2})", 16),
)

# A shape has one symbol per character. Hex letters get their own class; punctuation is preserved.
CHARACTER_CLASSES = {
    "9": string.digits,
    "f": "abcdef",
    "z": string.ascii_lowercase[6:],
    "F": "ABCDEF",
    "Z": string.ascii_uppercase[6:],
    **{char: char for char in "+/_.=-"},
}
OTHER_SYMBOL = "?"
ALPHABET = "".join(CHARACTER_CLASSES) + OTHER_SYMBOL
BYTE_TO_SYMBOL = "".join(
    next(
        (
            symbol
            for symbol, members in CHARACTER_CLASSES.items()
            if chr(byte) in members
        ),
        OTHER_SYMBOL,
    )
    for byte in range(256)
).encode()

CANDIDATE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "value_start": pa.int32(),
        "kind": pa.string(),
        "shape": pa.string(),
        "tag": pa.int32(),
    }
)
CLASSIFICATION_TYPE = pa.struct({"format": pa.string(), "bits": pa.float64()})


@dataclass(frozen=True)
class CredentialFormatModel:
    """One automaton per credential format, plus a background automaton for other long strings."""

    automata: dict[str, Automaton]
    ordinary: Automaton

    def score(self, shape: str) -> tuple[str | None, float | None]:
        """Return the most likely format and its log-likelihood ratio in bits.

        The baseline is the more likely of the background model and a uniformly random string.
        """
        if not self.automata:
            return None, None
        best_score, best_format = max(
            (a.log_likelihood(shape), name) for name, a in self.automata.items()
        )
        uniform_score = -(len(shape) + 1) * np.log2(len(ALPHABET) + 1)
        return best_format, best_score - max(
            self.ordinary.log_likelihood(shape), uniform_score
        )

    def score_lists(self, shapes: pa.ListArray) -> pa.ListArray:
        """Apply ``score`` to lists of shapes, scoring each distinct shape only once."""
        encoded = shapes.values.dictionary_encode()
        scores = pa.array(
            map(self.score, encoded.dictionary.to_pylist()), CLASSIFICATION_TYPE
        )
        return pa.ListArray.from_arrays(shapes.offsets, scores.take(encoded.indices))


def shape_of(value: str) -> str:
    """Map each character of ``value`` to its class symbol, masking the original value."""
    return value.encode("ascii", "replace").translate(BYTE_TO_SYMBOL).decode()


def find_candidates(texts: pa.Array) -> pa.Array:
    """Return each text's ``RULES`` matches, ordered by start offset and then by rule.

    Offsets are in code points. ``tag`` is a 16-bit checksum that distinguishes different values
    with the same shape.
    """
    candidates_by_row = [[] for _ in range(len(texts))]
    for kind, pattern, min_length in RULES:
        find_matches = re.compile(pattern, re.ASCII).finditer
        # Prefilter rows with Arrow, which is much faster than the ``re`` scan needed for offsets.
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in find_matches(texts[row_index].as_py()):
                value = match[1] if kind else match[1].rstrip(".")
                if len(value) >= min_length:
                    offsets = match.start(), match.start(1) + len(value), match.start(1)
                    tag = zlib.crc32(value.encode()) & 0xFFFF
                    candidates_by_row[row_index].append(
                        (*offsets, kind, shape_of(value), tag)
                    )
    return pa.array(
        map(_sort_and_filter_candidates, candidates_by_row), pa.list_(CANDIDATE_TYPE)
    )


def _sort_and_filter_candidates(candidates: list[tuple]) -> list[tuple]:
    """Sort by start offset and drop unclassified candidates contained in a classified match."""
    filtered, max_end = [], 0
    for candidate in sorted(candidates, key=lambda candidate: candidate[0]):
        _, end, _, kind, *_ = candidate
        if kind or end > max_end:
            filtered.append(candidate)
            max_end = max(max_end, end)
    return filtered
