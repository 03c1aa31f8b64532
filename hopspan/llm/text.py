"""Column expressions for tokenization and case normalization. Null text is treated as empty."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    get,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
    xxhash64,
)

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches anything except ASCII control characters, spaces and punctuation.
NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z in ``text``, leaving all other characters unchanged."""
    # These byte-level ``replace`` calls together are four times faster than one ``translate``.
    replaced = text
    for letter in string.ascii_uppercase:
        replaced = replace(replaced, lit(letter), lit(letter.lower()))
    return when(octet_length(text) == F.length(text), lower(text)).otherwise(replaced)


def find_all(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern`` in ``text``, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def split_on_whitespace(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty tokens."""
    # Splitting on a single literal character bypasses the regex engine.
    for char in WHITESPACE_CHARS.replace(" ", ""):
        text = replace(text, lit(char), lit(" "))
    return array_remove(split(text, " "), "")


def normalized_words(text: Column) -> Column:
    """Extract the words of ``text``, lowercasing ASCII letters and dropping ASCII punctuation."""
    return find_all(ascii_lower(text), NORMALIZED_WORD_PATTERN)


def ngram_at(words_col: str, position: Column, length: int) -> list[Column]:
    """Return ``length`` words from the 0-based ``position``; out-of-bounds entries are null."""
    return [get(words_col, position + offset) for offset in range(length)]


def ngram_hashes(words_col: str, length: int) -> Column:
    """Return the hash of each n-gram of ``length`` words, in order."""
    first_words = F.slice(words_col, 1, greatest(size(words_col) - length + 1, lit(0)))
    return transform(
        first_words, lambda word, i: xxhash64(word, *ngram_at(words_col, i, length)[1:])
    )
