"""Test corpus builders and pure Python equivalents of the operators' shared helpers."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic texts covering whitespace, Unicode and length edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    " Two  WORDS\t",
    "ÉCOLE école İstanbul ẞ K ſ x y\x85z",
    "日本語のテキスト 😀😀 a\x00b \x1c\x1f",
    "a\r\nb\x0bc\x0cd \n e\n\n\nf  ",
    "x" * 5000,
]

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "doc _work _WORK_ given words position slice start end hash count kept kept_text n_words"
    " n_lines dropped_lines licenses leaked_spans removed_spans fingerprint component_id label"
    " token_ids decoded_text secrets ids class_shares base_failed odd.name"
).split()


def documents(spark, rows, lang: str | None = "en") -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs, with at most three partitions."""
    records = [
        (doc_id, text, lang, None, text and len(text) or None) for doc_id, text in rows
    ]
    return spark.createDataFrame(records, DOCUMENT_SCHEMA).coalesce(3)


def with_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Return ``rows`` plus edge-case texts, a duplicate row, and duplicate, null and min/max IDs."""
    (first_id, first_text), (_, second_text), (_, third_text) = rows[:3]
    edge_cases = list(enumerate(EDGE_CASE_TEXTS, 10**6))
    boundary_rows = [(-(2**63), third_text), (2**63 - 1, third_text)]
    return [
        *rows,
        *edge_cases,
        *boundary_rows,
        rows[0],
        (first_id, second_text),
        (None, first_text),
        (None, None),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random text. Different seeds share no long passage unless the vocabulary is tiny."""
    randrange = random.Random(seed).randrange
    return " ".join(f"w{randrange(vocabulary)}" for _ in range(n_words))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def covered_positions(spans) -> set[int]:
    return {position for span in spans for position in range(span.start, span.end)}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assert_same_multiset(actual, expected) -> None:
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def save_tables(output_dir, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def load_sample_texts(spark, tables_dir: str) -> list[tuple]:
    rows = (
        spark.read.parquet(f"{tables_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    return [tuple(row) for row in rows]
