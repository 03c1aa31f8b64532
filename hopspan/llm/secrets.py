"""Detect credentials using fixed rules and formats learned from labelled examples.

A format is a probabilistic automaton over character classes, inferred by merging statistically
compatible states in the prefix tree of its examples. Every long string in every text is scored by
its likelihood ratio between a format and a background model of ordinary strings. This detects a
key with no surrounding keyword once keys of the same kind have been seen after ``token =``.

Only credential shapes (character class sequences) are staged, shuffled or collected, never the
values themselves.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    crc32,
    inline,
    length,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from hopspan.llm.kernels.credentials import (
    ALPHABET,
    CANDIDATE_TYPE,
    CLASSIFICATION_TYPE,
    CredentialFormatModel,
    find_candidates,
    shape_of,
)
from hopspan.llm.kernels.grammars import Automaton
from hopspan.llm.text import text_or_empty
from hopspan.plans.ranking import top_n_per_group
from hopspan.plans.staging import stage

LEARNED_KIND = "format"
# Matches letter-only shapes that are lowercase, uppercase or capitalized.
WORD_SHAPE_PATTERN = "^([FZ]+|[FZ]?[fz]+)$"
UNCERTAINTY_BITS = 2
MAX_FORMATS = 100
MAX_EXAMPLE_CHARS = 256


def scan_secrets(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    max_examples: int = 2000,
    min_bits: float = 16.0,
) -> DataFrame:
    """Return ``(doc_id, secrets)`` for each row, with secrets sorted by start and then by rule.

    Each secret has a ``kind``, a code point range ``[start, end)``, the ``value_start`` after any
    keyword, its most likely ``format`` and that format's log-likelihood ratio in ``bits``. Rule
    matches are always reported. Other strings are reported with kind ``format`` if they score at
    least ``min_bits`` and do not have the shape of a plain word.

    Rule matches serve as training examples for their kinds, and ``labelled`` can supply additional
    ``(format, value)`` rows. Each format and the background model are fitted on at most
    ``max_examples`` distinct examples of up to 256 characters, sampled by hash. Strings of any
    length are scored.

    Null or empty text has no secrets, and invalid UTF-8 is treated as U+FFFD. Ids are passed
    through unchanged, duplicate rows each get the same result, and other columns are ignored.
    Empty input produces empty output.
    """
    find_candidates_udf = arrow_udf(
        find_candidates, from_arrow_type(pa.list_(CANDIDATE_TYPE))
    )
    candidates = find_candidates_udf(make_valid_utf8(text_or_empty())).alias(
        "candidates"
    )
    scanned = stage(docs.select("doc_id", candidates)).frame
    examples = scanned.select(inline("candidates")).select("kind", "shape", "tag")
    if labelled is not None:
        examples = examples.unionByName(_to_training_examples(labelled))
    format_model = _fit_format_model(examples, max_examples)

    def build_secret(candidate: Column, classification: Column) -> Column:
        is_likely_secret = (classification.bits >= min_bits) & ~candidate.shape.rlike(
            WORD_SHAPE_PATTERN
        )
        return when(
            candidate.kind.isNotNull() | is_likely_secret,
            struct(
                coalesce(candidate.kind, lit(LEARNED_KIND)).alias("kind"),
                *[
                    candidate[name].alias(name)
                    for name in ("start", "end", "value_start")
                ],
                *[classification[name].alias(name) for name in ("format", "bits")],
            ),
        )

    @arrow_udf(from_arrow_type(pa.list_(CLASSIFICATION_TYPE)))
    def score(shapes: pa.Array) -> pa.Array:
        return format_model.score_lists(shapes)

    secrets = array_compact(
        zip_with("candidates", score("candidates.shape"), build_secret)
    )
    return scanned.select("doc_id", secrets.alias("secrets"))


def _to_training_examples(labelled: DataFrame) -> DataFrame:
    @arrow_udf("string")
    def compute_shapes(values: pa.Array) -> pa.Array:
        return pa.array(map(shape_of, values.fill_null("").to_pylist()), pa.string())

    return labelled.dropna(subset=["format", "value"]).select(
        col("format").alias("kind"),
        compute_shapes("value").alias("shape"),
        crc32("value").bitwiseAND(0xFFFF).cast("int").alias("tag"),
    )


def _fit_format_model(examples: DataFrame, max_examples: int) -> CredentialFormatModel:
    """Fit the model on ``(kind, shape, tag)`` rows; those with a null kind are mostly not secrets."""
    distinct_examples = examples.where(length("shape") <= MAX_EXAMPLE_CHARS).distinct()
    sampled = top_n_per_group(
        distinct_examples, "kind", [xxhash64("shape", "tag"), "shape"], max_examples
    )
    grouped = sampled.groupBy("kind").agg(sort_array(collect_list("shape")))
    shapes_by_kind = dict(grouped.take(MAX_FORMATS + 2))
    unlabelled = shapes_by_kind.pop(None, [])
    if len(shapes_by_kind) > MAX_FORMATS:
        raise ValueError(f"at most {MAX_FORMATS} formats can be learned")
    automata = {
        kind: Automaton.infer(shapes, ALPHABET)
        for kind, shapes in shapes_by_kind.items()
    }
    # Unlabelled credentials would contaminate the background model; an initial fit filters them out.
    initial_model = CredentialFormatModel(
        automata, Automaton.infer(unlabelled, ALPHABET)
    )
    background = [
        shape
        for shape in unlabelled
        if (initial_model.score(shape)[1] or 0) < UNCERTAINTY_BITS
    ]
    return CredentialFormatModel(automata, Automaton.infer(background, ALPHABET))
