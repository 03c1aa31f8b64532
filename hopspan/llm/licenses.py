"""Detect exact and fuzzy matches of license notices by diagonal voting.

Each word trigram is joined on its hash to the template trigrams, and every hit votes for the
diagonal ``position in the text - position in the template``. A verbatim notice fills one diagonal.
Inserted or deleted words shift the rest of it to a nearby diagonal, so nearby diagonals are merged.
Spans with enough votes are then verified against the template text by edit distance.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    collect_set,
    every,
    flatten,
    get,
    greatest,
    lag,
    least,
    length,
    levenshtein,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hopspan.llm.documents import join_doc_results, doc_key
from hopspan.llm.license_notices import KEY_PHRASES, NOTICES
from hopspan.llm.text import normalized_words, ngram_at, ngram_hashes, text_or_empty
from hopspan.plans.staging import stage

GRAM_WORDS = 3
# Short templates must match verbatim, since changing one word can identify a different license.
VERBATIM_WORDS = 8
MAX_TEMPLATE_WORDS = 300
# Templates broadcast per scan of the documents, which caps the broadcast at 600,000 trigrams.
TEMPLATES_PER_SCAN = 2000
MATCHES_TYPE = "array<struct<start: int, end: int, template: int, label: string, similarity: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = KEY_PHRASES + NOTICES,
    max_drift: int = 6,
    min_votes: float = 0.4,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Add a ``licenses`` column with all matches of the ``(label, text)`` templates, sorted by start.

    Each match has its word span ``[start, end)``, the ``template`` index and ``label``, and its edit
    ``similarity`` to the template (1 if verbatim). ASCII case and punctuation are ignored. Diagonals
    up to ``max_drift`` words apart are merged, then verified if they match at least the fraction
    ``min_votes`` of the template's trigrams. Templates must have 3 to 300 words, so split long
    licenses into paragraphs. There is no limit on the number of templates: the documents are
    scanned once per batch of ``TEMPLATES_PER_SCAN``.

    Null or empty texts have no matches. Each row's result depends only on its own text, regardless
    of its id or any duplicates. See ``documents`` for further details.
    """
    if not templates:
        raise ValueError("give at least one template")
    match_dfs = []
    for batch_start in range(0, len(templates), TEMPLATES_PER_SCAN):
        templates_df = _prepare_templates(
            docs.sparkSession, templates[batch_start : batch_start + TEMPLATES_PER_SCAN]
        )
        candidates = _merge_diagonals(_vote_on_diagonals(docs, templates_df), max_drift)
        verified = _verify_spans(candidates, templates_df, min_votes, min_similarity)
        match_dfs.append(verified.withColumn("template", col("template") + batch_start))
    match = struct("start", "end", "template", "label", "similarity")
    by_document = reduce(DataFrame.unionByName, match_dfs).groupBy("doc")
    matches = by_document.agg(sort_array(collect_list(match)).alias("licenses"))
    return join_doc_results(docs, matches, licenses=array().cast(MATCHES_TYPE))


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    pairs_df = spark.range(1).select(
        posexplode(lit([list(pair) for pair in templates])).alias("template", "pair")
    )
    pair = col("pair")
    staged = stage(
        pairs_df.select(
            "template", pair[0].alias("label"), normalized_words(pair[1]).alias("words")
        ),
        fit=every(size("words").between(GRAM_WORDS, MAX_TEMPLATE_WORDS)),
    )
    if not staged.metrics["fit"]:
        raise ValueError(f"a template needs {GRAM_WORDS} to {MAX_TEMPLATE_WORDS} words")
    return staged.frame


def _vote_on_diagonals(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Return one row per document, template and diagonal, with the matched template ``offsets``.

    The first vote carries the ``passage`` that the rest of the template could cover, so that
    spans can be verified without shuffling full document texts.
    """
    hashed = templates.select(
        "*", posexplode(ngram_hashes("words", GRAM_WORDS)).alias("offset", "gram")
    )
    template_ngrams = hashed.select(
        "gram",
        "template",
        "offset",
        size("words").alias("length"),
        get("words", col("offset") - 1).alias("word_before"),
    )
    position = col("position")
    doc_ngrams = (
        docs.select(doc_key(), normalized_words(text_or_empty()).alias("words"))
        .select("*", posexplode_outer("words").alias("position", "word"))
        .withColumn("gram", xxhash64(*ngram_at("words", position, GRAM_WORDS)))
    )
    is_continuation = get("words", position - 1) == col("word_before")
    passage = F.slice("words", position + 1, 2 * col("length") - col("offset"))
    votes = doc_ngrams.join(broadcast(stage(template_ngrams).frame), "gram").select(
        "doc",
        "template",
        "length",
        "position",
        "offset",
        (position - col("offset")).alias("diagonal"),
        when(is_continuation, None).otherwise(passage).alias("passage"),
    )
    return votes.groupBy("doc", "template", "length", "diagonal").agg(
        collect_set("offset").alias("offsets"),
        F.min("position").alias("start"),
        (F.max("position") + GRAM_WORDS).alias("end"),
        min_by("passage", "position").alias("passage"),
    )


def _merge_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge chains of nearby diagonals into spans. A fully matched diagonal forms its own span."""
    window_spec = Window.partitionBy("doc", "template").orderBy("diagonal")
    is_full_match = size("offsets") == col("length") - GRAM_WORDS + 1
    within_drift = col("diagonal") - lag("diagonal").over(window_spec) <= max_drift
    extends_chain = (
        within_drift & ~is_full_match & ~lag(is_full_match).over(window_spec)
    )
    return (
        diagonals.withColumn("opens", when(extends_chain, 0).otherwise(1))
        .withColumn("chain", F.sum("opens").over(window_spec))
        .groupBy("doc", "template", "length", "chain")
        .agg(
            size(array_distinct(flatten(collect_set("offsets")))).alias("votes"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min(struct("start", "passage")).passage.alias("passage"),
        )
        .withColumn("end", least("end", col("start") + size("passage")))
    )


def _verify_spans(
    spans: DataFrame, templates: DataFrame, min_votes: float, min_similarity: float
) -> DataFrame:
    """Add edit ``similarity`` and keep the ``spans`` that meet the vote and similarity thresholds."""
    threshold = when(col("length") <= VERBATIM_WORDS, 1.0)
    n_ngrams = col("length") - GRAM_WORDS + 1
    span_text = array_join(F.slice("passage", 1, col("end") - col("start")), " ")
    template_text = array_join("words", " ")
    similarity = 1 - levenshtein(span_text, template_text) / greatest(
        length(span_text), length(template_text)
    )
    return (
        spans.where(col("votes") >= threshold.otherwise(min_votes) * n_ngrams)
        .join(broadcast(templates), "template")
        .withColumn("similarity", similarity)
        .where(col("similarity") >= threshold.otherwise(min_similarity))
    )
