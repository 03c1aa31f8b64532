"""Detect benchmark contamination in training documents using winnowing.

In each sliding window, only the word n-gram with the minimum hash is kept as a fingerprint.
Identical windows select the same n-gram, so joining on fingerprints finds every shared window using
a quarter of the n-grams. Each candidate match is then extended word by word, so results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    bit_or,
    broadcast,
    col,
    collect_set,
    concat,
    explode_outer,
    expr,
    get,
    least,
    lit,
    pmod,
    posexplode_outer,
    shiftright,
    size,
    sort_array,
    stack,
    when,
    xxhash64,
)

from hopspan.llm.documents import join_doc_results, doc_key, merge_spans, empty_spans
from hopspan.llm.text import normalized_words, ngram_hashes, text_or_empty
from hopspan.plans.skew import salted_join
from hopspan.plans.staging import stage

FILTER_WORDS = 1 << 22


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 4
) -> DataFrame:
    """Add ``leaked_spans`` (``[start, end)`` word ranges matching items) and ``leaked_items``.

    ``benchmark`` must have ``item_id`` and ``text``. Every occurrence of ``window`` consecutive
    words from an item is matched; shorter items must match in full. Matching ignores ASCII case and
    punctuation. ``gram``, the n-gram size, only affects performance. Item ids are returned as
    sorted strings.

    Null or empty text has no words in either input. Item ids are deduplicated, and an item with a
    null id contributes spans but is omitted from ``leaked_items``. Each row of ``docs`` is matched
    on its own text, regardless of its id or any duplicates. See ``documents`` for the conventions
    shared by all document operators.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    words = normalized_words(text_or_empty()).alias("words")
    items = benchmark.select(col("item_id").cast("string").alias("item"), words)
    min_match_length = least(size("words"), lit(window))
    short_length = when(col("needed").between(1, window - 1), col("needed"))
    items = stage(
        items.withColumn("needed", min_match_length), lengths=collect_set(short_length)
    )
    short_lengths = sorted(items.metrics["lengths"])

    short_item_fingerprints = _winnow_fingerprints(
        items.frame.where(short_length.isNotNull()), window, gram, short_lengths
    )
    item_fingerprints = stage(
        _winnow_fingerprints(items.frame, window, gram).unionByName(
            short_item_fingerprints.where(col("gram_words") == col("needed"))
        )
    ).frame
    doc_fingerprints = _winnow_fingerprints(
        docs.select(doc_key(), words), window, gram, short_lengths
    )
    matches = stage(
        _extend_matches(
            _join_fingerprints(doc_fingerprints, item_fingerprints), window, gram
        )
    ).frame

    items_by_doc = matches.groupBy("doc").agg(
        sort_array(collect_set("item")).alias("leaked_items")
    )
    overlaps = (
        merge_spans(matches)
        .withColumnRenamed("spans", "leaked_spans")
        .join(items_by_doc, "doc")
    )
    return join_doc_results(
        docs,
        overlaps,
        leaked_spans=empty_spans(),
        leaked_items=array().cast("array<string>"),
    )


def _winnow_fingerprints(
    df: DataFrame, window: int, gram: int, short_lengths: Sequence[int] = ()
) -> DataFrame:
    """Return the winnowed n-grams of ``words``, each with the ``context`` its windows can cover.

    An item shorter than a window is treated as a single n-gram, so every n-gram whose length is in
    ``short_lengths`` is also kept.
    """
    index, max_offset = col("at"), window - gram
    window_hashes = F.slice("grams", index + 1, max_offset + 1)
    min_hash = col("least")
    outgoing = get("grams", index - 1)
    incoming = get("grams", index + max_offset)
    # The selected n-gram can only change when the minimum hash leaves or enters the window.
    min_may_change = incoming.isNotNull() & (
        outgoing.isNull() | (outgoing <= min_hash) | (incoming == min_hash)
    )
    min_position = index + array_position(window_hashes, min_hash).cast("int") - 1
    candidates = [(lit(gram), min_position, when(min_may_change, min_hash))]
    for length in short_lengths:
        ngram_hash = xxhash64(lit(length), F.slice("words", index + 1, length))
        candidates.append(
            (lit(length), index, when(index + length <= size("words"), ngram_hash))
        )

    col_names = ("gram_words", "position", "fingerprint")
    fingerprint_cols = [
        column.alias(name) for column, name in zip(candidates[0], col_names)
    ]
    if short_lengths:
        fingerprint_cols = [
            stack(lit(len(candidates)), *chain(*candidates)).alias(*col_names)
        ]
    padded_words = concat(array_repeat(lit(None), max_offset), "words")
    # Compute the minimum in a generator (explode) so the filter does not evaluate it three times.
    return (
        df.withColumns({"grams": ngram_hashes("words", gram), "padded": padded_words})
        .select("*", posexplode_outer("words").alias("at", "word"))
        .withColumn("least", explode_outer(array(array_min(window_hashes))))
        .select("*", *fingerprint_cols)
        .where(col("fingerprint").isNotNull())
        .withColumn(
            "context", F.slice("padded", col("position") + 1, max_offset + window)
        )
        .select(*df.drop("words").columns, *col_names, "context")
    )


def _join_fingerprints(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Join training documents to benchmark items on fingerprint.

    The benchmark is first aggregated into a bitmap filter of at most ``FILTER_WORDS`` rows,
    regardless of its size. The filter is broadcast so that only candidate document fingerprints
    are shuffled.
    """
    items = item_fingerprints.select(
        "fingerprint", "item", "needed", col("context").alias("expected")
    )
    slot = pmod(shiftright("fingerprint", 6), lit(FILTER_WORDS)).alias("slot")
    bit_mask = expr("shiftleft(1L, int(fingerprint & 63))")
    bitmap = items.groupBy(slot).agg(bit_or(bit_mask).alias("bits"))
    probed = doc_fingerprints.select("*", slot).join(broadcast(bitmap), "slot")
    candidates = stage(
        probed.where(col("bits").bitwiseAND(bit_mask) != 0).drop("slot", "bits")
    ).frame
    return salted_join(items, candidates, ["fingerprint"], spread_by="doc")


def _extend_matches(pairs: DataFrame, window: int, gram: int) -> DataFrame:
    """Return ``(doc, item, start, end)`` for pairs that match over a full window or short item."""
    max_offset = window - gram
    word_matches = [
        get("context", i) == get("expected", i) for i in range(max_offset + window)
    ]
    spans = pairs.select(
        "doc",
        "item",
        "needed",
        (col("position") - _count_leading_true(word_matches[:max_offset][::-1])).alias(
            "start"
        ),
        (col("position") + _count_leading_true(word_matches[max_offset:])).alias("end"),
    )
    return spans.where(col("end") - col("start") >= col("needed")).drop("needed")


def _count_leading_true(conditions: Sequence[Column]) -> Column:
    """Count the ``conditions`` that are true before the first false or null one."""
    count = lit(len(conditions))
    for index, condition in reversed(list(enumerate(conditions))):
        count = when(condition, count).otherwise(index)
    return count
