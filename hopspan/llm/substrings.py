"""Remove long passages that an earlier document already has, found with FM-indexes.

Streaming every document past every shard would be quadratic, so shards are formed by content. Each
window of words has an anchor that depends on nothing but those words, and consecutive windows with
one anchor form a segment. Equal windows therefore meet in the shard of their anchor. There, a
backward search gives the matching statistics of each segment against the earlier documents.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    first,
    flatten,
    get,
    inline_outer,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from hopspan.llm.documents import (
    join_doc_results,
    doc_key,
    merge_spans,
    empty_spans,
    salt_bucket,
    salted_join,
    unused_column_name,
)
from hopspan.llm.kernels.segments import cut_segments, find_repeats
from hopspan.llm.text import (
    WHITESPACE_PATTERN,
    NON_WHITESPACE_PATTERN,
    find_all,
    split_on_whitespace,
    text_or_empty,
)
from hopspan.plans.skew import HotKeys
from hopspan.plans.staging import stage

ANCHOR_WORDS = 1 << 16
MAX_WINDOW = 10_000
SEGMENT_KEY = ["anchor", "digest"]
SEGMENT_SCHEMA = (
    "doc struct<id: bigint, text_hash: bigint>, start int, n_words int,"
    " anchor bigint, digest bigint"
)
INTERVAL_SCHEMA = "anchor bigint, digest bigint, first_id bigint, in_first boolean, offset int, length int"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Add ``removed_spans``, as words ``[start, end)``, and the ``kept_text`` without them.

    A word goes, with the white space after it, if it lies in ``window`` consecutive words that a
    document with a smaller id also has. Words are compared exactly, and on the input texts.

    A null or empty text has no words. Repeats within a document stay, and so do those between rows
    with the same id. A row with a null id is neither earlier nor later than any other, so it loses
    nothing and takes nothing away. See ``documents`` for the rest.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"window must be between 1 and {MAX_WINDOW}")
    segments = _split_skewed_anchors(docs, _find_shared_segments(docs, window), window)
    start = col("start") + col("offset")
    hits = (
        salted_join(
            segments, _search(docs, segments, window), SEGMENT_KEY, spread_by="doc"
        )
        .where(col("in_first") == (col("doc.id") == col("first_id")))
        .select("doc", start.alias("start"), (start + col("length")).alias("end"))
    )
    removed = merge_spans(hits).withColumnRenamed("spans", "removed_spans")
    return _remove_spans(join_doc_results(docs, removed, removed_spans=empty_spans()))


def _find_shared_segments(docs: DataFrame, window: int) -> DataFrame:
    """The segments whose anchor occurs in several documents. No other can match anything."""
    texts = docs.where(col("doc_id").isNotNull()).select(
        doc_key(), text_or_empty().alias("text")
    )
    cut = partial(cut_segments, window=window, gram=(window + 2) // 3)
    segments = stage(texts.mapInArrow(cut, SEGMENT_SCHEMA))
    sliced = segments.frame.withColumn("slice", salt_bucket("doc.id"))
    anchors = sliced.groupBy("anchor").agg(
        (F.min("doc.id") < F.max("doc.id")).alias("shared"),
        collect_set("slice").alias("slices"),
    )
    wanted = anchors.where("shared").select("anchor", explode("slices").alias("slice"))
    shared = stage(sliced.join(wanted, ["anchor", "slice"], "left_semi").drop("slice"))
    segments.release()
    return shared.frame


def _split_skewed_anchors(
    docs: DataFrame, segments: DataFrame, window: int
) -> DataFrame:
    """Where an anchor has more different segments than fit a shard, anchor each window alone."""
    different = segments.select(*SEGMENT_KEY, "n_words").distinct()
    crowded = HotKeys.find(different, ["anchor"], ANCHOR_WORDS, weight=col("n_words"))
    if not crowded:
        return segments
    in_crowd, others = crowded.split(segments)
    starts = sequence(lit(0), col("n_words") - window)
    windows = _with_segment_words(docs, in_crowd).select(
        "*", explode(starts).alias("offset")
    )
    passage = array_join(F.slice("words", col("offset") + 1, window), " ")
    return others.unionByName(
        windows.withColumn("passage", passage).select(
            "doc",
            (col("start") + col("offset")).alias("start"),
            lit(window).alias("n_words"),
            xxhash64("passage").alias("anchor"),
            xxhash64(lit(1), "passage").alias("digest"),
        )
    )


def _search(docs: DataFrame, segments: DataFrame, window: int) -> DataFrame:
    """The repeated intervals of every different segment, whose words are shuffled only once."""
    different = segments.groupBy(*SEGMENT_KEY).agg(
        F.min(struct("doc", "start", "n_words")).alias("first"),
        F.max("doc.id").alias("last_id"),
    )
    passages = _with_segment_words(
        docs, different.select("first.*", *SEGMENT_KEY, "last_id")
    ).select(
        *SEGMENT_KEY,
        "n_words",
        col("doc.id").alias("first_id"),
        "last_id",
        array_join("words", " ").alias("passage"),
    )
    anchors = (
        passages.repartition("anchor")
        .groupBy("anchor")
        .agg(
            F.sum("n_words").alias("n_words"),
            collect_list(struct("*")).alias("segments"),
        )
    )
    return anchors.mapInArrow(partial(find_repeats, window=window), INTERVAL_SCHEMA)


def _with_segment_words(docs: DataFrame, segments: DataFrame) -> DataFrame:
    """Add each segment's ``words``.

    Like the last step, this reads a document's id and text, so that all share one shuffle of them.
    """
    listed = collect_list(struct(*segments.drop("doc").columns)).alias("segments")
    wanted = segments.groupBy("doc").agg(listed)
    texts = docs.select(doc_key(), "doc_id", "text").join(wanted, "doc")
    once = texts.groupBy("doc").agg(
        *[first(name).alias(name) for name in texts.columns[1:]]
    )
    return (
        once.select(
            doc_key(), split_on_whitespace(text_or_empty()).alias("words"), "segments"
        )
        .select("doc", "words", inline_outer("segments"))
        .withColumn("words", F.slice("words", col("start") + 1, col("n_words")))
    )


def _remove_spans(docs: DataFrame) -> DataFrame:
    """Add ``kept_text``. Only texts that lose something are split."""
    flags = unused_column_name(docs)
    starts = concat(array(lit(0)), "removed_spans.end")

    def keep_then_drop(start: Column, span: Column) -> Column:
        kept = span.start - start
        dropped = span.end - span.start
        return concat(array_repeat(lit(True), kept), array_repeat(lit(False), dropped))

    keeps = flatten(array_compact(zip_with(starts, "removed_spans", keep_then_drop)))
    words = find_all(
        text_or_empty(),
        f"{WHITESPACE_PATTERN}*+{NON_WHITESPACE_PATTERN}{WHITESPACE_PATTERN}*",
    )
    left = F.filter(words, lambda _, at: coalesce(get(flags, at), lit(True)))
    kept = when(size(flags) == 0, text_or_empty()).otherwise(array_join(left, ""))
    return docs.withColumn(flags, keeps).withColumn("kept_text", kept).drop(flags)
