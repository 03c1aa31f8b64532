"""Score document quality using count heuristics and divergence from a per-language reference.

Each language has two reference distributions: the typical mix of character classes in its
documents, and the frequencies of its most common words. All-caps text, symbol noise and keyword
lists diverge from at least one of them. Documents are compared with both using the Jensen-Shannon
distance, which ranges from 0 to 1.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    array_repeat,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    find_in_set,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    median,
    regexp_count,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from hopspan.llm.text import (
    WHITESPACE_PATTERN,
    NON_WHITESPACE_PATTERN,
    ngram_at,
    split_on_whitespace,
    text_or_empty,
)
from hopspan.plans.ranking import top_n_per_group
from hopspan.plans.staging import stage

# Spaces, lowercase and caseless letters, other whitespace, uppercase letters, sentence punctuation
# and digits. Classes are stripped in order, most frequent first; the remainder is the final class.
CHARACTER_CLASSES = (
    " ",
    r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    f"{WHITESPACE_PATTERN}+",
    r"\p{L}+",
    r"""[.,;:!?'"()\-–—…¿¡«»‘’“”„、。，！？]+""",
    r"\p{N}+",
)
N_CLASSES = 6
# Down-weight digits: they occur in runs, and one long number says little about text quality.
DIGIT_WEIGHT = 0.25
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3
# Words are counted in three bins: the top NUM_TOP_WORDS, the other common words, and all others.
# One bin per word would be dominated by sampling noise in short texts.
NUM_TOP_WORDS = 3
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class HistogramTolerance:
    """Maximum allowed distance between a histogram and its reference.

    Histograms with fewer than ``min_count`` observations are not scored. For the others, sampling
    noise adds about ``noise / count`` to the squared distance, so the threshold for short texts is
    higher than ``distance``.
    """

    distance: float
    noise: float
    min_count: int

    def exceeded(self, distance: Column, count: Column) -> Column:
        """Check if ``distance`` exceeds the threshold for ``count``; false if null (unscored)."""
        threshold = sqrt(self.distance**2 + try_divide(lit(self.noise), count))
        return coalesce(distance > threshold, lit(False))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    characters: HistogramTolerance = HistogramTolerance(
        distance=0.16, noise=8.0, min_count=200
    )
    # Loose enough to accept a text that mostly quotes another language.
    words: HistogramTolerance = HistogramTolerance(
        distance=0.26, noise=2.5, min_count=50
    )


def fit_reference_distributions(
    docs: DataFrame, common_words: int = 20, max_letters: int = 5, min_docs: int = 10
) -> DataFrame:
    """Return ``(lang, class_shares, common_words, word_shares)`` fitted on all of ``docs``.

    Class shares are medians across documents, so they are robust to a minority of low-quality
    ones. The comma-separated common words are limited to ``max_letters`` letters to target
    function words. A language needs at least ``min_docs`` non-empty documents. The row with a null
    ``lang`` holds the corpus-wide class shares.
    """
    texts = docs.select("lang", text_or_empty().alias("text")).where(col("text") != "")
    class_counts = _with_class_counts(texts)
    # Rounding limits each median's aggregation state to about a thousand counters.
    shares = [
        F.round(get("class_counts", i) / col("n_chars"), 3) for i in range(N_CLASSES)
    ]
    lang_groups = explode(array_distinct(array("lang", lit(None)))).alias("lang")
    medians = array(*[median(get("shares", i)) for i in range(N_CLASSES)])
    class_references = (
        class_counts.select("lang", array(*shares).alias("shares"))
        .select(lang_groups, "shares")
        .groupBy("lang")
        .agg(F.count("*").alias("n_docs"), medians.alias("class_shares"))
        .where((col("n_docs") >= min_docs) & (array_max("class_shares") > 0))
    )

    words = texts.select(
        "lang", explode(split_on_whitespace(col("text"))).alias("word")
    )
    short_word = when(length("word") <= max_letters, col("word")).otherwise("")
    word_counts = stage(words.groupBy("lang", short_word.alias("word")).count()).frame
    totals = word_counts.groupBy("lang").agg(F.sum("count").alias("total"))
    alphabetic_words = word_counts.where(col("word").rlike(r"\A[\p{L}\p{M}]+\z"))
    top_words = top_n_per_group(
        alphabetic_words, "lang", [desc("count"), "word"], common_words
    )
    ranked = top_words.groupBy("lang").agg(
        sort_array(collect_list(struct("rank_no", "word", "count"))).alias("top")
    )
    top_count = _array_sum(F.slice("top.count", 1, NUM_TOP_WORDS))
    histogram = _word_bins(top_count, _array_sum(col("top.count")), col("total"))
    word_references = ranked.join(totals, "lang").select(
        "lang",
        array_join("top.word", ",").alias("common_words"),
        transform(histogram, lambda count: count / col("total")).alias("word_shares"),
    )
    return class_references.drop("n_docs").join(word_references, "lang", "left")


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``base_failed``, ``class_distance``, ``word_distance`` and ``kept``.

    ``docs`` must also have a ``lang`` column. By default, ``references`` are fitted on ``docs``.
    A text fails the base rules if it is too short or consists mostly of repeated word trigrams.
    Any other text is kept unless either distance exceeds its threshold. Text is never shuffled.

    Null or empty text has no words and fails. A distance is null and ignored if the text is too
    short to score or has no reference. Documents with a null or rare language are compared only
    with the corpus-wide character class distribution. Ids are not read, and duplicate rows are
    each counted. See ``documents`` for the shared conventions.
    """
    staged_references = stage(
        fit_reference_distributions(docs) if references is None else references,
        overall=F.max(when(col("lang").isNull(), col("class_shares"))),
    )
    corpus_shares = lit(staged_references.metrics["overall"]).cast("array<double>")
    output_cols = (
        *COUNT_COLUMNS,
        "base_failed",
        "class_distance",
        "word_distance",
        "kept",
    )
    input_cols = [
        docs[f"`{name.replace('`', '``')}`"] for name in docs.drop(*output_cols).columns
    ]
    texts = docs.select(
        struct(*input_cols).alias("given"), "lang", text_or_empty().alias("text")
    )

    features = _with_word_counts(
        _with_base_counts(texts.join(staged_references.lookup, "lang", "left"))
    )
    n_chars = col("n_chars")
    n_words = col("n_words")
    class_distance = jensen_shannon_distance(
        col("class_counts"), coalesce("class_shares", corpus_shares)
    )
    word_distance = jensen_shannon_distance(col("word_counts"), col("word_shares"))
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    scored = features.withColumns(
        {
            "base_failed": (n_words < rules.min_words) | is_repetitive,
            "class_distance": when(
                n_chars >= rules.characters.min_count, class_distance
            ),
            "word_distance": when(n_words >= rules.words.min_count, word_distance),
        }
    )
    is_char_outlier = rules.characters.exceeded(col("class_distance"), n_chars)
    is_word_outlier = rules.words.exceeded(col("word_distance"), n_words)
    is_kept = ~(col("base_failed") | is_char_outlier | is_word_outlier)
    # The generator stops predicate pushdown from copying these expressions into a caller's filter.
    outputs = inline(array(struct(*output_cols)))
    return scored.withColumn("kept", is_kept).select("given.*", outputs)


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """Return the base-2 distance between histograms with the same bins; null if either is empty."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(
        _normalize_counts(first),
        _normalize_counts(second),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return sqrt(F.abs(_array_sum(terms)) / 2)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize_counts(counts: Column) -> Column:
    return zip_with(counts, array_repeat(_array_sum(counts), size(counts)), try_divide)


def _word_bins(top_count: Column, common_count: Column, total_count: Column) -> Column:
    return array(top_count, common_count - top_count, total_count - common_count)


def _with_class_counts(texts: DataFrame) -> DataFrame:
    """Add ``n_chars``, ``class_counts`` (whitespace first) and ``rest`` (unmatched characters)."""
    texts = texts.withColumns({"rest": col("text"), "left": array(length("text"))})
    for pattern in CHARACTER_CLASSES:
        replace_fn = replace if pattern == " " else regexp_replace
        texts = texts.withColumn("rest", replace_fn("rest", lit(pattern), lit("")))
        texts = texts.withColumn("left", concat("left", array(length("rest"))))
    lengths = [get("left", i) for i in range(len(CHARACTER_CLASSES) + 1)]
    spaces, lowercase, other_whitespace, uppercase, punctuation, digits = [
        a - b for a, b in pairwise(lengths)
    ]
    counts = array(
        spaces + other_whitespace,
        lowercase,
        uppercase,
        punctuation,
        DIGIT_WEIGHT * digits,
        lengths[-1],
    )
    return texts.withColumns({"n_chars": lengths[0], "class_counts": counts}).drop(
        "left"
    )


def _with_word_counts(texts: DataFrame) -> DataFrame:
    """Add ``word_counts``, the three-bin histogram of ``words``."""
    ranks = transform("words", lambda word: find_in_set(word, "common_words"))
    top_count = size(F.filter("ranks", lambda rank: rank <= NUM_TOP_WORDS))
    bins = _word_bins(top_count, size("ranks"), col("n_words"))
    return texts.withColumn("ranks", array_remove(ranks, 0)).withColumn(
        "word_counts", bins
    )


def _with_base_counts(texts: DataFrame) -> DataFrame:
    """Add ``words``, ``class_counts`` and the ``COUNT_COLUMNS``."""
    lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    counts = {
        "n_words": size("words"),
        "word_chars": col("n_chars") - get("class_counts", 0),
        "n_symbols": regexp_count("rest", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size("repeated"),
    }
    tokenized = _with_class_counts(texts).withColumns(
        {"words": split_on_whitespace(col("text")), "lines": lines}
    )
    return _with_repeated_positions(tokenized).withColumns(
        {name: n.cast("long") for name, n in counts.items()}
    )


def _with_repeated_positions(texts: DataFrame) -> DataFrame:
    """Add ``repeated``, the positions of ``words`` covered by a trigram that occurs more than once.

    Each trigram's sort key packs its hash into the high bits and its position into the low bits,
    so a single primitive sort groups equal trigrams. Matches are then verified word by word
    against the next two keys, in case a hash collision puts a different trigram between them.
    """
    mask = col("position_mask")

    def encode_key(first: Column, index: Column) -> Column:
        return (
            xxhash64(first, *ngram_at("words", index, REPEAT_NGRAM_SIZE)[1:]).bitwiseOR(
                mask
            )
            - index
        )

    def decode_position(key: Column) -> Column:
        return bitwise_not(key).bitwiseAND(mask).cast("int")

    def get_candidate_positions(index: Column) -> Column:
        return array(*map(decode_position, ngram_at("keys", index, 3)))

    def ngrams_equal(left_start: Column, right_start: Column) -> Column:
        pairs = zip(
            *(
                ngram_at("words", start, REPEAT_NGRAM_SIZE)
                for start in (left_start, right_start)
            )
        )
        return reduce(
            and_, [left_word == right_word for left_word, right_word in pairs]
        )

    def find_matching_pair(positions: Column) -> Column:
        current, *following = (positions[i] for i in range(3))
        pairs = [
            when(ngrams_equal(current, other), array(current, other))
            for other in following
        ]
        return coalesce(*pairs, array())

    def shift_starts(offset: int) -> Column:
        return transform("starts", lambda start: start + offset)

    def index_if_next_hash_matches(key: Column, index: Column) -> Column:
        return when(key.bitwiseOR(mask) >= get("keys", index + 1), index).otherwise(-1)

    first_words = F.slice(
        "words", 1, greatest(size("words") - REPEAT_NGRAM_SIZE + 1, lit(0))
    )
    candidate_indices = array_remove(transform("keys", index_if_next_hash_matches), -1)
    starts = flatten(
        transform(
            transform(candidate_indices, get_candidate_positions), find_matching_pair
        )
    )
    covered_positions = concat(
        "starts", *map(shift_starts, range(1, REPEAT_NGRAM_SIZE))
    )
    # Spark only sorts without boxing if it can infer that the keys are non-nullable.
    low_bits = zeroifnull(expr("(2L << int(log2(size(words) + 1))) - 1"))
    return (
        texts.withColumn("position_mask", low_bits)
        .withColumn("keys", sort_array(transform(first_words, encode_key)))
        .withColumn("starts", array_distinct(starts))
        .withColumn("repeated", array_distinct(covered_positions))
    )
