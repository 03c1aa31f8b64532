"""Prebuilt jobs that run each operator on a full table and return one summary row per document.

Every job is a function of ``(spark, data_dir)``. Large outputs are reported as digests, so runs can
be compared without storing the full text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    regexp_count,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from hopspan.llm import chat
from hopspan.llm.decontamination import find_benchmark_overlaps
from hopspan.llm.documents import total_span_length
from hopspan.llm.license_notices import KEY_PHRASES
from hopspan.llm.licenses import scan_licenses
from hopspan.llm.lines import drop_common_lines
from hopspan.llm.quality import COUNT_COLUMNS, evaluate_quality
from hopspan.llm.secrets import LEARNED_KIND, scan_secrets
from hopspan.llm.sentence_pieces import SentencePieceModel, encode_pieces
from hopspan.llm.simhash import find_near_duplicate_groups
from hopspan.llm.substrings import remove_repeated_passages
from hopspan.llm.text import NORMALIZED_WORD_PATTERN, split_on_whitespace, text_or_empty
from hopspan.llm.token_files import read_token_files, write_token_files
from hopspan.plans.staging import new_staging_path


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        load_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        total_span_length("removed_spans").alias("n_removed"),
        split_on_whitespace(col("kept_text")).alias("kept"),
    )
    return deduplicated.select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license matches, separately for key phrases and for all templates."""
    scanned = scan_licenses(
        _with_normalized_word_count(load_table(spark, data_dir, "documents"))
    )
    key_phrase_matches = F.filter(
        "licenses", lambda match: match.template < len(KEY_PHRASES)
    )
    return scanned.withColumn("base", key_phrase_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        _to_sorted_csv("base.label").alias("base_labels"),
        _to_sorted_csv("licenses.label").alias("labels"),
        coalesce(array_max("licenses.similarity"), lit(0.0)).alias("score"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document, and hash the remaining text."""
    return drop_common_lines(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, distances from its language profile, and filter result."""
    return evaluate_quality(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece token ids and the result of decoding them."""
    return with_piece_round_trip(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        "token_ids",
        sha2("decoded_text", 256).alias("decoded_sha256"),
        "round_trip",
    )


def with_piece_round_trip(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, ``decoded_text`` and ``round_trip`` (true if lossless)."""
    return encode_pieces(
        docs, SentencePieceModel.load(model_file), decode_too=True
    ).withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "round_trip": col("decoded_text") == text_or_empty(),
        }
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, with fixed rules only and with learned formats."""

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        return size(F.filter("secrets", lambda secret: secret.kind == kind)).cast(
            "long"
        )

    rule_matches = F.filter("secrets", lambda secret: secret.kind != LEARNED_KIND)
    return scan_secrets(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            count_secrets(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ],
        sha2(format_spans(rule_matches), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return find_near_duplicate_groups(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def token_file_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    path = output_dir or new_staging_path(spark, "tokens")
    write_token_files(load_table(spark, data_dir, "documents"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs = _with_normalized_word_count(load_table(spark, data_dir, "documents"))
    return find_benchmark_overlaps(
        docs, load_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        total_span_length("leaked_spans").alias("n_hit"),
        size("leaked_items").cast("long").alias("n_items"),
        sha2(array_join("leaked_items", ","), 256).alias("items_sha256"),
        (size("leaked_spans") > 0).alias("contaminated"),
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``chat_digests`` for all conversations."""
    return chat_digests(load_table(spark, data_dir, "conversations"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain ``text`` turns, parse the output back, and summarize each conversation.

    A digest needs the full conversation text, so pages are regrouped by ``conv_id`` here.
    """
    pages = chat.format_conversations(
        turns.withColumn("parts", chat.text_parts(col("text")))
    )
    turn_texts = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parsed_pages = pages.withColumn("turns", chat.parse_turns(col("text"))).select(
        "conv_id",
        "page",
        size("turns").alias("n_turns"),
        array_join(turn_texts, "").alias("said"),
        chat.extract_span_text(col("text"), col("loss_spans")).alias("trained"),
        length("text").alias("n_chars"),
    )
    conversations = parsed_pages.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sum(length("trained")).alias("loss_chars"),
        F.sum("n_chars").alias("formatted_chars"),
        sort_array(collect_list(struct("page", "said", "trained"))).alias("pages"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("pages.said", ""), 256).alias("turns_sha256"),
        "loss_chars",
        sha2(array_join("pages.trained", ""), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _with_normalized_word_count(docs: DataFrame) -> DataFrame:
    """Add ``n_words`` before an operator runs, so ``text`` can be pruned right after the scan."""
    word_count = regexp_count(text_or_empty(), lit(NORMALIZED_WORD_PATTERN))
    return docs.withColumn("n_words", word_count.cast("long"))


def _to_sorted_csv(array_col: str) -> Column:
    return array_join(sort_array(array_distinct(array_col)), ",")
