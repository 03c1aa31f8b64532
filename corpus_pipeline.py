"""Turn raw documents into token ids: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. In every stage, null text is treated as empty, ids may be
null or duplicated, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from hopspan.llm.decontamination import find_benchmark_overlaps
from hopspan.llm.jobs import load_table, with_piece_round_trip
from hopspan.llm.lines import drop_common_lines
from hopspan.llm.quality import evaluate_quality
from hopspan.llm.simhash import drop_near_duplicates
from hopspan.plans.staging import new_staging_path, staging_scope
from hopspan.sources.tables import publish_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return _unpack_passthrough_columns(
        evaluate_quality(_pack_passthrough_columns(docs)).where("kept"), docs
    )


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from the text and update ``n_chars``. No rows are dropped."""
    stripped_df = drop_common_lines(_pack_passthrough_columns(docs)).withColumn(
        "text", col("kept_text")
    )
    return _unpack_passthrough_columns(stripped_df, docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    overlaps_df = find_benchmark_overlaps(
        _pack_passthrough_columns(docs), load_table(spark, sf_dir, "benchmark")
    )
    return _unpack_passthrough_columns(
        overlaps_df.where(size("leaked_spans") == 0), docs
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip``, overwriting them if they exist."""
    return with_piece_round_trip(docs).drop("decoded_text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_common_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, writing each result to the staging directory."""
    staging_dir = new_staging_path(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        with staging_scope(spark):
            docs = publish_table(
                apply_stage(spark, docs, sf_dir), f"{staging_dir}/{name}"
            )
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct so operator output cannot overwrite them."""
    return docs.select(
        "doc_id", "text", "lang", struct("*").dropFields("text").alias("given")
    )


def _unpack_passthrough_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Unpack ``packed_df`` into the original columns of ``docs``."""
    passthrough = col("given")
    return packed_df.select(
        [
            name if name == "text" else passthrough[name].alias(name)
            for name in docs.columns
        ]
    )
