"""Write a corpus as a compressed stream of token ids that supports range reads.

The stream is entropy-coded with a single frequency table computed over the whole corpus. Blocks are
independently decodable and include checkpoints and checksums; see ``kernels.rans`` for the layout.
The output directory holds three Parquet tables, so Spark can commit them safely on any file system:

- ``blocks``: the encoded blocks with their document ids and lengths. There is one file per shard,
  and sorting the files by name gives ascending ``doc_id`` order;
- ``frequencies``: the shared frequency table;
- ``shards``: the token count of each shard. It is written last and acts as the completion marker.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, spark_partition_id
from tokenizers import Tokenizer

from hopspan.llm.documents import doc_key
from hopspan.llm.kernels import token_blocks
from hopspan.llm.kernels.arrays import lengths_to_offsets
from hopspan.llm.kernels.rans import scale_frequencies
from hopspan.llm.text import text_or_empty
from hopspan.llm.tokenizer_files import BPE_TOKENIZER_FILE, read_tokenizer
from hopspan.plans.staging import stage, staging_scope
from hopspan.sources.filesystem import require_paths_absent

SHARD_IDS = 1 << 24
BLOCK_SCHEMA = (
    "shard int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<int>,"
    " block binary"
)
# Blocks are large and already compressed. Small row groups limit reader memory usage.
BLOCK_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.column.statistics.enabled#block": "false",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    special_as_text: bool = False,
    block_ids: int = 2_000_000,
) -> None:
    """Tokenize ``docs``, append ``end_id`` to each, and write them to the new directory ``path``.

    Special token strings in the text are encoded as special ids unless ``special_as_text`` is set.

    Null or empty text produces only the end id, and invalid UTF-8 is replaced with U+FFFD. Blocks
    grow as needed so that a document is never split. Rows are not deduplicated: null ids sort
    first, and duplicate ids are ordered by text hash. Other columns are ignored. Empty input
    produces an empty stream.
    """
    spark = docs.sparkSession
    require_paths_absent(spark, path)
    tokenizer_bytes = read_tokenizer(tokenizer_file, BPE_TOKENIZER_FILE)
    vocab_size = (
        max(end_id, *Tokenizer.from_buffer(tokenizer_bytes).get_vocab().values()) + 1
    )
    token_dtype = np.min_scalar_type(vocab_size - 1).newbyteorder("<")
    tokenize = partial(
        token_blocks.tokenize,
        definition=spark.sparkContext.broadcast(tokenizer_bytes),
        special_as_text=special_as_text,
        end_id=end_id,
        id_type=token_dtype,
    )
    texts = docs.select(doc_key(), make_valid_utf8(text_or_empty()).alias("text"))
    with staging_scope(spark):
        tokenized = stage(
            texts.mapInArrow(
                tokenize, "doc struct<id: bigint, text_hash: bigint>, ids binary"
            ),
            codec="zstd",
        ).frame
        count_tokens = partial(
            token_blocks.count_ids, id_type=token_dtype, n_ids=vocab_size
        )
        partial_counts = tokenized.select("ids").mapInArrow(
            count_tokens, "id bigint, count bigint"
        )
        counts = _collect_dense_counts(
            partial_counts.groupBy("id").sum("count"), vocab_size
        )
        frequencies = scale_frequencies(counts)

        parallelism = min(
            spark.sparkContext.defaultParallelism, counts.sum() // block_ids
        )
        n_shards = max(1, int(parallelism), math.ceil(counts.sum() / SHARD_IDS))
        encode = partial(
            token_blocks.encode_blocks,
            frequencies=spark.sparkContext.broadcast(frequencies),
            id_type=token_dtype,
            block_ids=block_ids,
        )
        sorted_docs = (
            tokenized.repartitionByRange(n_shards, "doc")
            .sortWithinPartitions("doc")
            .select(
                spark_partition_id().alias("shard"),
                col("doc.id").alias("doc_id"),
                "ids",
            )
        )
        blocks = sorted_docs.mapInArrow(encode, BLOCK_SCHEMA)
        blocks.write.options(**BLOCK_OPTIONS).parquet(f"{path}/blocks")

    freq_col = lit(frequencies.astype("<u4").tobytes()).alias("frequencies")
    spark.range(1, numPartitions=1).select(freq_col).write.parquet(
        f"{path}/frequencies"
    )
    shard_sizes = (
        _read_blocks(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_sizes.write.parquet(f"{path}/shards")


def read_token_files(
    spark: SparkSession, path: str, first: int = 0, end: int | None = None
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for the documents that overlap ``[first, end)``.

    Positions are token offsets from the start of the stream, and ``ids`` holds little-endian uint32
    values. Only the required ranges are decoded. A checksum mismatch fails the job.
    """
    shard_starts = lengths_to_offsets(
        _collect_dense_counts(spark.read.parquet(f"{path}/shards"))
    )
    freq_bytes = spark.read.parquet(f"{path}/frequencies").first().frequencies
    index = spark.sparkContext.broadcast(
        (np.frombuffer(freq_bytes, "<u4"), shard_starts)
    )
    end = int(shard_starts[-1]) if end is None else end
    min_shard, max_shard = (
        np.searchsorted(shard_starts, [first, end - 1], side="right") - 1
    )
    blocks = _read_blocks(spark, path).where(
        col("shard").between(int(min_shard), int(max_shard))
    )
    return blocks.mapInArrow(
        partial(token_blocks.decode_blocks, index=index, first=first, end=end),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")


def _collect_dense_counts(counts: DataFrame, size: int = 0) -> np.ndarray:
    """Collect ``(index, count)`` rows, one per token id or per shard, into a dense array."""
    indices, values = (column.to_numpy() for column in counts.toArrow().columns)
    dense = np.zeros(max(size, indices.max(initial=-1) + 1), np.int64)
    dense[indices] = values
    return dense
