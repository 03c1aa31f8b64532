"""Group near-duplicate documents using SimHash fingerprints and a pigeonring similarity join.

A fingerprint's bits are treated as a ring of ``m`` segments. If two fingerprints differ in at most
``d`` bits, there is a starting segment from which every chain of ``l`` segments differs in at most
``l * d / m`` bits. Chains with a threshold below one bit must match exactly, so they form the
bucket key. Longer chains prune a bucket's candidate pairs before the full Hamming distance check.
Skewed buckets are split recursively by applying the same rule to the smaller ring of bits outside
the key.
"""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    lit,
    posexplode_outer,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hopspan.llm.documents import (
    join_doc_results,
    doc_key,
    salted_group_totals,
    salt_bucket,
    unused_column_name,
)
from hopspan.llm.kernels.pigeonring import link_buckets
from hopspan.llm.text import ascii_lower, ngram_at, split_on_whitespace, text_or_empty
from hopspan.operators.components import component_labels
from hopspan.plans.skew import HotKeys
from hopspan.plans.staging import stage

FINGERPRINT_BITS = 64
NUM_SEGMENTS = 8
BUCKET_ROWS = 4096


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Add ``fingerprint``, ``component_id`` (the smallest id in the group) and ``leads``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component forms a group. ``leads`` flags the group's representative: the document
    with the smallest id, with ties broken by text hash.

    Text with no words has fingerprint 0, which is matched like any other. Rows that share an id
    are grouped independently by their text. Null ids sort last, so ``component_id`` is null only
    if every id in the group is null. See ``documents`` for the shared conventions.
    """
    return join_doc_results(docs, _assign_groups(docs, shingle, max_distance))


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one representative row from each group in ``find_near_duplicate_groups``."""
    temp_col = unused_column_name(docs)
    representative_keys = (
        _assign_groups(docs, shingle, max_distance)
        .where("leads")
        .select(col("doc").alias(temp_col))
    )
    representatives = docs.withColumn(temp_col, doc_key()).join(
        representative_keys, temp_col, "left_semi"
    )
    tiebreaker = struct("*").dropFields("text")
    row_number = F.row_number().over(
        Window.partitionBy(temp_col).orderBy(tiebreaker.cast("string"))
    )
    return (
        representatives.withColumn(temp_col, row_number)
        .where(col(temp_col) == 1)
        .drop(temp_col)
    )


def compute_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Return ``(doc, fingerprint)``, setting each bit found in over half of the shingle hashes.

    ASCII case is ignored. Text with fewer than ``shingle`` words is treated as a single shingle.
    """
    position = col("position")
    shingle_hash = xxhash64(concat_ws(" ", *ngram_at("words", position, shingle)))
    shingles = (
        docs.select(
            doc_key(), split_on_whitespace(ascii_lower(text_or_empty())).alias("words")
        )
        .select("doc.*", "words", posexplode_outer("words").alias("position", "word"))
        .where((zeroifnull(position) == 0) | (position + shingle <= size("words")))
        .withColumn("h", when(position.isNotNull(), shingle_hash).otherwise(0))
    )
    # Each sum packs the counters for two bit positions, one in each 32-bit half.
    half = FINGERPRINT_BITS // 2
    bit_sums = [
        expr(f"sum((h >> {bit}) & {1 << half | 1}) AS c{bit}") for bit in range(half)
    ]
    majority_sql = " | ".join(
        f"if(2 * (c{bit} & {(1 << half) - 1}) > n, 1L << {bit}, 0)"
        f" | if(2 * (c{bit} >> {half}) > n, 1L << {bit + half}, 0)"
        for bit in range(half)
    )
    bit_counts = shingles.groupBy("id", "text_hash").agg(
        count("*").alias("n"), *bit_sums
    )
    return bit_counts.select(
        struct("id", "text_hash").alias("doc"), expr(majority_sql).alias("fingerprint")
    )


def link_fingerprints(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return ``(src, dst)`` edges that connect fingerprints within ``max_distance`` bits.

    The edges may omit some matching pairs, but yield the same connected components.
    ``fingerprints`` must have a ``fingerprint`` column with no duplicates.
    """
    if not 0 <= max_distance < NUM_SEGMENTS:
        raise ValueError(f"max_distance must be between 0 and {NUM_SEGMENTS - 1}")
    key_segments = math.ceil(NUM_SEGMENTS / max(max_distance, 1)) - 1
    rows = fingerprints.selectExpr("fingerprint", "fingerprint AS ring", "0L AS bucket")
    width, edge_dfs = FINGERPRINT_BITS, []
    while True:
        non_key_bits = width - key_segments * width // NUM_SEGMENTS
        rows = _rotate_and_bucket(rows, width, non_key_bits)
        hot_keys = HotKeys(("bucket",))
        if non_key_bits < width:
            hot_keys = HotKeys.find(rows, ["bucket"], BUCKET_ROWS)
        hot_rows, cold_rows = hot_keys.split(rows)
        edge_dfs.append(
            _link_within_buckets(cold_rows, width, key_segments, max_distance)
        )
        if not hot_keys:
            return reduce(DataFrame.unionByName, edge_dfs)
        remainder = col("ring").bitwiseAND((1 << non_key_bits) - 1)
        rows = stage(hot_rows.withColumn("ring", remainder)).frame
        width = non_key_bits


def _rotate_and_bucket(rows: DataFrame, width: int, non_key_bits: int) -> DataFrame:
    """Emit one row per segment, rotating that segment to the high bits and bucketing on them."""
    mask = (1 << width) - 1 if width < FINGERPRINT_BITS else -1
    rotations = sorted(
        {segment * width // NUM_SEGMENTS for segment in range(NUM_SEGMENTS)}
    )
    rotated_ring = expr(f"((ring << turn) | (ring >>> ({width} - turn))) & {mask}L")
    return (
        rows.withColumn("turn", explode(lit(rotations)))
        .withColumn("ring", rotated_ring)
        .withColumn(
            "bucket",
            xxhash64("bucket", "turn", shiftrightunsigned("ring", non_key_bits)),
        )
        .drop("turn")
    )


def _link_within_buckets(
    rows: DataFrame, width: int, key_segments: int, max_distance: int
) -> DataFrame:
    # Among chains with the same distance threshold, only the longest needs to be checked.
    unused_bits_by_threshold = {
        length * max_distance // NUM_SEGMENTS: width - length * width // NUM_SEGMENTS
        for length in range(key_segments + 1, NUM_SEGMENTS)
    }
    chains = [
        (unused_bits, threshold)
        for threshold, unused_bits in unused_bits_by_threshold.items()
    ]
    buckets = (
        rows.repartition("bucket")
        .groupBy("bucket")
        .agg(collect_list(struct("fingerprint", "ring")).alias("members"))
        .where(size("members") > 1)
        .select(sort_array("members").alias("members"))
    )
    link_fn = partial(link_buckets, chains=chains, max_distance=max_distance)
    return buckets.mapInArrow(link_fn, "src bigint, dst bigint")


def _assign_groups(docs: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    """Return ``(doc, fingerprint, component_id, leads)``, searching only distinct fingerprints."""
    fingerprints = stage(compute_fingerprints(docs, shingle)).frame.withColumn(
        "slice", salt_bucket("doc")
    )
    links = link_fingerprints(
        fingerprints.select("fingerprint").distinct(), max_distance
    )
    edges = stage(
        links.distinct().selectExpr("string(src) AS src", "string(dst) AS dst")
    ).frame
    labels = component_labels(edges).selectExpr(
        "bigint(id) AS fingerprint", "bigint(label) AS label"
    )

    nulls_last_key = struct(isnull("doc.id").alias("unnamed"), "doc")
    salted_groups = (
        fingerprints.groupBy("fingerprint", "slice")
        .agg(F.min(nulls_last_key).alias("first"))
        .join(labels, "fingerprint", "left")
        .withColumn("label", coalesce("label", "fingerprint"))
    )
    representatives = salted_group_totals(
        salted_groups, ["label"], leader=(F.min("first"), F.min)
    )
    return fingerprints.join(
        salted_groups.join(representatives, ["label", "slice"]),
        ["fingerprint", "slice"],
    ).select(
        "doc",
        "fingerprint",
        col("leader.doc.id").alias("component_id"),
        (col("leader.doc") == col("doc")).alias("leads"),
    )
