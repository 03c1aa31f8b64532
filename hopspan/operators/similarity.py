"""Find vertex pairs with similar neighborhoods using bottom-k MinHash sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hopspan.functions.bits import MASK_BITS, single_bit_mask
from hopspan.operators.graph import Graph
from hopspan.plans.iteration import iterate
from hopspan.plans.skew import HotKeys, salted_join
from hopspan.plans.staging import stage

SKETCH_SIZE = 512
FALSE_NEGATIVE_RATE = 0.002
BITMAP_WORDS = 2
SKETCHES_PER_SHARD = 200


def find_similar_neighborhoods(graph: Graph, k: int, threshold: float) -> DataFrame:
    """Return ``(src, dst, similarity)`` for pairs with a similarity of at least ``threshold``.

    Similarity is the Jaccard index of the vertices within ``k`` hops, self included. A
    neighborhood is represented by its ``SKETCH_SIZE`` smallest hashes, so the index is exact for
    smaller neighborhoods and has a standard error below 0.023 otherwise.

    Two vertices are compared if their sketch prefixes share a hash; a pair at the threshold is
    missed with probability ``FALSE_NEGATIVE_RATE``. Size and bitmap filters prune most dissimilar
    pairs. Full sketches are then joined once per remaining vertex and join key, which avoids
    shuffling a sketch once per pair.
    """
    sketches = stage(_build_minhash_sketches(graph, k)).frame
    prefix_length = (
        math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log(1 - threshold))
        if threshold < 1
        else 1
    )
    summaries = sketches.select(
        "id",
        F.slice("sketch", 1, prefix_length).alias("head"),
        size("sketch").alias("size"),
        _sketch_bitmap(),
    )
    prefix_hashes = summaries.select("*", posexplode("head").alias("place", "key"))
    summary = struct(
        "id", F.slice("head", 1, col("place")).alias("earlier"), "size", "bitmap"
    )
    keyed_summaries = stage(
        prefix_hashes.select("key", summary.alias("vertex")), codec="zstd"
    ).frame

    summary_pairs = salted_join(
        keyed_summaries.toDF("key", "a"),
        keyed_summaries.toDF("key", "b"),
        ["key"],
        spread_by="b.id",
    )
    candidate_vertices = summary_pairs.where(_is_candidate(threshold)).selectExpr(
        "key", "explode(array(a, b)) AS vertex"
    )
    joined = candidate_vertices.distinct().join(sketches, col("vertex.id") == col("id"))
    vertex_with_sketch = (
        col("vertex").withField("sketch", col("sketch")).alias("vertex")
    )
    keyed_sketches = stage(joined.select("key", vertex_with_sketch)).frame
    candidates = (
        HotKeys.find(keyed_sketches, ["key"], SKETCHES_PER_SHARD)
        .spread_join(
            keyed_sketches.toDF("key", "a"),
            keyed_sketches.toDF("key", "b"),
            spread_by="b.id",
        )
        .where(_is_candidate(threshold))
        .withColumns({"src": col("a.id"), "dst": col("b.id")})
    )
    similarity = _estimate_jaccard(col("a.sketch"), col("b.sketch"))
    # Use explode to evaluate the similarity once; filtering on the expression would recompute it.
    scored = candidates.select(
        "src", "dst", explode(array(similarity)).alias("similarity")
    )
    return scored.where(col("similarity") >= threshold)


def _is_candidate(threshold: float) -> Column:
    """Check whether ``a`` and ``b`` may be similar, matching only at their smallest shared hash."""
    a, b = col("a"), col("b")
    # Each differing bit implies an element that is in only one of the two sketches.
    hamming_distance = sum(
        bit_count(a.bitmap[i].bitwiseXOR(b.bitmap[i])) for i in range(BITMAP_WORDS)
    )
    max_difference = (a["size"] + b["size"]) * (1 - threshold) / (1 + threshold) + 1e-9
    within_bound = (
        greatest(hamming_distance, F.abs(a["size"] - b["size"])) <= max_difference
    )
    return (a.id < b.id) & within_bound & ~arrays_overlap(a.earlier, b.earlier)


def _build_minhash_sketches(graph: Graph, k: int) -> DataFrame:
    """Return ``(id, sketch)``: the smallest hashes of the vertices within ``k`` hops, ascending."""

    def keep_smallest(hashes: Column) -> Column:
        return F.slice(sort_array(array_distinct(hashes)), 1, SKETCH_SIZE)

    def merge_neighbor_sketches(state: DataFrame) -> DataFrame:
        merged = keep_smallest(flatten(collect_list("sketch")))
        return graph.combine(graph.send_and_keep(state), sketch=merged)

    if graph.hubs or k < 1:
        return iterate(
            graph.vertices.withColumn("sketch", array(xxhash64("id"))),
            merge_neighbor_sketches,
            k,
        )
    one_hop_hashes = expr(
        "transform(array_append(neighbors, id), vertex -> xxhash64(vertex))"
    )
    return iterate(
        graph.pages.select("id", keep_smallest(one_hop_hashes).alias("sketch")),
        merge_neighbor_sketches,
        k - 1,
    )


def _sketch_bitmap() -> Column:
    """Build a bitmap of ``BITMAP_WORDS`` longs in which each hash of the sketch sets one bit."""

    def build_word(index: int) -> Column:
        return aggregate(
            F.filter(
                "sketch",
                lambda value: pmod(shiftright(value, 6), BITMAP_WORDS) == index,
            ),
            lit(0).cast("long"),
            lambda mask, value: mask.bitwiseOR(single_bit_mask(pmod(value, MASK_BITS))),
        )

    return array(*[build_word(index) for index in range(BITMAP_WORDS)]).alias("bitmap")


def _estimate_jaccard(left_sketch: Column, right_sketch: Column) -> Column:
    """Estimate the Jaccard index over the hash range in which both sketches are complete."""
    max_hash = least(
        get(left_sketch, SKETCH_SIZE - 1), get(right_sketch, SKETCH_SIZE - 1)
    )
    all_hashes = concat(left_sketch, right_sketch)
    in_range = F.filter(all_hashes, lambda value: value <= max_hash)
    sampled = when(max_hash.isNull(), all_hashes).otherwise(in_range)
    return size(sampled) / size(array_distinct(sampled)) - 1
