"""Near-duplicate document clustering with DartMinHash signatures and LSH banding.

Two texts share an edge if the weighted Jaccard similarity of their word shingles reaches a
threshold, and a cluster is a connected component. Candidates are texts whose signatures match on a
full band and therefore share a bucket. Candidate pairs are never materialized:

1. Exact duplicates are collapsed into one node.
2. Buckets are split into tiles of bounded size. A task compares a tile's texts exactly and emits a
   spanning set of edges. Each band splits a large group differently, which usually connects it.
3. If a multi-tile bucket still contains several clusters, texts outside its largest cluster are
   compared with all others, tile by tile. Texts with too many unshared shingles are pruned.

Every pair in a bucket is therefore compared, transitively connected, or provably below the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    Batches,
    counts_to_offsets,
    counts_to_parent_indices,
    run_offsets,
    mix64,
    slice_batches,
    rebatch_by_key,
)
from clickloom.llm.frames import (
    Columns,
    checkpoint,
    document_key,
    map_batches,
    as_valid_utf8,
    join_document_text,
)
from clickloom.llm.weighted_sets import (
    EPSILON,
    WeightedSets,
    dart_signatures,
    merge_similar_sets,
)
from clickloom.operators.graphs import connected_components
from clickloom.operators.joins import skew_join
from clickloom.sources.scratch import release

_SIGNATURE_SCHEMA = (
    "doc_id long, doc_key binary, content binary, seats long, buckets array<long>"
)
# A text uses one unit of tile capacity (``seats``) per this many shingles, rounded up.
_SHINGLES_PER_SIZE_UNIT = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and candidate generation settings for near-duplicate detection.

    With the default bands, the false negative rate is 1 in 20,000 for a pair at similarity 0.8 and
    1 in five billion at 0.9. There are no false positive edges. ``tile_seats`` is the tile capacity
    and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    tile_seats: int = 256


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the lowest ``doc_id`` in its cluster.

    Texts are compared without truncation. A text shorter than a shingle matches texts with the same
    words, and a text with no words matches only exact duplicates. Null text is treated as empty.
    Duplicate rows are preserved, and a cluster with only null ids has a null ``class_id``. Other
    columns are ignored. Empty input returns no rows.
    """
    labelled = _assign_cluster_labels(documents, similarity)
    cluster_ids = labelled.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    return skew_join(labelled, cluster_ids, ["label"]).select("doc_id", "class_id")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the lowest ``doc_id``, with all its columns.

    Null ids sort last. Ties between different texts with the same id are broken by hash.
    """
    first_key = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "doc_key"))[
        "doc_key"
    ]
    representatives = (
        _assign_cluster_labels(documents, similarity)
        .groupBy("label")
        .agg(first_key.alias("doc_key"))
    )
    return join_document_text(
        representatives, documents, F.struct("*").alias("row")
    ).select("row.*")


def _assign_cluster_labels(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``doc_id``, ``doc_key`` and cluster ``label``."""
    content_hash = F.unhex(F.md5(as_valid_utf8())).alias("content")
    keyed = documents.select(
        F.col("doc_id").cast("long"), document_key(), content_hash, as_valid_utf8()
    )
    signatures = checkpoint(map_batches(keyed, _sign, _SIGNATURE_SCHEMA, similarity))
    members = checkpoint(_bucket_members(signatures, similarity.tile_seats))
    texts = checkpoint(
        join_document_text(
            members.select("doc_key").distinct(), documents, as_valid_utf8()
        )
    )

    components = _find_components(_build_intra_block_tiles(members), texts, similarity)
    labelled = _relabel(
        signatures.select("doc_id", "doc_key", F.col("content").alias("label")),
        components,
    )
    unresolved = checkpoint(
        _filter_mixed_buckets(_relabel(members.filter(F.col("blocks") > 1), components))
    )
    if not unresolved.isEmpty():
        candidates = checkpoint(_prune_candidates(unresolved, texts, similarity))
        if not candidates.isEmpty():
            tiles = _build_cross_block_tiles(candidates, similarity.tile_seats)
            labelled = _relabel(labelled, _find_components(tiles, texts, similarity))
    labelled = checkpoint(labelled)
    release(signatures, members, texts, unresolved)
    return labelled


def _bucket_members(signatures: DataFrame, tile_capacity: int) -> DataFrame:
    """Return one row per distinct text and shared ``bucket``, with the bucket's ``blocks`` count."""
    members = (
        signatures.groupBy(F.col("content").alias("label"))
        .agg(*(F.min(name).alias(name) for name in ("doc_key", "seats", "buckets")))
        .select("label", "doc_key", "seats", F.explode("buckets").alias("bucket"))
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("texts"),
            F.ceil(F.sum("seats") / tile_capacity).alias("blocks"),
        )
        .filter(F.col("texts") > 1)
    )
    return skew_join(members, shared_buckets.drop("texts"), ["bucket"])


def _block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "doc_key"), num_blocks)


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, keyed by a hash of its members to deduplicate tiles across bands."""
    return (
        members.groupBy("bucket", _block(F.col("blocks")))
        .agg(F.sort_array(F.collect_list(F.struct("doc_key", "label"))).alias("texts"))
        .select(F.xxhash64("texts").alias("tile"), "texts")
        .select("tile", F.inline("texts"))
    )


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("label") != F.max("label")).alias("mixed")
    )
    return skew_join(members, bucket_flags.filter("mixed"), ["bucket"], "left_semi")


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members whose similarity to any other cluster cannot reach the threshold.

    The upper bound uses the weight of shingles found in no other cluster. This avoids an all-pairs
    comparison of pages generated from the same template.
    """
    texts = texts.join(members.select("doc_key", "label").distinct(), "doc_key")
    schema = "doc_key binary, label binary, shingle long, weight double"
    shingles = checkpoint(
        map_batches(texts, _list_shingles, schema, similarity.shingle_words)
    )
    label_hash = F.xxhash64("label")
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min(label_hash) != F.max(label_hash)).alias("crossing")
    )
    weights = checkpoint(
        skew_join(
            shingles.drop("label"),
            shingle_flags.filter("crossing"),
            ["shingle"],
            "left",
        )
        .groupBy("doc_key")
        .agg(
            F.sum("weight"),
            F.sum(F.when(F.col("crossing"), 0).otherwise(F.col("weight"))),
        )
        .toDF("doc_key", "total", "private")
    )
    release(shingles)
    members = skew_join(members, weights, ["doc_key"])
    min_unshared = members.groupBy("bucket").agg(
        F.min("private").alias("least_private")
    )
    upper_bound = (F.col("total") - F.col("private")) / (
        F.col("total") + F.col("least_private")
    )
    members = skew_join(members, min_unshared, ["bucket"])
    return _filter_mixed_buckets(
        members.filter(upper_bound >= similarity.threshold - EPSILON)
    )


def _build_cross_block_tiles(members: DataFrame, tile_capacity: int) -> DataFrame:
    """Build a tile for each block pair with at least one block outside the bucket's largest cluster."""
    cluster_sizes = members.groupBy("bucket", "label").agg(
        F.sum("seats").alias("seats")
    )
    plans = cluster_sizes.groupBy("bucket").agg(
        F.max(F.struct("seats", "label"))["label"].alias("largest"),
        F.ceil((F.sum("seats") - F.max("seats")) / tile_capacity).alias("outer"),
        F.ceil(F.max("seats") / tile_capacity).alias("inner"),
    )
    outer_blocks = F.col("outer")
    inner_blocks = F.col("inner")
    in_largest = F.col("label") == F.col("largest")
    block = F.when(in_largest, outer_blocks + _block(inner_blocks)).otherwise(
        _block(outer_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1,
    )
    tile_id = F.xxhash64(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        skew_join(members, plans, ["bucket"])
        .withColumns({"block": block, "partner": F.explode(paired_blocks)})
        .select(tile_id.alias("tile"), "doc_key", "label")
    )


def _find_components(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare texts within each tile and map each matched label (``node``) to its ``component``."""
    tiles_by_doc = tiles.groupBy("doc_key").agg(
        F.min("label").alias("label"), F.collect_set("tile").alias("tiles")
    )
    tiled_texts = (
        texts.join(tiles_by_doc, "doc_key")
        .select(F.explode("tiles").alias("tile"), "label", "text")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    edges = checkpoint(
        map_batches(tiled_texts, _compare, "a binary, b binary", similarity).distinct()
    )
    components = checkpoint(connected_components(edges))
    release(edges)
    return components


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_join(
        df, components.withColumnRenamed("node", "label"), ["label"], "left"
    )
    return joined.withColumn("label", F.coalesce("component", "label")).drop(
        "component"
    )


def _sign(batches: Batches, similarity: SimilarityConfig) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text"):
        sets = WeightedSets.of_shingles(batch["text"], similarity.shingle_words)
        sizes = np.diff(sets.offsets)
        signatures = dart_signatures(sets, similarity.bands * similarity.band_size)[
            sizes > 0
        ]
        buckets = mix64(np.arange(similarity.bands, dtype=np.uint64))
        for band_values in np.hsplit(signatures.view(np.uint64), similarity.band_size):
            buckets = mix64(buckets + band_values)
        offsets = counts_to_offsets(similarity.bands * (sizes > 0))
        yield {name: batch[name] for name in ("doc_id", "doc_key", "content")} | {
            "seats": -(-sizes // _SHINGLES_PER_SIZE_UNIT),
            "buckets": pa.ListArray.from_arrays(
                offsets, buckets.view(np.int64).ravel()
            ),
        }


def _list_shingles(batches: Batches, shingle_words: int) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text"):
        sets = WeightedSets.of_shingles(batch["text"], shingle_words)
        parent_indices = counts_to_parent_indices(np.diff(sets.offsets))
        keys = {name: batch[name].take(parent_indices) for name in ("doc_key", "label")}
        yield keys | {"shingle": sets.elements.view(np.int64), "weight": sets.weights}


def _compare(batches: Batches, similarity: SimilarityConfig) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "tile"):
        labels = pc.unique(batch["label"]).sort()
        old_codes = pc.index_in(batch["label"], labels).to_numpy()
        new_codes = old_codes.copy()
        for start, end in pairwise(run_offsets(batch["tile"].to_numpy())):
            sets = WeightedSets.of_shingles(
                batch["text"][start:end], similarity.shingle_words
            )
            new_codes[start:end] = merge_similar_sets(
                sets, old_codes[start:end], similarity.threshold
            )
        changed = old_codes != new_codes
        yield {
            "a": labels.take(old_codes[changed]),
            "b": labels.take(new_codes[changed]),
        }
