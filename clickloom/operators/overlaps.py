"""Top-k set overlap search that avoids materializing all pairs of sets."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.joins import skew_join
from clickloom.operators.sequences import top_n_per_group, with_row_number
from clickloom.shipping import ship_package
from clickloom.sources.scratch import materialize

_PAIR = ["block", "other_block"]
# Number of salt buckets used to assign row numbers to sets that share a first element.
_TIE_CHUNKS = 16


def top_k_set_overlaps(
    sets: DataFrame, count: int, block_size: int = 2048
) -> DataFrame:
    """Return the top ``count`` matches for each query set (a row where ``asks`` is true).

    Matches are ranked by descending ``overlap``, then by ``other_name``. ``sets`` must have a
    unique ``name`` and sorted ``elements``; a set may match itself.

    Sets are compared as bitsets, one block pair at a time, and each task emits only its top
    matches. Each block is first compared with itself. Its lowest top-k overlap is then used as a
    threshold to prune blocks that share fewer elements with it.
    """
    ship_package(sets.sparkSession)
    chunk = F.struct(
        F.col("elements")[0], F.pmod(F.xxhash64("elements"), F.lit(_TIE_CHUNKS))
    )
    numbered = with_row_number(sets, [], chunk, ["name"], "number")
    block = F.floor((F.col("number") - 1) / block_size).alias("block")
    sets = materialize(numbered.select("name", "elements", "asks", block))
    rank_order = [F.desc("overlap"), "other_name"]

    def compare_blocks(block_pair_pdf: pd.DataFrame) -> pd.DataFrame:
        return _find_top_matches(block_pair_pdf, count)

    def rank_matches(block_pairs: DataFrame) -> DataFrame:
        queries = skew_join(sets.where("asks"), block_pairs, ["block"])
        candidates = skew_join(
            sets.withColumnRenamed(*_PAIR), block_pairs, ["other_block"]
        )
        matches = (
            queries.unionByName(candidates.withColumn("asks", F.lit(False)))
            .groupBy(*_PAIR)
            .applyInPandas(
                compare_blocks, "name string, other_name string, overlap long"
            )
        )
        return top_n_per_group(matches, ["name"], rank_order, count, "place")

    local_matches = materialize(
        rank_matches(sets.select("block", "block").toDF(*_PAIR).distinct())
    )
    thresholds = (
        sets.where("asks")
        .join(local_matches.where(F.col("place") == count), "name", "left")
        .groupBy("block")
        .agg(F.min(F.zeroifnull("overlap")).alias("floor"))
    )
    block_elements = sets.select(
        "block", F.explode("elements").alias("element")
    ).distinct()
    block_pairs = materialize(
        skew_join(block_elements, block_elements.withColumnRenamed(*_PAIR), ["element"])
        .where(F.col("block") != F.col("other_block"))
        .groupBy(*_PAIR)
        .count()
        .join(thresholds, "block")
        .where(F.col("count") >= F.col("floor"))
        .select(*_PAIR)
    )
    return top_n_per_group(
        local_matches.union(rank_matches(block_pairs)).drop("place"),
        ["name"],
        rank_order,
        count,
    )


def _find_top_matches(sets: pd.DataFrame, count: int) -> pd.DataFrame:
    sets = sets.sort_values("name")
    names = sets["name"].to_numpy()
    is_query = sets["asks"].to_numpy()
    _, element_ids = np.unique(
        np.concatenate(sets["elements"].tolist()), return_inverse=True
    )
    set_ids = np.repeat(np.arange(len(sets)), sets["elements"].map(len))
    bitsets = np.zeros((element_ids.max() // 64 + 1, len(sets)), np.uint64)
    np.bitwise_or.at(
        bitsets, (element_ids // 64, set_ids), 1 << (element_ids % 64).astype(np.uint64)
    )
    overlaps = np.zeros((is_query.sum(), (~is_query).sum()), np.int32)
    for word in bitsets:
        overlaps += np.bitwise_count(word[is_query, None] & word[~is_query])
    top_indices = np.argsort(-overlaps, axis=1, kind="stable")[:, :count]
    matches = {
        "name": np.repeat(names[is_query], top_indices.shape[1]),
        "other_name": names[~is_query][top_indices].ravel(),
        "overlap": np.take_along_axis(overlaps, top_indices, axis=1).ravel(),
    }
    return pd.DataFrame(matches).query("overlap > 0")
