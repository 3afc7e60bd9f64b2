"""Approximate nearest neighbour search by inner product, using collision-counting LSH.

All vectors are indexed in shards of bounded size. Sharding by id keeps duplicates of one vector
from concentrating in a single task. Blocks of queries search the shards in rounds that grow
eightfold. Each query carries its current k-th best score as a lower bound, so later shards limit
their search to candidates that could beat it and return only those that do.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import Batches
from clickloom.llm.collisions import CollisionIndex
from clickloom.llm.frames import Columns, checkpoint, map_batches
from clickloom.operators.sequences import top_n_per_group
from clickloom.sources.literals import create_literal_df

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_QUERY_BATCH_SIZE = 128
_ROUND_GROWTH_FACTOR = 8


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    directions: int = 64,
    confidence: float = 0.9,
    shard_numbers: int = 1 << 20,
    block_queries: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the exact inner product in double
    precision. Ties go to the smaller ``vec_id``, and a query never matches its own id.
    ``confidence`` is the approximate recall for the true k-th neighbour; closer neighbours have
    higher recall. Each task processes a shard of about ``shard_numbers`` vector components and a
    block of about ``block_queries`` queries.

    Rows are dropped if their id is null, or their vector is null, empty, zero or has a null or
    non-finite component. Only vectors of the same dimension are compared. Rows are deduplicated by
    id, keeping the greatest vector. Other columns are ignored. Empty input returns no rows.
    """
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    num_shards = math.ceil(
        (vectors.select(F.sum(F.size("embedding"))).first()[0] or 1) / shard_numbers
    )
    num_blocks = math.ceil((queries.count() or 1) / block_queries)
    vectors, queries = (
        df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
        for df in (vectors, queries)
    )
    top_k = create_literal_df(vectors.sparkSession, [], f"{_MATCHES_SCHEMA}, rank int")
    shard_range = range(1)
    while shard_range:
        min_scores = top_k.filter(F.col("rank") == k).selectExpr(
            "query_id as vec_id", "score as floor"
        )
        tiles = _build_tiles(
            vectors,
            queries.join(min_scores, "vec_id", "left"),
            shard_range,
            num_shards,
            num_blocks,
        )
        matches = map_batches(
            tiles, _search_tile, _MATCHES_SCHEMA, k + 1, directions, confidence, seed
        )
        matches = matches.filter(F.col("query_id") != F.col("vec_id")).union(
            top_k.drop("rank")
        )
        top_k = checkpoint(
            top_n_per_group(
                matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
            )
        )
        shard_range = range(
            shard_range.stop, min(shard_range.stop * _ROUND_GROWTH_FACTOR, num_shards)
        )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _build_tiles(
    vectors: DataFrame,
    queries: DataFrame,
    shard_range: range,
    num_shards: int,
    num_blocks: int,
) -> DataFrame:
    """Build one partition per (shard, query block) pair for the shards in ``shard_range``."""

    def hash_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), num_buckets)

    def explode_range(values: range) -> Column:
        return F.explode(F.sequence(F.lit(values[0]), F.lit(values[-1])))

    vectors = vectors.filter(
        hash_bucket(num_shards).between(shard_range[0], shard_range[-1])
    )
    tile_id = (F.col("shard") - shard_range[0]) * num_blocks + F.col("block")
    return (
        queries.withColumns(
            {
                "shard": explode_range(shard_range),
                "block": hash_bucket(num_blocks),
                "asks": F.lit(True),
            }
        )
        .unionByName(
            vectors.withColumns(
                {
                    "shard": hash_bucket(num_shards),
                    "block": explode_range(range(num_blocks)),
                }
            ),
            allowMissingColumns=True,
        )
        .repartitionById(len(shard_range) * num_blocks, tile_id.cast("int"))
        .select("vec_id", "embedding", "asks", "floor")
        .fillna({"asks": False, "floor": -math.inf})
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    df = df.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _search_tile(
    batches: Batches, k: int, directions: int, confidence: float, seed: int
) -> Iterator[Columns]:
    if not (batches := list(batches)):
        return
    tile = pa.concat_batches(batches).sort_by("vec_id")
    is_query = np.asarray(tile["asks"])
    dims = np.asarray(pc.list_value_length(tile["embedding"]))
    for dim in np.intersect1d(dims[is_query], dims[~is_query]):
        vector_ids, vectors, _ = _to_numpy_arrays(
            tile.filter((dims == dim) & ~is_query)
        )
        query_ids, queries, min_scores = _to_numpy_arrays(
            tile.filter((dims == dim) & is_query)
        )
        index = CollisionIndex(vectors, directions, confidence, seed)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_slice = slice(start, start + _QUERY_BATCH_SIZE)
            match_indices, scores = zip(
                *index.search(queries[query_slice], k, min_scores[query_slice])
            )
            yield {
                "query_id": np.repeat(
                    query_ids[query_slice], list(map(len, match_indices))
                ),
                "vec_id": vector_ids[np.concatenate(match_indices)],
                "score": np.concatenate(scores),
            }


def _to_numpy_arrays(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    matrix = np.asarray(batch["embedding"].flatten(), np.float64).reshape(
        batch.num_rows, -1
    )
    return batch["vec_id"].to_numpy(), matrix, batch["floor"].to_numpy()
