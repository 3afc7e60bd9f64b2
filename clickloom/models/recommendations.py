"""Item-to-item product recommendations based on consecutive product views.

A product's neighbours are the products viewed directly before or after it, and all contribute to
the score. Unlike a factor model, this does not score every visitor against the whole catalogue:
neighbour lists are scanned in rank order until deeper entries cannot change a visitor's top N.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.events import PAGE_NUMBER, is_product_page
from clickloom.functions.stats import sum_or_zero
from clickloom.operators.joins import skew_join, union_all
from clickloom.operators.sequences import top_n_per_group, with_row_number
from clickloom.operators.traffic import with_session_lags
from clickloom.sources.scratch import materialize

# Pseudo-count added to each product's transitions to downweight neighbours of rare products.
_PRIOR_MOVES = 5
# Global popularity has the same weight as this many products in the visitor's history.
_POPULARITY_WEIGHT = 2
# Number of hash buckets used to rank products with tied counts in parallel.
_TIE_CHUNKS = 256
# Factor by which the scan depth grows on each pass over the unresolved visitors.
_DEEPENING = 16
# Number of candidates to score exactly per requested recommendation.
_CONTENDERS = 4
_PLACES_AT_ONCE = 1024
# Number of candidates that one task aggregates and ranks in memory.
_CANDIDATES_PER_TASK = 2**21
# Visitors who may exceed this many candidates are split across tasks.
_CANDIDATES_PER_VISITOR = 2**17

_CANDIDATE = ("pick", "reach", "chance")


def product_neighbours(views: DataFrame) -> DataFrame:
    """Return all product neighbours with transition probability (``chance``) and rank (``place``)."""
    distinct_views = views.select("session_key", PAGE_NUMBER, "product").distinct()
    symmetric_pairs = F.array(
        F.struct("product", "neighbour"),
        F.struct(
            F.col("neighbour").alias("product"), F.col("product").alias("neighbour")
        ),
    )
    transitions = materialize(
        with_session_lags(distinct_views, {"neighbour": ("product", 1)}, "product")
        .filter(F.col("neighbour") != F.col("product"))
        .select(F.inline(symmetric_pairs))
        .groupBy("product", "neighbour")
        .count()
    )
    totals = transitions.groupBy("product").agg(
        (F.sum("count") + _PRIOR_MOVES).alias("total")
    )
    ranked = skew_join(
        _rank_by_count(transitions, ["product"], "neighbour"), totals, ["product"]
    )
    transition_prob = (F.col("count") / F.col("total")).alias("chance")
    return ranked.select("product", "neighbour", transition_prob, "place")


def recommend_products(
    pageviews: DataFrame, count: int = 10, depth: int = 64
) -> DataFrame:
    """Recommend to each visitor up to ``count`` products that only other visitors have viewed.

    The score is the sum of transition probabilities from the visitor's viewed products, plus a
    popularity term. The top ``depth`` neighbours of each product give lower bounds, and the
    probabilities at the next rank bound the remaining gain. Once no product outside a shortlist can
    reach the top, the shortlist is scored exactly, so ``depth`` affects cost but never the result.
    """
    views = pageviews.filter(is_product_page()).dropna(
        subset=["visitor_key", "product"]
    )
    viewed = materialize(views.select("visitor_key", "product").distinct())
    popularity = _POPULARITY_WEIGHT * F.try_divide("reach", F.lit(viewed.count()))
    score = F.col("affinity") + popularity
    # The popularity rank (``pick``) serves as both candidate ID and tie-breaker.
    popularity_ranks = _rank_by_count(viewed.groupBy("product").count(), [], "product")
    popularity_ranks = materialize(
        popularity_ranks.withColumnsRenamed({"place": "pick", "count": "reach"})
    )
    candidate_lists = materialize(
        _build_candidate_lists(product_neighbours(views), popularity_ranks)
    )
    viewed_with_tails = skew_join(
        viewed,
        candidate_lists.filter(F.col("place") == depth + 1),
        ["product"],
        "left_semi",
    )
    list_tails = candidate_lists.filter(F.col("place") > depth)

    pending_views, shortlists = viewed, []
    while not shortlists or not pending_views.isEmpty():
        shortlist = materialize(
            _shortlist_candidates(
                pending_views, candidate_lists, popularity_ranks, score, count, depth
            )
        )
        shortlists.append(shortlist.withColumn("depth", F.lit(depth)))
        pending_visitors = shortlist.filter(~F.col("decided"))
        pending_views = materialize(
            skew_join(pending_views, pending_visitors, ["visitor_key"], "left_semi")
        )
        depth *= _DEEPENING

    candidates = (
        union_all(shortlists).filter("decided").withColumnRenamed("affinity", "chance")
    )
    pairs = skew_join(
        viewed_with_tails, candidates.drop("reach", "chance"), ["visitor_key"]
    )
    tail_contributions = skew_join(
        pairs,
        list_tails,
        ["product", "pick"],
        condition=F.col("place") > F.col("depth"),
    )
    contributions = union_all(
        df.select("visitor_key", *_CANDIDATE) for df in (candidates, tail_contributions)
    )
    recommendations = _top_recommendations(
        _sum_affinities(contributions), F.round(score, 12), count
    ).drop("reach")
    return skew_join(recommendations, popularity_ranks, ["pick"]).select(
        "visitor_key", "rec_rank", "product", "score"
    )


def _build_candidate_lists(
    neighbours: DataFrame, popularity_ranks: DataFrame
) -> DataFrame:
    """List each product's neighbours, preceded by a ``-inf`` entry that excludes the product itself."""
    neighbour_entries = skew_join(
        neighbours,
        popularity_ranks.withColumnRenamed("product", "neighbour"),
        ["neighbour"],
    )
    self_entries = popularity_ranks.withColumns(
        {"place": F.lit(0), "chance": F.lit(float("-inf"))}
    )
    return neighbour_entries.drop("neighbour").unionByName(self_entries)


def _shortlist_candidates(
    viewed: DataFrame,
    candidate_lists: DataFrame,
    popularity_ranks: DataFrame,
    score: Column,
    count: int,
    depth: int,
) -> DataFrame:
    """Shortlist candidates per visitor at ``depth``, flagging lists sure to contain the top N.

    A product not yet found as a neighbour is scored by popularity alone. It is enough to consider
    the most popular ones, up to the shortlist size plus the number the visitor has already viewed.
    """
    size = _CONTENDERS * count
    max_history = _CANDIDATES_PER_VISITOR // (depth + 1)
    # Round to 12 decimals like the final score; ``rint`` is much cheaper than ``round``.
    score = F.rint(score * 1e12) / 1e12
    heavy_visitors = materialize(
        viewed.groupBy("visitor_key").count().filter(F.col("count") > max_history)
    )
    parallelism = viewed.sparkSession.sparkContext.defaultParallelism
    tasks = max(
        viewed.count() * (depth + size) // _CANDIDATES_PER_TASK + 1, parallelism
    )
    short_histories = skew_join(viewed, heavy_visitors, ["visitor_key"], "left_anti")
    popular_products = popularity_ranks.filter(F.col("pick") <= max_history + size)
    top_candidates = [
        _top_recommendations(
            _short_history_affinities(
                short_histories, candidate_lists, popular_products, size, depth, tasks
            ),
            score,
            size,
        )
    ]
    if not heavy_visitors.isEmpty():
        long_histories = skew_join(viewed, heavy_visitors, ["visitor_key"], "left_semi")
        top_candidates.append(
            _long_history_top_candidates(
                long_histories, candidate_lists, popularity_ranks, score, size, depth
            )
        )

    visitor_window = Window.partitionBy("visitor_key")
    rank = F.col("rec_rank")
    threshold = F.max(F.when(rank == count, F.col("score"))).over(visitor_window)
    can_reach_threshold = (F.col("unread") > 0) & (
        F.col("score") + F.col("unread") >= threshold - 1e-9
    )
    is_resolved = (F.max(rank).over(visitor_window) < size).alias("decided")
    return union_all(
        df.withColumn("contends", (rank <= count) | can_reach_threshold)
        .filter("contends")
        .select("visitor_key", "pick", "reach", "affinity", is_resolved)
        for df in top_candidates
    )


def _short_history_affinities(
    viewed: DataFrame,
    candidate_lists: DataFrame,
    popular_products: DataFrame,
    size: int,
    depth: int,
    tasks: int,
) -> DataFrame:
    """Compute affinities for visitors with short histories, partitioned by visitor.

    The head of each list is shuffled as one row of arrays and exploded only after repartitioning.
    This avoids shuffling individual candidates, which make up most of the job's rows.
    """
    within_depth = F.col("place") <= depth
    entry = F.when(within_depth, F.struct("place", *_CANDIDATE))
    list_heads = (
        candidate_lists.filter(F.col("place") <= depth + 1)
        .groupBy("product")
        .agg(
            F.sort_array(F.collect_list(entry)).alias("head"),
            F.max(F.when(within_depth, 0.0).otherwise(F.col("chance"))).alias("unread"),
        )
        .select(
            "product",
            "unread",
            *[F.col("head")[name].alias(name) for name in _CANDIDATE]
        )
    )
    visitor_window = Window.partitionBy("visitor_key")
    is_first = F.row_number().over(visitor_window.orderBy("product")) == 1
    ids_with_fallbacks = F.concat(
        "pick", F.sequence(F.lit(1), F.count("*").over(visitor_window) + size)
    )
    candidates = (
        skew_join(viewed, list_heads, ["product"])
        .repartition(tasks, "visitor_key")
        .withColumns(
            {
                "pick": F.when(is_first, ids_with_fallbacks).otherwise(F.col("pick")),
                "unread": F.sum("unread").over(visitor_window),
            }
        )
        .select("visitor_key", "unread", F.inline(F.arrays_zip(*_CANDIDATE)))
    )
    fallbacks = F.broadcast(
        popular_products.select("pick", F.col("reach").alias("filler_reach"))
    )
    return (
        _sum_affinities(candidates, F.max("unread").alias("unread"))
        .join(fallbacks, "pick", "left")
        .withColumn("reach", F.coalesce("reach", "filler_reach"))
        .filter(F.col("reach").isNotNull())
    )


def _long_history_top_candidates(
    viewed: DataFrame,
    candidate_lists: DataFrame,
    popularity_ranks: DataFrame,
    score: Column,
    size: int,
    depth: int,
) -> DataFrame:
    """Return the top ``size`` candidates for visitors with too many candidates for one task."""
    neighbours = skew_join(
        viewed, candidate_lists.filter(F.col("place") <= depth), ["product"]
    )
    next_entries = candidate_lists.filter(F.col("place") == depth + 1)
    visitors = (
        skew_join(viewed, next_entries, ["product"], "left")
        .groupBy("visitor_key")
        .agg(
            (F.count("*") + size).alias("places"), sum_or_zero("chance").alias("unread")
        )
    )
    chunk_starts = F.sequence(F.lit(1), F.col("places"), F.lit(_PLACES_AT_ONCE))
    chunk_ranks = F.sequence(
        "first", F.least("places", F.col("first") + _PLACES_AT_ONCE - 1)
    )
    fallback_ids = visitors.withColumn("first", F.explode(chunk_starts)).withColumn(
        "pick", F.explode(chunk_ranks)
    )
    fallbacks = skew_join(fallback_ids, popularity_ranks, ["pick"]).withColumn(
        "chance", F.lit(0.0)
    )
    candidates = union_all(
        df.select("visitor_key", *_CANDIDATE) for df in (neighbours, fallbacks)
    )
    return _top_recommendations(_sum_affinities(candidates), score, size).join(
        visitors, "visitor_key"
    )


def _sum_affinities(candidates: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum transition probabilities per visitor and candidate, excluding already viewed products."""
    return (
        candidates.groupBy("visitor_key", "pick")
        .agg(
            F.max("reach").alias("reach"),
            sum_or_zero("chance").alias("affinity"),
            *extra_aggs
        )
        .filter(F.col("affinity") >= 0)
    )


def _top_recommendations(affinities: DataFrame, score: Column, count: int) -> DataFrame:
    scored = affinities.withColumn("score", score)
    return top_n_per_group(
        scored, ["visitor_key"], [F.desc("score"), "pick"], count, "rec_rank"
    )


def _rank_by_count(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add a ``place`` column that ranks the rows of each group by descending ``count``."""
    tie_bucket = F.pmod(F.xxhash64(name), F.lit(_TIE_CHUNKS))
    return with_row_number(
        df, keys, tie_bucket - F.col("count") * _TIE_CHUNKS, [name], "place"
    )
