"""Product affinity: co-views within a session and frequent itemsets across orders."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.events import is_order_line, is_product_page
from clickloom.operators.joins import skew_join, union_all
from clickloom.operators.overlaps import top_k_set_overlaps
from clickloom.operators.sequences import top_n_per_group
from clickloom.sources.scratch import materialize, release

MAX_PAIRED_PRODUCTS = 256
# Number of salt buckets per order when self-joining the itemsets shared by large orders.
_BLOCKS = 32


def co_viewed_products(
    pageviews: DataFrame, top_n: int = 5, max_paired: int = MAX_PAIRED_PRODUCTS
) -> DataFrame:
    """Return each product's ``top_n`` co-viewed products by exact count of shared sessions.

    Only sessions with up to ``max_paired`` products are expanded into pairs. Longer ones, such as
    crawler sessions, are still counted exactly by ``_add_long_sessions``.
    """
    viewed = materialize(
        pageviews.filter(is_product_page() & F.col("product").isNotNull())
        .select("session_key", "product")
        .distinct()
    )
    long_sessions = (
        viewed.groupBy("session_key").count().filter(F.col("count") > max_paired)
    )
    if long_sessions.isEmpty():
        pair_counts = _count_pairs(viewed)
    else:
        short_session_views = skew_join(
            viewed, long_sessions, ["session_key"], "left_anti"
        )
        long_session_views = skew_join(
            viewed, long_sessions, ["session_key"], "left_semi"
        )
        pair_counts = _add_long_sessions(
            _count_pairs(short_session_views), materialize(long_session_views), top_n
        )

    sort_order = [F.desc("shared_sessions"), "other_product"]
    top_pairs = top_n_per_group(
        pair_counts, ["product"], sort_order, top_n, "pair_rank"
    )
    session_counts = viewed.groupBy("product").count()
    cosine = F.col("shared_sessions") / F.sqrt(
        F.col("count").cast("double") * F.col("other_count")
    )
    return (
        top_pairs.join(session_counts, "product")
        .transform(
            skew_join,
            session_counts.toDF("other_product", "other_count"),
            ["other_product"],
        )
        .select(
            "product",
            "other_product",
            "shared_sessions",
            cosine.alias("cosine"),
            "pair_rank",
        )
    )


def _count_pairs(viewed: DataFrame) -> DataFrame:
    return (
        viewed.groupBy("session_key")
        .agg(F.collect_list("product").alias("products"))
        .select("products", F.explode("products").alias("product"))
        .select("product", F.explode("products").alias("other_product"))
        .filter(F.col("product") != F.col("other_product"))
        .groupBy("product", "other_product")
        .agg(F.count("*").alias("shared_sessions"))
    )


def _add_long_sessions(
    pair_counts: DataFrame, long_session_views: DataFrame, top_n: int
) -> DataFrame:
    """Add long sessions to ``pair_counts``, giving exact totals for all potential top-N pairs.

    Products viewed in exactly the same long sessions are grouped into a ``family``, so a session of
    a million products yields one group rather than a trillion pairs. A pair found only in long
    sessions can reach the top N only if it ranks there on those sessions alone. Each group thus
    needs just ``top_n`` candidates, plus one because self-pairs are dropped. For the same reason,
    only its first ``top_n + 1`` products are used as candidates.
    """
    group_members = materialize(
        long_session_views.groupBy("product")
        .agg(F.sort_array(F.collect_list("session_key")).alias("elements"))
        .withColumn("family", F.md5(F.col("elements").cast("string")))
    )
    representatives = top_n_per_group(
        group_members, ["family"], ["product"], top_n + 1, "place"
    )
    representatives = materialize(
        representatives.withColumn("asks", F.col("place") == 1).withColumnRenamed(
            "product", "name"
        )
    )
    top_overlaps = top_k_set_overlaps(representatives, top_n + 1).join(
        representatives, "name"
    )
    candidates = (
        skew_join(
            group_members, top_overlaps.select("family", "other_name"), ["family"]
        )
        .filter(F.col("product") != F.col("other_name"))
        .select("product", "other_name", F.lit(0))
    )
    product_sessions = group_members.select("product", "elements")
    long_session_count = F.zeroifnull(
        F.array_size(F.array_intersect("elements", "others"))
    )
    return (
        pair_counts.union(candidates)
        .groupBy("product", "other_product")
        .agg(F.sum("shared_sessions").alias("in_short"))
        .transform(skew_join, product_sessions, ["product"], "left")
        .transform(
            skew_join,
            product_sessions.toDF("other_product", "others"),
            ["other_product"],
            "left",
        )
        .select(
            "product",
            "other_product",
            (F.col("in_short") + long_session_count).alias("shared_sessions"),
        )
    )


def frequent_baskets(
    checkouts: DataFrame,
    min_baskets: int = 3,
    one_in: int = 5000,
    max_paired: int = MAX_PAIRED_PRODUCTS,
) -> DataFrame:
    """Find all itemsets in at least ``min_baskets`` orders with support of at least ``1 / one_in``.

    As in Apriori, itemsets grow one product at a time: two frequent itemsets in an order that differ
    only in their last product form a candidate. Orders with more than ``max_paired`` products are
    handled separately. A frequent itemset either occurs in a regular order or is frequent among
    large orders alone, so large orders pair only the itemsets that are frequent among them. Their
    contribution to each candidate's support is then counted with a join.
    """
    items = materialize(
        checkouts.filter(is_order_line() & F.col("product").isNotNull())
        .select("order_id", F.array("product").alias("products"))
        .distinct()
    )
    size_flags = items.groupBy("order_id").agg(
        (F.count("*") > max_paired).alias("large")
    )
    order_count, large_order_count = size_flags.agg(
        F.count("*"), F.count_if("large")
    ).first()
    min_count = max(min_baskets, math.ceil(order_count / one_in))
    order_itemsets = items = materialize(skew_join(items, size_flags, ["order_id"]))

    levels = []
    while True:
        counts = order_itemsets.groupBy("products").agg(
            F.count("*").alias("baskets"), F.count_if("large").alias("large_baskets")
        )
        levels.append(materialize(counts.filter(F.col("baskets") >= min_count)))
        if levels[-1].isEmpty():
            break
        frequent_itemsets = skew_join(order_itemsets, levels[-1], ["products"])
        candidates = _generate_candidate_itemsets(
            frequent_itemsets.filter(~F.col("large"))
        )
        if large_order_count:
            candidates = candidates.union(
                _match_candidates_in_large_orders(
                    candidates, frequent_itemsets, items, min_count
                )
            )
        previous = order_itemsets
        order_itemsets = materialize(candidates)
        if previous is not items:
            release(previous)

    support = F.try_divide("baskets", F.lit(order_count))
    item_support = levels[0].select(
        F.col("products")[0].alias("product"), support.alias("alone")
    )
    return (
        union_all(levels)
        .withColumn("product", F.explode("products"))
        .transform(skew_join, item_support, ["product"])
        .groupBy("products", F.size("products").alias("set_size"), "baskets")
        .agg(support.alias("support"), (support / F.product("alone")).alias("lift"))
    )


def _prefix_and_last_item() -> list[Column]:
    prefix = F.slice("products", 1, F.size("products") - 1)
    return [prefix.alias("stem"), F.element_at("products", -1).alias("end")]


def _generate_candidate_itemsets(frequent_itemsets: DataFrame) -> DataFrame:
    subsequent_items = F.slice("ends", F.col("position") + 2, F.size("ends"))
    return (
        frequent_itemsets.select("order_id", "large", *_prefix_and_last_item())
        .groupBy("order_id", "large", "stem")
        .agg(F.sort_array(F.collect_list("end")).alias("ends"))
        .select("*", F.posexplode("ends").alias("position", "a"))
        .withColumn("b", F.explode(subsequent_items))
        .select(
            "order_id", F.concat("stem", F.array("a", "b")).alias("products"), "large"
        )
    )


def _match_candidates_in_large_orders(
    regular_candidates: DataFrame,
    frequent_itemsets: DataFrame,
    items: DataFrame,
    min_count: int,
) -> DataFrame:
    """Find the large orders containing each candidate itemset, including those unique to large orders."""
    frequent_itemsets = frequent_itemsets.filter("large")
    frequent_in_large = frequent_itemsets.filter(
        F.col("large_baskets") >= min_count
    ).select("order_id", *_prefix_and_last_item())
    salted = frequent_in_large.withColumn(
        "block", F.pmod(F.hash("end"), F.lit(_BLOCKS))
    )
    replicated = frequent_in_large.withColumnRenamed("end", "later").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(_BLOCKS - 1)))
    )
    is_ascending = F.col("end") < F.col("later")
    large_order_candidates = (
        skew_join(
            salted, replicated, ["order_id", "stem", "block"], condition=is_ascending
        )
        .groupBy(F.concat("stem", F.array("end", "later")).alias("products"))
        .count()
        .filter(F.col("count") >= min_count)
    )
    candidates = (
        regular_candidates.select("products")
        .union(large_order_candidates.select("products"))
        .distinct()
    )
    prefixes = frequent_itemsets.select(
        "order_id", "large", F.col("products").alias("stem")
    )
    last_items = items.filter("large").select("order_id", *_prefix_and_last_item())
    return (
        skew_join(candidates.select("*", *_prefix_and_last_item()), prefixes, ["stem"])
        .transform(skew_join, last_items, ["order_id", "end"], "left_semi")
        .select("order_id", "products", "large")
    )
