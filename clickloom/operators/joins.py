"""Joins that preserve parallelism when join keys are skewed."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.sources.scratch import materialize

# Approximate point where scanning a text for every needle costs more than shuffling its substrings.
MAX_SCANNED_NEEDLES = 1024
# Number of rows one task can process in memory across several joins and aggregations.
COLOCATED_ROWS = 50_000
# Maximum number of hot keys to list in an ``isin`` filter.
MAX_BUSY_KEYS = 10_000

# A join function like ``skew_join``: takes rows, a lookup, keys, a join type and a ``condition``.
Join = Callable[..., DataFrame]


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys`` that lets AQE split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffle
    and no downstream operator relies on its partitioning. Aggregating the lookup by the key just
    before the join, or grouping by it afterwards, silently disables this. Also joining on a hash of
    the keys gives the join its own partitioning. Spark can still broadcast a small lookup.
    """
    row_types = dict(rows.dtypes)
    lookup_types = dict(lookup.dtypes)
    if mismatched_keys := [key for key in keys if row_types[key] != lookup_types[key]]:
        raise TypeError(
            f"join keys differ in type and would hash apart: {mismatched_keys}"
        )
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    left_keys = [f"`{key}`" for key in keys]
    right_keys = [f"`{key}`" for key in key_aliases.values()]
    predicates = [
        f"xxhash64({', '.join(left_keys)}) = xxhash64({', '.join(right_keys)})"
    ]
    predicates += [
        f"{a} {'<=>' if nulls_match else '='} {b}"
        for a, b in zip(left_keys, right_keys)
    ]
    join_condition = F.expr(" and ".join(predicates))
    if condition is not None:
        join_condition &= condition
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def per_key(
    build: Callable[[Column, Join], DataFrame],
    load: DataFrame,
    key: str,
    max_rows: int = COLOCATED_ROWS,
) -> DataFrame:
    """Share one shuffle across joins and aggregations whose keys all include ``key``.

    ``build`` takes a filter on ``key`` and a join function, whose join keys must start with
    ``key``. ``load`` holds the key of every row on either side of those joins. It determines the
    partition count, so partitions and their hash tables stay the same size as the data grows.

    These partitions cannot be split, so hot keys with more than ``max_rows`` rows are processed
    separately with ``skew_join``. If there are more than ``MAX_BUSY_KEYS`` hot keys, all keys use
    ``skew_join``. Both strategies return the same rows.
    """
    row_counts = (
        load.groupBy(key)
        .count()
        .groupBy(F.when(F.col("count") > max_rows, F.col(key)))
        .sum("count")
    )
    hot_key_counts = dict(row_counts.take(MAX_BUSY_KEYS + 2))
    non_skewed_row_count = hot_key_counts.pop(None, 0)
    if len(hot_key_counts) > MAX_BUSY_KEYS:
        return build(F.lit(True), skew_join)
    parallelism = load.sparkSession.sparkContext.defaultParallelism
    colocated_join = partial(
        _colocated_join,
        tasks=max(non_skewed_row_count // COLOCATED_ROWS + 1, parallelism),
    )
    if not hot_key_counts:
        return build(F.lit(True), colocated_join)
    is_hot_key = F.col(key).isin(*hot_key_counts)
    return build(F.isnull(key) | ~is_hot_key, colocated_join).unionByName(
        build(is_hot_key, skew_join)
    )


def _colocated_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
    tasks: int,
) -> DataFrame:
    """Join on ``keys``, partitioning by only the first key and reusing matching partitioning."""
    partition_key, *other_keys = keys
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.col(partition_key) == F.col(key_aliases[partition_key])
    # Use ``between`` for equality because Spark would shuffle by every equi-join key.
    for key in other_keys:
        join_condition &= F.col(key).between(
            F.col(key_aliases[key]), F.col(key_aliases[key])
        )
    if condition is not None:
        join_condition &= condition
    rows, lookup = (df.repartition(tasks, partition_key) for df in (rows, lookup))
    build_side = lookup.withColumnsRenamed(key_aliases).hint("shuffle_hash")
    return rows.join(build_side, join_condition, how).drop(*key_aliases.values())


def flag_matches(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    flag: str,
    join: Join = skew_join,
) -> DataFrame:
    """Add ``flag``: 1 if the row's keys exist in ``other``, else 0. Never duplicates rows."""
    distinct_keys = other.select(*keys).distinct().withColumn(flag, F.lit(1))
    return join(rows, distinct_keys, keys, "left").withColumn(
        flag, F.coalesce(flag, F.lit(0))
    )


def join_contained(
    texts: DataFrame,
    needles: DataFrame,
    keys: Sequence[str],
    *,
    text: str,
    needle: str,
    condition: Column,
    max_scanned: int = MAX_SCANNED_NEEDLES,
) -> DataFrame:
    """Left-join on ``keys`` where ``needle`` is a substring of ``text`` and ``condition`` holds.

    Most keys have few needles, which are checked one by one. That would be quadratic for hot keys
    with more than ``max_scanned`` needles, so their distinct texts are exploded into substrings of
    the needles' lengths and equi-joined instead. Both strategies return the same rows.
    """
    needles = materialize(needles.dropna(subset=[*keys, needle]))
    match_condition = F.col(text).contains(F.col(needle)) & condition
    hot_keys = (
        needles.groupBy(*keys)
        .agg(
            F.count("*").alias("_needles"),
            F.collect_set(F.length(needle)).alias("_lengths"),
        )
        .filter(F.col("_needles") > max_scanned)
    )
    if hot_keys.isEmpty():
        return skew_join(texts, needles, keys, "left", condition=match_condition)

    tagged_texts = materialize(
        skew_join(texts, hot_keys.drop("_needles"), keys, "left")
    )
    is_hot_key = F.col("_lengths").isNotNull()
    non_skewed_needles = skew_join(needles, hot_keys, keys, "left_anti")
    non_skewed_result = skew_join(
        tagged_texts.filter(~is_hot_key),
        non_skewed_needles,
        keys,
        "left",
        condition=match_condition,
    )

    starts = F.sequence(F.lit(1), F.length(text) - F.col("_length") + 1)
    substrings = F.transform(starts, lambda start: F.substr(text, start, "_length"))
    exploded_substrings = (
        tagged_texts.select(*keys, text, F.explode("_lengths").alias("_length"))
        .filter(F.col("_length") <= F.length(text))
        .distinct()
        .select(*keys, text, F.explode(F.array_distinct(substrings)).alias(needle))
    )
    substring_matches = skew_join(exploded_substrings, needles, [*keys, needle])
    skewed_result = skew_join(
        tagged_texts.filter(is_hot_key),
        substring_matches,
        [*keys, text],
        "left",
        condition=condition,
    )
    return non_skewed_result.unionByName(skewed_result).drop("_lengths")


def with_fiscal_dates(
    rows: DataFrame, calendar: DataFrame, date_key: str, how: str = "inner"
) -> DataFrame:
    """Join the fiscal calendar. It has one row per day, so it is small enough to broadcast."""
    return rows.join(
        F.broadcast(calendar.withColumnRenamed("date_key", date_key)), date_key, how
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
