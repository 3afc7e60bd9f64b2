"""Temperature-based source mixing: rebalance token shares within a token budget.

A source with share p gets a weight proportional to p ** exponent. Exponent 1 keeps the natural
mixture, and 0 weights all sources equally. A source's quota is its weight times the token budget.
The quota is filled by sampling the source's documents in blocks, in a new random order each epoch.
The last epoch is truncated at the document that brings the total closest to the quota.

Only the token counts are shuffled. The result is a sampling plan with one row per source. Each
document's repeat count is derived from that plan and a hash of its id.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.frames import checkpoint, uniform
from clickloom.operators.joins import skew_join
from clickloom.sources.scratch import release

_BISECTION_STEPS = 50
# For sources of similar size, this corresponds to an exponent of 0.5.
_DEFAULT_FLATTENING = 0.75


@dataclass(frozen=True)
class Mixture:
    """Configuration for source mixing.

    The exponent is the largest one whose weights reach ``target_entropy``, given as a fraction of
    the entropy of uniform weights. The default target is 75% of the way from the natural mixture's
    entropy to the uniform entropy. The exponent is then increased as needed so that no source
    exceeds ``max_epochs``. ``budget_tokens`` defaults to the input's token count and is capped at
    ``max_epochs`` times that count.
    """

    target_entropy: float | None = None
    max_epochs: float = 2.0
    budget_tokens: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= (self.target_entropy or 0) <= 1:
            raise ValueError("target_entropy must be between 0 and 1")
        if self.max_epochs <= 0 or (self.budget_tokens or 0) < 0:
            raise ValueError(
                "max_epochs must be positive and budget_tokens not negative"
            )


def count_word_tokens() -> Column:
    """Return the default token count: whitespace-separated words in ``text`` plus an end marker."""
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")) + 1


def mix_sources(
    documents: DataFrame, mixture: Mixture = Mixture(), tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document copy, with ``document``, ``epoch`` and ``position``.

    ``document`` is a struct of all input columns, regardless of their names. Sorting by
    ``position`` gives the training order, which spreads each source's blocks evenly over the run.
    Each row also includes its source's ``weight`` and the ``exponent``.

    ``tokens`` is the per-document token count, clamped to at least 1. Null and empty texts count as
    1, and long texts are not truncated. A null ``source`` is treated as a separate source. Within a
    source, rows with the same or a null ``doc_id`` are all counted and are sampled as a unit.
    Sources of equal size get equal weights. Empty input returns no rows.
    """
    token_count = F.greatest(
        count_word_tokens() if tokens is None else tokens, F.lit(1)
    ).cast("long")
    doc_sizes = checkpoint(
        documents.select("source", "doc_id", token_count.alias("tokens"))
        .groupBy("source", "doc_id")
        .agg(F.sum("tokens").alias("tokens"))
    )
    plan = _build_sampling_plan(doc_sizes, mixture)
    release(doc_sizes)

    df = documents.select("source", "doc_id", F.struct("*").alias("document"))
    df = skew_join(df, plan, ["source"], nulls_match=True)
    in_last_epoch = _epoch_sort_key(mixture.seed, "full_epochs") <= F.col("last_read")
    num_copies = F.col("full_epochs") + F.when(in_last_epoch, 1).otherwise(0)
    df = df.filter(num_copies > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), num_copies - 1))
    )
    progress = F.col("epoch") + _epoch_sort_key(mixture.seed, "epoch")["block"]
    position = progress / (
        F.col("full_epochs") + F.coalesce("last_read.block", F.lit(0))
    )
    return df.select(
        "document", "epoch", position.alias("position"), "weight", "exponent"
    )


def solve_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, budget: float, mixture: Mixture
) -> float:
    """Find the exponent by bisection, given distinct token totals and the source count for each."""

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (source_counts @ sizes**exponent)

    def entropy(exponent: float) -> float:
        return -source_counts @ (weights(exponent) * np.log(weights(exponent)))

    if mixture.target_entropy is None:
        target = entropy(1) + _DEFAULT_FLATTENING * (entropy(0) - entropy(1))
    else:
        target = mixture.target_entropy * entropy(0)

    def is_below_target_entropy(exponent: float) -> bool:
        return entropy(exponent) < target - 1e-12

    def is_within_max_epochs(exponent: float) -> bool:
        return (budget * weights(exponent) / sizes).max() <= mixture.max_epochs

    return max(
        _bisect_threshold(is_below_target_entropy),
        _bisect_threshold(is_within_max_epochs),
    )


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Return the point in [0, 1] where ``predicate`` becomes true, or 1 if it never does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _build_sampling_plan(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's ``weight``, ``blocks``, ``full_epochs`` and ``last_read`` cutoff.

    A source with n documents has about sqrt(n) blocks, so the partitions of both windows below
    stay at roughly sqrt(n) rows.
    """
    quotas = checkpoint(_compute_quotas(doc_sizes, mixture))
    sort_key = _epoch_sort_key(mixture.seed, "full_epochs")
    doc_sizes = skew_join(doc_sizes, quotas, ["source"], nulls_match=True).withColumn(
        "order", sort_key
    )
    doc_sizes = doc_sizes.select("source", "tokens", "remainder", "order.*")

    def tokens_before(order_col: str) -> Column:
        return F.sum("tokens").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - F.col("tokens")

    cutoff_blocks = checkpoint(
        doc_sizes.groupBy("source", "remainder", "block")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("missing", F.col("remainder") - tokens_before("block"))
        .filter(F.col("missing").between(1, F.col("tokens")))
        .select("source", "block", "missing")
    )
    is_closer_to_quota = 2 * tokens_before("place") + F.col("tokens") <= 2 * F.col(
        "missing"
    )
    cutoffs = (
        skew_join(doc_sizes, cutoff_blocks, ["source", "block"], nulls_match=True)
        .withColumn("place", F.when(is_closer_to_quota, F.col("place")).otherwise(0))
        .groupBy("source")
        .agg(F.max(F.struct("block", "place")).alias("last_read"))
    )
    plan = checkpoint(skew_join(quotas, cutoffs, ["source"], "left", nulls_match=True))
    release(quotas, cutoff_blocks)
    return plan


def _compute_quotas(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    totals = doc_sizes.groupBy("source").agg(
        F.sum("tokens").alias("total"), F.ceil(F.sqrt(F.count("*"))).alias("blocks")
    )
    # Safe to collect: T tokens give at most sqrt(2T) distinct totals, for any number of sources.
    histogram = totals.groupBy("total").count().toArrow().sort_by("total")
    distinct_totals, source_counts = (
        np.asarray(column, float) for column in histogram.columns
    )
    available = source_counts @ distinct_totals
    requested = available if mixture.budget_tokens is None else mixture.budget_tokens
    budget = min(requested, mixture.max_epochs * available)
    exponent = (
        solve_exponent(distinct_totals, source_counts, budget, mixture)
        if available
        else 1.0
    )
    weight = F.pow("total", exponent) / float(source_counts @ distinct_totals**exponent)
    quota = F.round(weight * float(budget)).cast("long")
    return totals.select(
        "source",
        "blocks",
        weight.alias("weight"),
        F.lit(exponent).alias("exponent"),
        F.floor(quota / F.col("total")).cast("int").alias("full_epochs"),
        (quota % F.col("total")).alias("remainder"),
    )


def _epoch_sort_key(seed: int, epoch_col: str) -> Column:
    """Return a document's sort key in an epoch: its ``block``, then its ``place`` in the block."""
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("blocks"))
    return F.struct(
        uniform(F.lit(seed), "source", epoch_col, block).alias("block"),
        uniform(F.lit(seed), epoch_col, "doc_id").alias("place"),
    )
