"""Graph algorithms built on joins and aggregations, without collecting nodes or edges."""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.joins import skew_join
from clickloom.sources.scratch import materialize, release

_PASSES_BY_VALUE = 3
# PageRank runs this many iterations in one query and extrapolates from the last few.
_STEPS_PER_ROUND = 12
_HISTORY_STEPS = 7
# After this many rounds, fall back to plain power iteration, which always converges.
_EXTRAPOLATED_ROUNDS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with one node of its ``component``.

    Each pass contracts every node into the neighbour (or itself) with the lowest hash, reseeded per
    pass. This shrinks any graph by a constant factor on average, so even a long chain takes a
    logarithmic number of passes (Bögeholz, Brand and Todor, ICDE 2020). The first passes rank by
    value instead, which resolves the stars and cliques that make up most graphs of duplicates.
    """
    edges = materialize(edges.select("a", "b"))
    mappings = []
    while not mappings or not edges.isEmpty():
        endpoints = edges.withColumn("node", F.explode(F.array("a", "b")))
        mapping = materialize(
            endpoints.groupBy("node").agg(
                _top_ranked_endpoint(len(mappings)).alias("component")
            )
        )
        mappings.append(mapping)
        contracted_edges = _relabel(_relabel(edges, "a", mapping), "b", mapping)
        remaining_edges = materialize(
            contracted_edges.filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        release(edges)
        edges = remaining_edges
    labels = mappings.pop()
    while mappings:
        labels = _relabel(mappings.pop(), "component", labels)
    return labels


def _top_ranked_endpoint(pass_index: int) -> Column:
    """Return an aggregate expression that selects the top-ranked edge endpoint for this pass."""
    if pass_index < _PASSES_BY_VALUE:
        return F.min(F.least("a", "b"))
    rank_a, rank_b = (F.xxhash64(F.lit(pass_index), endpoint) for endpoint in "ab")
    top_endpoint = F.when(rank_a <= rank_b, F.col("a")).otherwise(F.col("b"))
    return F.min_by(top_endpoint, F.least(rank_a, rank_b))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = skew_join(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each distinct ``node``.

    ``edges`` has the columns ``source``, ``target`` and ``weight``. The random walk always
    teleports from dangling nodes. Teleportation is uniform, so the scores are proportional to the
    solution of ``score = 1 + inflow``, which can be iterated without a global sum.

    Each round starts from the linear combination of recent iterates that minimizes the residual
    (reduced rank extrapolation), which saves about two thirds of the iterations. Iteration stops
    when the L2 norm of the relative score changes is within ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    nodes = materialize(nodes)
    edges = materialize(edges)
    outflow = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    # Zero-probability self-loops retain every node and carry its score history forward.
    transitions = materialize(
        skew_join(edges, outflow, ["source"])
        .select("source", "target", damping * F.col("weight") / F.col("outflow"))
        .union(nodes.select("node", "node", F.lit(0.0)))
        .toDF("node", "target", "chance")
    )
    scores = nodes.select("node", F.lit(1.0).alias("score"))
    to_release = []
    for round_index in itertools.count():
        history = materialize(_run_power_iterations(transitions, scores))
        release(*to_release)
        to_release = [history]
        weights, residual_norm = _compute_extrapolation_weights(
            history, extrapolate=round_index < _EXTRAPOLATED_ROUNDS
        )
        weighted_score = sum(
            weight * F.col(column)
            for weight, column in zip(weights, history.columns[2:])
        )
        scores = history.select(
            "node", F.greatest(weighted_score, F.lit(1.0)).alias("score")
        )
        if residual_norm <= tolerance:
            return scores.withColumn(
                "score", F.col("score") / scores.agg(F.sum("score")).scalar()
            )


def _run_power_iterations(transitions: DataFrame, scores: DataFrame) -> DataFrame:
    """Run one round of power iteration, returning a column per recent iterate, oldest first."""
    for step in range(_STEPS_PER_ROUND):
        history_columns = (
            scores.columns[1:] if step > _STEPS_PER_ROUND - _HISTORY_STEPS else []
        )
        history_aggs = [
            F.expr(f"max(if(node = target, {name}, null)) as earlier_{index}")
            for index, name in enumerate(history_columns)
        ]
        scores = (
            skew_join(transitions, scores, ["node"])
            .groupBy("target")
            .agg(*history_aggs, F.expr("1 + sum(score * chance) as score"))
            .withColumnRenamed("target", "node")
        )
    return scores


def _compute_extrapolation_weights(
    history: DataFrame, extrapolate: bool
) -> tuple[list[float], float]:
    """Return weights (summing to 1) for all iterates except the first, and the residual norm."""
    residuals = [
        f"({new} - {old}) / score"
        for old, new in itertools.pairwise(history.columns[1:])
    ]
    dot_products = history.selectExpr(
        *[f"zeroifnull(sum({a} * {b}))" for a in residuals for b in residuals]
    )
    gram = np.reshape(dot_products.first(), (len(residuals), len(residuals)))
    # Regularize to keep the matrix invertible and avoid mistaking numerical noise for convergence.
    gram += 1e-13 * np.diag(gram.diagonal())
    norms = np.sqrt(gram.diagonal())
    weights = np.eye(len(residuals))[-1]
    if extrapolate and norms.all():
        weights = np.linalg.solve(gram / np.outer(norms, norms), 1 / norms) / norms
        weights /= weights.sum()
    return weights.tolist(), abs(weights @ gram @ weights) ** 0.5
