"""Position-based click model: a click requires an examined slot and an attractive product."""

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.slots import SLOT
from clickloom.settings import FIRST_PAGE, Grid
from clickloom.sources.literals import create_literal_df
from clickloom.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

_INITIAL_PROBABILITY = 0.5
_COUNT_COLUMNS = ("impressions", "clicked")


@dataclass(frozen=True)
class SlotAttention:
    slot: int
    impressions: int
    clicked: int
    examination: float


def fit_attention(
    clicks: DataFrame, grid: Grid = FIRST_PAGE, iterations: int = 20
) -> list[SlotAttention]:
    """Fit the model to the output of ``slots.count_slot_clicks`` by expectation-maximization.

    Traffic is first aggregated to one row per product, with arrays of per-slot counts. A product's
    attractiveness depends only on that row and on previous examination estimates, so it is
    recomputed instead of stored and joined. Each iteration is then one scan with a sum per slot.
    """
    slots = range(1, grid.slots + 1)

    def slot_counts_array(column: str) -> Column:
        sums = ", ".join(f"sum(if({SLOT} = {slot}, {column}, 0))" for slot in slots)
        return F.expr(f"array({sums}) as {column}")

    products = materialize(
        clicks.groupBy("product")
        .agg(*map(slot_counts_array, _COUNT_COLUMNS))
        .drop("product")
    )
    impressions, clicked = (
        _sum_by_slot(products, column, grid) for column in _COUNT_COLUMNS
    )
    history = [np.full(grid.slots, _INITIAL_PROBABILITY)]
    for _ in range(iterations if impressions.any() else 0):
        examinations = products.mapInArrow(
            _make_expectation_step(np.array(history)), "looks array<double>"
        )
        history.append(
            _sum_by_slot(examinations, "looks", grid) / np.maximum(impressions, 1)
        )
    return [
        SlotAttention(slot, int(impression_count), int(click_count), float(examination))
        for slot, impression_count, click_count, examination in zip(
            slots, impressions, clicked, history[-1]
        )
        if impression_count
    ]


def _make_expectation_step(history: np.ndarray) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that sums a partition's expected examinations per slot."""

    def expected_count(clicked, skipped, prob, other_prob):
        return clicked + skipped * prob * (1 - other_prob) / np.maximum(
            1 - prob * other_prob, 1e-300
        )

    def expectation_step(batches):
        examination_counts = np.zeros(history.shape[1])
        for batch in batches:
            impressions, clicked = (
                batch[column].flatten().to_numpy().reshape(-1, len(examination_counts))
                for column in _COUNT_COLUMNS
            )
            skipped = impressions - clicked
            attractiveness = _INITIAL_PROBABILITY
            for examination in history[:-1]:
                attractive_counts = expected_count(
                    clicked, skipped, attractiveness, examination
                )
                attractiveness = (
                    attractive_counts.sum(axis=1) / impressions.sum(axis=1)
                )[:, None]
            examination_counts += expected_count(
                clicked, skipped, history[-1], attractiveness
            ).sum(axis=0)
        yield pa.record_batch({"looks": [examination_counts]})

    return expectation_step


def _sum_by_slot(df: DataFrame, column: str, grid: Grid) -> np.ndarray:
    sums = df.selectExpr(f"posexplode({column})").groupBy("pos").sum("col")
    by_position = dict(sums.collect())
    return np.array([by_position.get(position, 0) for position in range(grid.slots)])


def position_bias(
    clicks: DataFrame, grid: Grid = FIRST_PAGE, iterations: int = 20
) -> DataFrame:
    """Return each slot's examination probability, both absolute and relative to the first slot."""
    estimates = fit_attention(clicks, grid, iterations)
    baseline = next(
        (estimate.examination for estimate in estimates if estimate.slot == 1), None
    )
    return create_literal_df(
        clicks.sparkSession,
        [
            (*astuple(estimate), estimate.examination / baseline if baseline else None)
            for estimate in estimates
        ],
        f"{SLOT} int, impressions bigint, clicked bigint, examination double, "
        "relative_examination double",
    )
