"""Time-window aggregation without a range join."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import ColumnOrName
from clickloom.functions.clock import MICROSECOND, time_block

# Row types: window start, window end (in the next time block) and event.
_OPENS, _CLOSES, _EVENT = 0, 1, 2


def with_window_totals(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    start: ColumnOrName,
    width: timedelta,
    event_time: ColumnOrName,
    totals: Mapping[str, Callable[[ColumnOrName], Column]],
) -> DataFrame:
    """For each distinct probe row, aggregate the events with its key in ``[start, start + width)``.

    ``totals`` maps columns of ``events`` to ``F.sum``, ``F.min`` or ``F.max``. An aggregate is null
    if the window has no events. Null keys never match.

    Time is bucketed into blocks of length ``width``, so every window is a suffix of one block plus
    a prefix of the next and can be computed from two running aggregates. The cost is linear where
    a range join would be quadratic. Hot keys are partitioned across blocks, and events are
    pre-aggregated to one row per key and timestamp.
    """
    group_keys = [*keys, "_block", "_offset", "_role"]
    event_totals = (
        events.dropna(subset=list(keys))
        .withColumns(
            {
                "_block": time_block(event_time, width),
                "_offset": time_block(event_time, MICROSECOND) % (width // MICROSECOND),
                "_role": F.lit(_EVENT),
            }
        )
        .groupBy(*group_keys)
        .agg(*[agg_func(name).alias(name) for name, agg_func in totals.items()])
    )
    boundaries = probes.withColumn(
        "_role", F.explode(F.lit([_OPENS, _CLOSES]))
    ).withColumns(
        {
            "_block": time_block(start, width) + F.col("_role"),
            "_offset": time_block(start, MICROSECOND) % (width // MICROSECOND),
        }
    )
    block_window = Window.partitionBy(*keys, "_block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = block_window.orderBy("_offset", "_role")
    suffix_window = block_window.orderBy(F.desc("_offset"), F.desc("_role"))
    is_start = F.col("_role") == _OPENS
    partial_totals = {
        name: F.when(is_start, agg_func(name).over(suffix_window)).otherwise(
            agg_func(name).over(prefix_window)
        )
        for name, agg_func in totals.items()
    }
    return (
        boundaries.unionByName(event_totals, allowMissingColumns=True)
        .withColumns(partial_totals)
        .filter(F.col("_role") != _EVENT)
        .groupBy(*probes.columns)
        .agg(*[agg_func(name).alias(name) for name, agg_func in totals.items()])
    )
