"""Skew-resistant window operations for groups too large for one task.

A standard window sorts a whole group in one task, and adaptive execution cannot split it. These
functions split each group into chunks, process the chunks in parallel, and exchange only a row or
two per chunk across chunk boundaries. ``chunk`` must be non-decreasing in ``order``, such as a
timestamp truncated to the hour. The results match those of a standard window.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import ColumnOrName
from clickloom.operators.joins import skew_join


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in ``rank_col`` if given.

    For ``n`` below 1,000 Spark also applies the limit before the shuffle, so a skewed group
    shuffles only ``n`` rows per input partition.
    """
    name = rank_col or "_rank"
    ranked = df.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(name) <= n).drop("_rank")


def with_lags(
    df: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order: Sequence[ColumnOrName],
    lags: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Add lag columns; ``lags`` maps each new column to its source column and offset.

    ``order`` must have no ties within a group.
    """
    max_offset = max(offset for _, offset in lags.values())
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    flagged = df.withColumn("_chunk", chunk).withColumns(
        {
            "_head": F.row_number().over(chunk_window) <= max_offset,
            "_tail": F.lead(F.lit(1), max_offset).over(chunk_window).isNull(),
            **{name: F.lag(*lag).over(chunk_window) for name, lag in lags.items()},
        }
    )
    # A group's chunk boundary rows share one partition; interior rows stay partitioned by chunk.
    interior_chunk = F.when(~F.col("_head") & ~F.col("_tail"), F.col("_chunk"))
    boundary_window = Window.partitionBy(*keys, interior_chunk).orderBy(*order)
    merged_lags = {
        name: F.when(F.col("_head"), F.lag(*lag).over(boundary_window)).otherwise(
            F.col(name)
        )
        for name, lag in lags.items()
    }
    return flagged.withColumns(merged_lags).drop("_chunk", "_head", "_tail")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order: Sequence[ColumnOrName],
    name: str,
) -> DataFrame:
    """Add a 1-based bigint row number per group. Without keys, all rows form one group."""
    prefixed = _with_chunk_prefix_aggregate(df, keys, chunk, F.sum, F.lit(1))
    chunk_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_chunk").orderBy(*order)
    )
    row_number = F.coalesce("_carry", F.lit(0)) + chunk_row_number
    return prefixed.withColumn(name, row_number).drop("_chunk", "_carry")


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order: Sequence[ColumnOrName],
    value: ColumnOrName,
    name: str,
) -> DataFrame:
    """Add the maximum ``value`` over the group's preceding rows; null for its first row."""
    prefixed = _with_chunk_prefix_aggregate(df, keys, chunk, F.max, value)
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    preceding_max = F.max(value).over(
        chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return prefixed.withColumn(name, F.greatest("_carry", preceding_max)).drop(
        "_chunk", "_carry"
    )


def _with_chunk_prefix_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    agg_func: Callable[[ColumnOrName], Column],
    value: ColumnOrName,
) -> DataFrame:
    """Add ``_chunk`` and ``_carry``, the aggregate of ``value`` over the group's earlier chunks."""
    chunked = df.withColumn("_chunk", chunk)
    window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        chunked.groupBy(*keys, "_chunk")
        .agg(agg_func(value).alias("_carry"))
        .withColumn("_carry", agg_func("_carry").over(window))
        .filter(F.col("_carry").isNotNull())
    )
    return skew_join(
        chunked, prefix_aggregates, [*keys, "_chunk"], "left", nulls_match=True
    )
