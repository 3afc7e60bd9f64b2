"""Distributed inversion of a matrix partitioned into square tiles."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.joins import union_all
from clickloom.shipping import ship_package
from clickloom.sources.scratch import materialize, release

_TILE_KEYS = ["down", "across"]
_TILE_SCHEMA = "down long, across long, values array<double>"


def invert(cells: DataFrame, size: int, max_tile_size: int = 512) -> DataFrame:
    """Invert a diagonally dominant matrix using block Gauss-Jordan elimination.

    ``cells`` has ``row``, ``column`` (both zero-based) and ``value``; duplicate cells are summed.
    The result has an array of consecutive ``values`` for each ``row`` and ``first_column``. Each
    elimination step takes one shuffle, and a task processes at most four tiles at a time.
    """
    ship_package(cells.sparkSession)
    tiles_per_axis = math.ceil(size / max_tile_size)
    side = math.ceil(size / tiles_per_axis)
    tile_coordinates = {
        "down": F.floor(F.col("row") / side),
        "across": F.floor(F.col("column") / side),
    }
    tiles = _make_tiles(cells.withColumns(tile_coordinates), _assemble_tile, side, size)
    all_tile_indices = F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(tiles_per_axis - 1))
    )
    for step in range(tiles_per_axis):
        in_pivot_row = F.col("down") == step
        in_pivot_column = F.col("across") == step
        pivot = tiles.where(in_pivot_row & in_pivot_column).withColumn(
            "down", all_tile_indices
        )
        tiles_by_role = {
            "own": tiles,
            "top": tiles.where(in_pivot_row).withColumn("down", all_tile_indices),
            "left": tiles.where(in_pivot_column).withColumn("across", all_tile_indices),
            "pivot": pivot.withColumn("across", all_tile_indices),
        }
        operands = union_all(
            df.withColumn("role", F.lit(role)) for role, df in tiles_by_role.items()
        )
        previous_tiles = tiles
        tiles = _make_tiles(operands, _eliminate_tile, side, step)
        release(previous_tiles)
    row_starts = F.sequence(F.lit(1), F.lit(side * side), F.lit(side))
    tile_rows = F.posexplode(
        F.transform(row_starts, lambda start: F.slice("values", start, side))
    )
    return tiles.select(*_TILE_KEYS, tile_rows.alias("line", "values")).select(
        (F.col("down") * side + F.col("line")).alias("row"),
        (F.col("across") * side).alias("first_column"),
        "values",
    )


def _make_tiles(
    df: DataFrame, build_tile: Callable[..., np.ndarray], *args: int
) -> DataFrame:
    """Group by tile coordinates and apply ``build_tile`` to each group, omitting all-zero tiles."""

    def build_tile_record(tile_key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        tile = build_tile(*tile_key, group, *args)
        return pd.DataFrame([(*tile_key, tile.ravel())] if tile.any() else [])

    return materialize(
        df.groupBy(*_TILE_KEYS).applyInPandas(build_tile_record, _TILE_SCHEMA)
    )


def _assemble_tile(
    down: int, across: int, cells: pd.DataFrame, side: int, size: int
) -> np.ndarray:
    # Pad the last diagonal tile with the identity matrix.
    tile = np.diag((down == across) & (down * side + np.arange(side) >= size)).astype(
        float
    )
    rows, columns, values = (
        cells[name].to_numpy() for name in ("row", "column", "value")
    )
    np.add.at(tile, (rows % side, columns % side), values)
    return tile


def _eliminate_tile(
    down: int, across: int, parts: pd.DataFrame, side: int, step: int
) -> np.ndarray:
    tiles = dict.fromkeys(["own", "top", "left"], np.zeros((side, side)))
    tiles |= {
        role: tile.reshape(side, side)
        for role, tile in zip(parts["role"], parts["values"])
    }
    scaled = np.linalg.solve(
        tiles["pivot"], np.eye(side) if across == step else tiles["top"]
    )
    if down == step:
        return scaled
    return (0 if across == step else tiles["own"]) - tiles["left"] @ scaled
