"""Distributed matrices as tables.

A coordinate matrix is ``(i, j, value)`` rows; repeated coordinates are
summed.  Indexed rows hold one row index with its column positions and
values; block matrices hold one tile per row with the tile's entries.
Grouping is by row index or tile, so no group exceeds one matrix row or one
tile, whatever the matrix size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTRY_TYPE = "array<struct<i:bigint,j:bigint,value:double>>"


def coordinate_entries(entries: DataFrame, i: str = "i", j: str = "j",
                       value: str = "value") -> DataFrame:
    """One entry per distinct (i, j): the sum of its values."""
    return (entries.groupBy(F.col(i).alias("i"), F.col(j).alias("j"))
            .agg(F.sum(value).cast("double").alias("value")))


def coordinate_shape(entries: DataFrame) -> DataFrame:
    """``(n_rows, n_cols, entries, stored)`` of raw coordinate rows."""
    per_cell = entries.groupBy("i", "j").agg(F.count(F.lit(1)).alias("_stored"))
    return per_cell.agg((F.max("i") + 1).alias("n_rows"), (F.max("j") + 1).alias("n_cols"),
                        F.count(F.lit(1)).alias("entries"),
                        F.sum("_stored").cast("bigint").alias("stored"))


def matrix_shape(cells: DataFrame) -> tuple[int, int]:
    """Height and width of a summed coordinate table (max index + 1)."""
    row = cells.agg(F.max("i"), F.max("j")).first()
    return (int(row[0]) + 1 if row[0] is not None else 0,
            int(row[1]) + 1 if row[1] is not None else 0)


def indexed_rows(cells: DataFrame) -> DataFrame:
    """``(i, cols, vals)``: one row per row index, columns ascending."""
    return (cells.groupBy("i")
            .agg(F.sort_array(F.collect_list(F.struct("j", "value"))).alias("_e"))
            .select("i", F.col("_e.j").alias("cols"), F.col("_e.value").alias("vals")))


def row_matrix_shape(rows: DataFrame, values_col: str = "values") -> DataFrame:
    """``(n_rows, n_cols, min_width, max_width)`` of a table of array rows."""
    w = F.size(values_col)
    return rows.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.when(F.min(w) == F.max(w), F.min(w)).cast("int").alias("n_cols"),
                    F.min(w).cast("int").alias("min_width"),
                    F.max(w).cast("int").alias("max_width"))


def to_blocks(cells: DataFrame, rows_per_block: int, cols_per_block: int,
              height: int, width: int) -> DataFrame:
    """Tile summed entries into blocks; empty tiles have no row.  Edge tiles
    are cut to the matrix shape."""
    r, c = int(rows_per_block), int(cols_per_block)
    tiled = cells.select(
        F.expr(f"i div {r}").alias("block_i"),
        F.expr(f"j div {c}").alias("block_j"),
        F.struct(F.pmod("i", F.lit(r)).cast("bigint").alias("i"),
                 F.pmod("j", F.lit(c)).cast("bigint").alias("j"),
                 F.col("value").cast("double").alias("value")).alias("_e"))
    return (tiled.groupBy("block_i", "block_j")
            .agg(F.sort_array(F.collect_list("_e")).alias("entries"))
            .select("block_i", "block_j",
                    F.least(F.lit(r), F.lit(height) - F.lit(r) * F.col("block_i")).cast("int").alias("n_rows"),
                    F.least(F.lit(c), F.lit(width) - F.lit(c) * F.col("block_j")).cast("int").alias("n_cols"),
                    F.col("entries").cast(ENTRY_TYPE).alias("entries")))


def unit_blocks(cells: DataFrame) -> DataFrame:
    """1 x 1 tiles: each entry is its own block (no grouping needed)."""
    entry = F.struct(F.lit(0).cast("bigint").alias("i"), F.lit(0).cast("bigint").alias("j"),
                     F.col("value").cast("double").alias("value"))
    return cells.select(F.col("i").cast("bigint").alias("block_i"),
                        F.col("j").cast("bigint").alias("block_j"),
                        F.lit(1).alias("n_rows"), F.lit(1).alias("n_cols"),
                        F.array(entry).cast(ENTRY_TYPE).alias("entries"))
