"""Distributed-matrix jobs over the matrix entries and parsed vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mlweave.operators import matrices
from mlweave.plans import common
from mlweave.sources.tables import read_table

BLOCK_SIZE = 1024


def _cells(spark, tables_dir) -> DataFrame:
    return matrices.coordinate_entries(read_table(spark, tables_dir, "matrix_entries"))


def row_matrix_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, common width and the smallest and largest row lengths of the vectors."""
    return matrices.row_matrix_shape(common.vectors(spark, tables_dir).rows, "values")


def indexed_row_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per row index: its columns ascending and their summed values."""
    return matrices.indexed_rows(_cells(spark, tables_dir))


def coordinate_matrix_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Height, width, distinct entries and stored rows of the matrix entries."""
    return matrices.coordinate_shape(read_table(spark, tables_dir, "matrix_entries"))


def rows_to_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1024 x 1024 tiles of the matrix; edge tiles are cut to its shape."""
    cells = _cells(spark, tables_dir)
    height, width = matrices.matrix_shape(cells)
    return matrices.to_blocks(cells, BLOCK_SIZE, BLOCK_SIZE, height, width)


def entries_to_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 x 1 tiles: one tile per distinct entry."""
    return matrices.unit_blocks(_cells(spark, tables_dir))


# Reference SQL (DuckDB) for the matrix jobs.
_CELLS_SQL = "SELECT i, j, sum(value) AS value FROM matrix_entries GROUP BY i, j"

ROW_MATRIX_SHAPE_SQL = f"""
SELECT count(*) AS n_rows,
       CAST(CASE WHEN min(len("values")) = max(len("values")) THEN min(len("values")) END AS INTEGER) AS n_cols,
       CAST(min(len("values")) AS INTEGER) AS min_width, CAST(max(len("values")) AS INTEGER) AS max_width
FROM ({common.VECTORS_SQL})
"""

INDEXED_ROW_MATRIX_SQL = f"""
SELECT i, list(j ORDER BY j) AS cols, list(value ORDER BY j) AS vals
FROM ({_CELLS_SQL}) GROUP BY i
"""

COORDINATE_MATRIX_SHAPE_SQL = """
SELECT max(i) + 1 AS n_rows, max(j) + 1 AS n_cols, count(DISTINCT (i, j)) AS entries,
       count(*) AS stored
FROM matrix_entries
"""

ROWS_TO_BLOCKS_SQL = f"""
WITH c AS ({_CELLS_SQL}), s AS (SELECT max(i) + 1 AS h, max(j) + 1 AS w FROM c)
SELECT i // 1024 AS block_i, j // 1024 AS block_j,
       CAST(least(1024, h - 1024 * (i // 1024)) AS INTEGER) AS n_rows,
       CAST(least(1024, w - 1024 * (j // 1024)) AS INTEGER) AS n_cols,
       list({{'i': i % 1024, 'j': j % 1024, 'value': value}} ORDER BY i, j) AS entries
FROM c, s
GROUP BY i // 1024, j // 1024, h, w
"""

ENTRIES_TO_BLOCKS_SQL = f"""
SELECT i AS block_i, j AS block_j, 1 AS n_rows, 1 AS n_cols,
       [{{'i': CAST(0 AS BIGINT), 'j': CAST(0 AS BIGINT), 'value': value}}] AS entries
FROM ({_CELLS_SQL})
"""
