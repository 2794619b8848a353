"""Helpers for validating vector columns and processing them as NumPy matrices."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.llm.workers import flatten_list_array

# Maximum number of vector components on each side of a tile (32 MB as doubles).
_TILE_COMPONENTS = 2**22
# Smaller tiles do not justify the task overhead.
_MIN_TILE_ROWS = 8192


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null or non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def squared_norm(vector: Column) -> Column:
    """Return the squared L2 norm as a double."""
    return F.aggregate(
        vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )


def deduplicate_by_vec_id(df: DataFrame, vector: Column) -> DataFrame:
    """Return one row per non-null ``vec_id``, keeping its minimum non-null ``vector``."""
    return (
        df.filter(F.col("vec_id").isNotNull())
        .groupBy("vec_id")
        .agg(F.min(vector).alias("vector"))
    )


def rows_per_tile(spark: SparkSession, n_vectors: int, dim: int) -> int:
    """Return the number of vectors on one side of a tile in a pairwise comparison.

    Each vector is shuffled once per tile it belongs to, so tiles are as large as task memory allows while still
    leaving a few tiles per core.
    """
    tiles_per_side = math.sqrt(8 * spark.sparkContext.defaultParallelism)
    return min(
        max(math.ceil(n_vectors / tiles_per_side), _MIN_TILE_ROWS),
        math.ceil(_TILE_COMPONENTS / max(dim, 1)),
    )


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int, dtype: type = np.float64
) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padding shorter ones to ``dim``."""
    values, lengths = flatten_list_array(vectors)
    matrix = np.zeros((len(lengths), dim), dtype)
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
