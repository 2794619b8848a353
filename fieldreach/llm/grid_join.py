"""Near-duplicate embedding detection using an exact epsilon grid order join.

Based on Böhm et al., "Epsilon Grid Order" (2001). Unit vectors with cosine similarity of at least t lie within
epsilon = sqrt(2 - 2t) of each other, even after projection onto the top principal axes. Vectors are sorted by their
cell in a grid of that width, and intervals of the sorted sequence are joined recursively: first in Spark, down to
blocks that fit in a task, and then within each task. Interval pairs whose bounding boxes are too far apart are pruned.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldreach.llm.components import connected_components, union_components
from fieldreach.llm.corpus import get_shuffle_partitions
from fieldreach.llm.vectors import (
    to_padded_matrix,
    is_finite,
    deduplicate_by_vec_id,
    rows_per_tile,
    squared_norm,
    normalize_rows,
)
from fieldreach.llm.workers import build_list_array, prepare_workers
from fieldreach.llm.workspace import Workspace, checkpoint_result
from fieldreach.operators.ordering import number_rows

logger = logging.getLogger(__name__)

# Number of subintervals per interval at each level of the Spark-side recursion.
_FAN_OUT = 16
# Maximum interval size, in vectors, to compare with a single matrix multiplication.
_LEAF_ROWS = 256
# Well above the rounding error of a cosine similarity or a squared distance.
_FLOAT_TOLERANCE = 1e-9


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    grid_axes: int = 8,
    block_rows: int | None = None,
) -> DataFrame:
    """Link all ``embedding`` pairs with cosine similarity of at least ``min_cosine``, computed in double precision.

    Returns one row per ``vec_id`` with ``n_links`` (the number of other vectors it matches), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether ``vec_id`` equals ``component_id``). Vectors that are
    null, zero, or contain null or non-finite values match nothing. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the smallest valid vector. Rows with a null id and extra columns are ignored.

    Identical vectors are deduplicated before the join. Tasks emit only link counts and a spanning forest, not the full
    list of pairs. ``block_rows`` only affects performance; by default it grows with the data up to a per-task memory
    limit.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    prepare_workers(embeddings.sparkSession)
    vector = F.col("embedding")
    valid_vector = F.when(is_finite(vector) & (squared_norm(vector) > 0), vector)
    with Workspace(embeddings.sparkSession) as workspace:
        rows = workspace.table(
            deduplicate_by_vec_id(
                embeddings.select(F.col("vec_id").cast("long"), vector), valid_vector
            )
        )
        by_vector = rows.filter(F.col("vector").isNotNull()).groupBy("vector")
        distinct_df = workspace.table(
            by_vector.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        )

        grid = _fit_grid(distinct_df, min_cosine, grid_axes)
        block_rows = block_rows or rows_per_tile(
            embeddings.sparkSession, distinct_df.count(), len(grid.mean)
        )
        ordered_df = workspace.table(_with_grid_order(distinct_df, grid, block_rows))
        matches = workspace.table(
            _join_blocks(
                ordered_df,
                _find_candidate_block_pairs(ordered_df, grid, workspace),
                grid,
            )
        )

        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        components = connected_components(matches.select("node", "reaches"), workspace)
        node_results = workspace.table(
            distinct_df.join(link_counts, "node", "left").join(
                components, "node", "left"
            )
        )
        component_id = F.coalesce("component", "node", "vec_id")
        return checkpoint_result(
            rows.join(node_results, "vector", "left").select(
                "vec_id",
                (
                    F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))
                ).alias("n_links"),
                component_id.alias("component_id"),
                (F.col("vec_id") == component_id).alias("kept"),
            )
        )


@dataclass(frozen=True)
class _Grid:
    min_cosine: float
    mean: np.ndarray
    # Columns are orthonormal, so projection never increases a distance.
    axes: np.ndarray

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.min_cosine + _FLOAT_TOLERANCE)

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors - self.mean) @ self.axes


def _fit_grid(vectors: DataFrame, min_cosine: float, grid_axes: int) -> _Grid:
    """Fit a grid to the top principal axes of the normalized vectors, aggregating one moment matrix per task."""
    n_dims = vectors.agg(F.max(F.size("vector"))).first()[0] or 1

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Appending a constant 1 to each vector makes the Gram matrix include the sums and the row count.
        gram = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            unit_vectors = normalize_rows(to_padded_matrix(batch["vector"], n_dims + 1))
            unit_vectors[:, -1] = 1
            gram += unit_vectors.T @ unit_vectors
        yield pa.record_batch({"cell": np.flatnonzero(gram), "value": gram[gram != 0]})

    partial_moments = vectors.select("vector").mapInArrow(
        compute_moments, "cell long, value double"
    )
    sums = partial_moments.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    moments = np.zeros((n_dims + 1, n_dims + 1))
    moments.flat[np.asarray(sums["cell"])] = np.asarray(sums["value"])
    moments /= max(moments[-1, -1], 1)
    mean = moments[-1, :-1]
    eigenvectors_asc = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))[1]
    return _Grid(min_cosine, mean, eigenvectors_asc[:, ::-1][:, :grid_axes].copy())


def _with_grid_order(vectors: DataFrame, grid: _Grid, block_rows: int) -> DataFrame:
    """Add each vector's projected ``point``, its row number in grid order (``place``), and its ``block``."""

    @F.arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        points = grid.project(normalize_rows(to_padded_matrix(batch, len(grid.mean))))
        return build_list_array(points.ravel(), [points.shape[1]] * len(points))

    cell = F.transform("point", lambda coordinate: F.floor(coordinate / grid.epsilon))
    with_cells = vectors.withColumn("point", project("vector")).withColumn("cell", cell)
    ordered_df = number_rows(with_cells, ["cell", "node"], "place")
    return ordered_df.drop("cell").withColumn(
        "block", F.expr(f"(place - 1) div {block_rows:d}")
    )


def _find_candidate_block_pairs(
    ordered_df: DataFrame, grid: _Grid, workspace: Workspace
) -> DataFrame:
    """Return block pairs (``left`` <= ``right``) that may contain a match by subdividing and pruning intervals."""
    axes = range(grid.axes.shape[1])

    def compute_bounding_boxes(
        df: DataFrame, interval: Column, low: str, high: str
    ) -> DataFrame:
        lows = (F.min(F.col(low)[axis]) for axis in axes)
        highs = (F.max(F.col(high)[axis]) for axis in axes)
        return df.groupBy(interval.alias("interval")).agg(
            F.array(*lows).alias("low"), F.array(*highs).alias("high")
        )

    def explode_subintervals(interval_col: str) -> Column:
        return F.explode(
            F.sequence(
                F.col(interval_col) * _FAN_OUT, (F.col(interval_col) + 1) * _FAN_OUT - 1
            )
        )

    def axis_distance(axis: int) -> Column:
        left_gap = F.col("left_low")[axis] - F.col("right_high")[axis]
        return F.greatest(
            left_gap, F.col("right_low")[axis] - F.col("left_high")[axis], F.lit(0.0)
        )

    block_boxes = workspace.table(
        compute_bounding_boxes(ordered_df, F.col("block"), "point", "point")
    )
    n_blocks = block_boxes.count()
    blocks_per_interval = 1
    while blocks_per_interval < n_blocks:
        blocks_per_interval *= _FAN_OUT

    pairs = ordered_df.sparkSession.range(1).select(
        F.col("id").alias("left"), F.col("id").alias("right")
    )
    while blocks_per_interval > 1:
        blocks_per_interval //= _FAN_OUT
        boxes = compute_bounding_boxes(
            block_boxes, F.floor(F.col("interval") / blocks_per_interval), "low", "high"
        )
        pairs = workspace.table(
            pairs.withColumn("left", explode_subintervals("left"))
            .withColumn("right", explode_subintervals("right"))
            .filter(F.col("left") <= F.col("right"))
            .join(boxes.toDF("left", "left_low", "left_high"), "left")
            .join(boxes.toDF("right", "right_low", "right_high"), "right")
            .filter(sum(axis_distance(axis) ** 2 for axis in axes) <= grid.epsilon**2)
            .select("left", "right")
        )
    logger.info(
        "Joining %d of %d pairs of blocks",
        pairs.count(),
        n_blocks * (n_blocks + 1) // 2,
    )
    return pairs


def _join_blocks(
    ordered_df: DataFrame, block_pairs: DataFrame, grid: _Grid
) -> DataFrame:
    """Run the similarity join on each block pair.

    Returns one row per matched ``node`` and block pair, with its match count in that pair (``links``) and a node in
    the same connected component (``reaches``).
    """

    def join_block_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        nodes, copies, blocks = (
            np.asarray(table[name]) for name in ("node", "copies", "block")
        )
        vectors = to_padded_matrix(table["vector"], len(grid.mean))
        left_size = np.count_nonzero(blocks == blocks[0])
        left = range(left_size)
        right = range(left_size, len(nodes)) or left

        link_counts = np.zeros(len(nodes), np.int64)
        labels = np.arange(len(nodes))
        for left_idx, right_idx in _iter_similar_pairs(vectors, left, right, grid):
            np.add.at(link_counts, left_idx, copies[right_idx])
            np.add.at(link_counts, right_idx, copies[left_idx])
            union_components(labels, left_idx, right_idx)
        return pa.table(
            {"node": nodes, "links": link_counts, "reaches": nodes[labels]}
        ).filter(link_counts > 0)

    exploded_pairs = block_pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    # Block pairs are far more expensive than their byte size suggests, so AQE must not coalesce these partitions.
    n_partitions = get_shuffle_partitions(ordered_df.sparkSession)
    partitioned_df = (
        ordered_df.drop("point")
        .join(exploded_pairs, "block")
        .repartition(n_partitions, "left", "right")
    )
    return partitioned_df.groupBy("left", "right").applyInArrow(
        join_block_pair, "node long, links long, reaches long"
    )


def _iter_similar_pairs(
    vectors: np.ndarray, left: range, right: range, grid: _Grid
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs from two intervals that meet the cosine threshold, each pair once."""
    unit_vectors = normalize_rows(vectors)
    sq_norms = (vectors**2).sum(axis=1)
    # Prefilter in float32: it is twice as fast and prunes most leaf pairs, even allowing for worst-case rounding error.
    unit_f32 = unit_vectors.astype(np.float32)
    cutoff = grid.min_cosine - (unit_vectors.shape[1] + 4) * np.finfo(np.float32).eps
    for rows, columns in _iter_candidate_leaf_pairs(
        grid.project(unit_vectors), left, right, grid.epsilon
    ):
        if (
            unit_f32[rows.start : rows.stop] @ unit_f32[columns.start : columns.stop].T
        ).max() < cutoff:
            continue
        cosines = (
            unit_vectors[rows.start : rows.stop]
            @ unit_vectors[columns.start : columns.stop].T
        )
        candidates = np.flatnonzero(cosines >= grid.min_cosine - _FLOAT_TOLERANCE)
        cosines = cosines.flat[candidates]
        left_idx = candidates // len(columns) + rows.start
        right_idx = candidates % len(columns) + columns.start
        # Recompute borderline pairs with the direct formula, whose rounding does not depend on how rows were batched.
        is_borderline = cosines < grid.min_cosine + _FLOAT_TOLERANCE
        i = left_idx[is_borderline]
        j = right_idx[is_borderline]
        cosines[is_borderline] = (vectors[i] * vectors[j]).sum(axis=1) / np.sqrt(
            sq_norms[i] * sq_norms[j]
        )
        is_match = (cosines >= grid.min_cosine) & (left_idx < right_idx)
        yield left_idx[is_match], right_idx[is_match]


def _iter_candidate_leaf_pairs(
    points: np.ndarray, left: range, right: range, epsilon: float
) -> Iterator[tuple[range, range]]:
    """Recursively bisect two intervals and yield the leaf pairs whose bounding boxes are within ``epsilon``.

    The intervals must be identical or disjoint.
    """
    box_cache: dict[range, tuple[np.ndarray, np.ndarray]] = {}

    def get_bounding_box(rows: range) -> tuple[np.ndarray, np.ndarray]:
        if rows not in box_cache:
            box_cache[rows] = points[rows.start : rows.stop].min(axis=0), points[
                rows.start : rows.stop
            ].max(axis=0)
        return box_cache[rows]

    def split_interval(rows: range) -> list[range]:
        return (
            [rows]
            if len(rows) <= _LEAF_ROWS
            else [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
        )

    def descend(left_rows: range, right_rows: range) -> Iterator[tuple[range, range]]:
        (left_low, left_high), (right_low, right_high) = get_bounding_box(
            left_rows
        ), get_bounding_box(right_rows)
        gaps = np.maximum(np.maximum(left_low - right_high, right_low - left_high), 0)
        if gaps @ gaps > epsilon**2:
            return
        if max(len(left_rows), len(right_rows)) <= _LEAF_ROWS:
            yield left_rows, right_rows
            return
        for left_part in split_interval(left_rows):
            for right_part in split_interval(right_rows):
                if left_part.start <= right_part.start:
                    yield from descend(left_part, right_part)

    return descend(left, right)
