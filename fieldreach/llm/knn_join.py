"""Exact top-k inner product search, implemented as a Voronoi-partitioned kNN join.

Follows Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012). The algorithm requires a
metric, so vectors are first mapped onto a sphere with one extra dimension, where a higher inner product means a smaller
distance (Bachrach et al., 2014). Distances are only used to partition candidates; scores are exact integers.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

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

logger = logging.getLogger(__name__)

# Limits the data collected to the driver: the pivots, plus k + 1 distances per pivot.
MAX_PIVOTS = 1024

# Squared norm limits below which inner products fit in a long, or are exact as doubles, respectively.
_FITS_LONG, _FITS_DOUBLE = 2.0**62, 2.0**52
# Well above the rounding error of a distance on the unit sphere, so pruning bounds are never too tight.
_FLOAT_TOLERANCE = 1e-5
_MAX_SCORES_PER_BATCH = 2**21
_TILE_KEYS = ("group", "query_slice", "candidate_slice")


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any component is null or not finite."""
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    queries_per_task: int | None = None,
    candidates_per_task: int | None = None,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Self-matches are excluded, ties
    go to the smaller id, and shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector.
    A row is dropped if its id, its vector or any component is null, or if the vector's norm exceeds 2**31, since its
    scores would overflow a long.

    Queries and candidates are assigned to the Voronoi cell of their nearest pivot. Per-cell statistics bound each
    cell's search radius, and a candidate is replicated only to the cell groups whose radii cover it. Large groups are
    split into tiles of roughly the given sizes. The default sizes scale with the data up to a per-task memory limit,
    which holds even when nothing can be pruned.
    """
    spark = queries.sparkSession
    prepare_workers(spark)
    with Workspace(spark) as workspace:
        queries = workspace.table(_filter_valid_vectors(queries))
        candidates = workspace.table(
            _drop_excess_duplicates(_filter_valid_vectors(candidates), k)
        )
        space = _build_pivot_space(queries, candidates)
        if space is None:
            return spark.createDataFrame(
                [], "query_id long, rank int, vec_id long, score long"
            )

        queries = workspace.table(_assign_cells(queries, space, as_queries=True))
        n_queries, radii = _compute_search_radii(
            queries, _assign_cells(candidates, space, as_queries=False), space, k
        )
        queries_per_task = queries_per_task or rows_per_tile(
            spark, int(n_queries.sum()), space.width
        )
        candidates_per_task = candidates_per_task or rows_per_tile(
            spark, candidates.count(), space.width
        )
        cell_to_group = _group_cells(space.pivots, n_queries, queries_per_task)
        queries = queries.withColumn("group", F.lit(cell_to_group)[F.col("cell")])
        routed = workspace.table(
            _assign_candidate_groups(candidates, space, radii, cell_to_group)
        )
        replicas = routed.select("vec_id", "vector", F.explode("groups").alias("group"))

        tiles = _build_tiles(
            queries, replicas, queries_per_task, candidates_per_task, workspace
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = _top_k_per_tile(tiles, space, k).withColumn(
            "rank", F.row_number().over(rank_window)
        )
        return checkpoint_result(
            ranked.filter(F.col("rank") <= k).select(
                "query_id", "rank", "vec_id", "score"
            )
        )


@dataclass(frozen=True)
class _PivotSpace:
    """The pivots and the parameters for mapping vectors onto the unit sphere, where distances are computed."""

    width: int
    longest_candidate: float
    exact_as_doubles: bool
    pivots: np.ndarray

    def distances_to_pivots(self, vectors: pa.Array, as_queries: bool) -> np.ndarray:
        matrix = to_padded_matrix(vectors, self.width + 1)
        if as_queries:
            return _pairwise_distances(normalize_rows(matrix), self.pivots)
        matrix /= self.longest_candidate or 1
        matrix[:, -1] = np.sqrt(np.maximum(1 - (matrix**2).sum(axis=1), 0))
        return _pairwise_distances(matrix, self.pivots)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_distances = left @ (-2 * right.T)
    sq_distances += (left**2).sum(axis=1)[:, None]
    sq_distances += (right**2).sum(axis=1)
    return np.sqrt(np.maximum(sq_distances, 0, out=sq_distances), out=sq_distances)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    vector = F.col("vector")
    return deduplicate_by_vec_id(
        typed, F.when(squared_norm(vector) < _FITS_LONG, vector)
    ).filter(vector.isNotNull())


def _drop_excess_duplicates(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids per distinct vector.

    Identical vectors tie, so the other ids can never appear in a result. Tasks drop them before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        candidates.withColumn("place", row_number)
        .filter(F.col("place") <= k + 1)
        .drop("place")
    )


def _build_pivot_space(queries: DataFrame, candidates: DataFrame) -> _PivotSpace | None:
    """Sample about sqrt(candidate count) queries by hash as pivots. Return None if either input is empty."""
    aggs = F.count("*"), F.max(F.size("vector")), F.max(squared_norm(F.col("vector")))
    counts, widths, max_sq_norms = zip(
        queries.agg(*aggs).first(), candidates.agg(*aggs).first()
    )
    if not all(counts):
        return None
    sample = (
        queries.orderBy(F.xxhash64("vec_id"))
        .limit(min(math.isqrt(counts[1]), MAX_PIVOTS))
        .toArrow()
    )
    pivots = np.unique(
        normalize_rows(to_padded_matrix(sample["vector"], max(widths) + 1)), axis=0
    )
    return _PivotSpace(
        max(widths),
        math.sqrt(max_sq_norms[1]),
        max(max_sq_norms) < _FITS_DOUBLE,
        pivots,
    )


def _assign_cells(df: DataFrame, space: _PivotSpace, as_queries: bool) -> DataFrame:
    """Add the ``cell`` of the nearest pivot and the ``distance`` to that pivot."""

    @F.arrow_udf("cell int, distance double")
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        distances = space.distances_to_pivots(vectors, as_queries)
        arrays = [distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)]
        return pa.StructArray.from_arrays(arrays, ["cell", "distance"])

    return df.withColumn("nearest", find_nearest_pivot("vector")).select(
        *df.columns, "nearest.*"
    )


def _compute_search_radii(
    queries: DataFrame, candidates: DataFrame, space: _PivotSpace, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's query count and the radius around its pivot that contains all its queries' top-k results.

    A query lies within the cell's radius of its pivot. The cell statistics guarantee k + 1 candidates (so k excluding
    the query itself) within a known distance of that pivot. By the triangle inequality, no result is farther from the
    query than the sum of the two.
    """
    cell_stats = (
        queries.groupBy("cell")
        .agg(F.count("*").alias("n"), F.max("distance").alias("radius"))
        .toArrow()
    )
    row_number = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = (
        candidates.select("cell", "distance", row_number.alias("place"))
        .filter(F.col("place") <= k + 1)
        .toArrow()
    )

    n_queries = np.zeros(len(space.pivots), np.int64)
    search_radii = np.full(len(space.pivots), -np.inf)
    pivot_distances = _pairwise_distances(space.pivots, space.pivots)
    candidate_cells = np.asarray(nearest["cell"])
    candidate_distances = np.asarray(nearest["distance"])
    for cell, n, cell_radius in zip(*cell_stats.to_pydict().values()):
        upper_bounds = pivot_distances[cell, candidate_cells] + candidate_distances
        knn_bound = (
            np.partition(upper_bounds, k)[k] if len(upper_bounds) > k else np.inf
        )
        n_queries[cell], search_radii[cell] = (
            n,
            2 * cell_radius + knn_bound + _FLOAT_TOLERANCE,
        )
    return n_queries, search_radii


def _group_cells(
    pivots: np.ndarray, n_queries: np.ndarray, queries_per_task: int
) -> np.ndarray:
    """Greedily group neighbouring cells, which share most candidates, up to ``queries_per_task`` queries per group."""
    pivot_distances = _pairwise_distances(pivots, pivots)
    cell_to_group = np.full(len(pivots), -1, np.int32)
    while len(unassigned := np.flatnonzero(cell_to_group < 0)):
        nearest_cells = unassigned[
            np.argsort(pivot_distances[unassigned[0], unassigned], kind="stable")
        ]
        n_cells = np.count_nonzero(
            np.cumsum(n_queries[nearest_cells]) <= queries_per_task
        )
        cell_to_group[nearest_cells[: max(n_cells, 1)]] = cell_to_group.max() + 1
    return cell_to_group


def _assign_candidate_groups(
    candidates: DataFrame,
    space: _PivotSpace,
    search_radii: np.ndarray,
    cell_to_group: np.ndarray,
) -> DataFrame:
    cell_order = np.argsort(cell_to_group, kind="stable")
    group_offsets = np.searchsorted(
        cell_to_group[cell_order], np.arange(cell_to_group.max() + 1)
    )

    @F.arrow_udf("array<int>")
    def find_groups_in_range(vectors: pa.Array) -> pa.Array:
        cell_mask = space.distances_to_pivots(vectors, as_queries=False) <= search_radii
        group_mask = np.logical_or.reduceat(
            cell_mask[:, cell_order], group_offsets, axis=1
        )
        return build_list_array(
            np.nonzero(group_mask)[1].astype(np.int32), group_mask.sum(axis=1)
        )

    return candidates.withColumn("groups", find_groups_in_range("vector"))


def _build_tiles(
    queries: DataFrame,
    replicas: DataFrame,
    queries_per_task: int,
    candidates_per_task: int,
    workspace: Workspace,
) -> DataFrame:
    """Hash each group's queries and candidates into slices, and pair every query slice with every candidate slice."""
    is_query = F.col("is_query")
    combined = queries.select(
        "group", "vec_id", "vector", F.lit(True).alias("is_query")
    ).unionByName(replicas.withColumn("is_query", F.lit(False)))
    # One row per group, so at most one per pivot.
    counts = F.count_if(is_query).alias("queries"), F.count_if(~is_query).alias(
        "candidates"
    )
    group_sizes = workspace.table(combined.groupBy("group").agg(*counts))
    n_pairs = group_sizes.agg(
        F.sum(F.col("queries").cast("double") * F.col("candidates"))
    ).first()[0]
    logger.info("Scoring %d pairs of query and candidate", n_pairs)

    def explode_slice_ids(
        count_col: str, rows_per_task: int, is_sliced_side: Column
    ) -> Column:
        n_slices = F.greatest(F.ceil(F.col(count_col) / rows_per_task), F.lit(1))
        hashed_slice = F.array(F.pmod(F.xxhash64("vec_id"), n_slices))
        return F.explode(
            F.when(is_sliced_side, hashed_slice).otherwise(
                F.sequence(F.lit(0), n_slices - 1)
            )
        )

    return (
        combined.join(F.broadcast(group_sizes), "group")
        .withColumn(
            "query_slice", explode_slice_ids("queries", queries_per_task, is_query)
        )
        .withColumn(
            "candidate_slice",
            explode_slice_ids("candidates", candidates_per_task, ~is_query),
        )
        .select(*_TILE_KEYS, "is_query", "vec_id", "vector")
    )


def _top_k_per_tile(tiles: DataFrame, space: _PivotSpace, k: int) -> DataFrame:
    width = space.width
    dtype = np.float64 if space.exact_as_doubles else np.int64
    sentinel = np.iinfo(np.int64).min

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vec_id")
        is_query = np.asarray(tile["is_query"])
        ids = np.asarray(tile["vec_id"])
        vectors = to_padded_matrix(tile["vector"], width, dtype)
        query_rows = np.flatnonzero(is_query)
        candidate_ids = ids[~is_query]
        candidates = vectors[~is_query]
        hits = [np.empty((3, 0), np.int64)]
        batch_size = math.ceil(_MAX_SCORES_PER_BATCH / max(len(candidates), 1))
        for start in range(0, len(query_rows), batch_size):
            batch = query_rows[start : start + batch_size]
            scores = (vectors[batch] @ candidates.T).astype(np.int64)
            scores[ids[batch, None] == candidate_ids] = sentinel
            for _ in range(min(k, len(candidates))):
                # Candidates are sorted by id and argmax returns the first maximum, so ties go to the smallest id.
                best = np.arange(len(batch)), scores.argmax(axis=1)
                hits.append(
                    np.stack([ids[batch], candidate_ids[best[1]], scores[best]])[
                        :, scores[best] != sentinel
                    ]
                )
                scores[best] = sentinel
        return pa.table(
            list(np.concatenate(hits, axis=1)), names=["query_id", "vec_id", "score"]
        )

    # Tiles are compute-heavy relative to their size in bytes, so AQE must not coalesce the partitions.
    repartitioned = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *_TILE_KEYS
    )
    return repartitioned.groupBy(*_TILE_KEYS).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
