import logging
import math

import numpy as np
import pyarrow as pa
import pytest

from fieldreach.llm.grid_join import find_near_duplicate_vectors
from fieldreach.llm.vectors import rows_per_tile
from tests.llm.support import brute_force_components, table, with_clashing_columns
from tests.support import collect_sorted_tuples

EMBEDDINGS = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}


def brute_force(points, min_cosine):
    points = points.astype(np.float64)
    squared_norms = (points**2).sum(axis=1)
    adjacency = (
        points @ points.T / np.sqrt(np.outer(squared_norms, squared_norms))
        >= min_cosine
    )
    components = brute_force_components(
        range(len(points)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "block_rows"), [(3, 0.998, 40), (24, 0.9, 600)]
)
def test_chains_dense_clusters_and_duplicates_match_brute_force(
    spark, caplog, dimensions, min_cosine, block_rows
):
    rng = np.random.default_rng(dimensions)
    noise_scale = math.sqrt(1 - min_cosine)
    centroids = rng.normal(size=(150, dimensions))[
        np.minimum(rng.integers(0, 200, 1100), 149)
    ]
    points = (
        centroids + rng.normal(0, 1.3 * noise_scale, centroids.shape)
    ) * rng.uniform(0.1, 50, (1100, 1))
    points = rng.permutation(
        np.concatenate([points, np.repeat(points[:2], [400, 2], axis=0)])
    ).astype(np.float32)
    with caplog.at_level(logging.INFO, "fieldreach.llm.grid_join"):
        result_df = find_near_duplicate_vectors(
            table(spark, EMBEDDINGS, enumerate(points)),
            min_cosine,
            block_rows=block_rows,
        )
    assert collect_sorted_tuples(result_df) == brute_force(points, min_cosine)
    joined_pairs, total_pairs = caplog.records[-1].args
    assert dimensions > 3 or joined_pairs < total_pairs / 4


def test_invalid_vectors_are_singletons_and_cosine_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [3.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [3.0, 1.0]),
        (1, [3.0, 1.0]),
        (2, [3.0, 0.0, 1.0]),
        (3, [3.0, 0.0, -1.001]),
        (None, [3.0, 1.0]),
    ]
    embeddings_df = with_clashing_columns(
        table(spark, EMBEDDINGS, [*rows, *enumerate(invalid_vectors, start=4)])
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(3, 12)]
    assert collect_sorted_tuples(find_near_duplicate_vectors(embeddings_df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        *singletons,
    ]


def test_pairs_within_float32_error_of_threshold_match_brute_force(spark):
    rng = np.random.default_rng(0)
    planes = np.linalg.qr(rng.normal(size=(40, 64, 2)))[0]
    points = np.concatenate([planes @ [1, 0], planes @ [0.9, math.sqrt(0.19)]]).astype(
        np.float32
    )
    expected = brute_force(points, 0.9)
    assert {n_links for _, n_links, *_ in expected} == {0, 1}
    assert (
        collect_sorted_tuples(
            find_near_duplicate_vectors(
                table(spark, EMBEDDINGS, enumerate(points)), block_rows=1
            )
        )
        == expected
    )


@pytest.mark.parametrize("width", [64, 4096])
def test_tile_size_grows_with_row_count_up_to_32_mb_per_side(spark, width):
    sizes = [rows_per_tile(spark, 10**power, width) for power in range(12)]
    assert sizes == sorted(sizes) and sizes[-1] * width * 8 == 2**25


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(find_near_duplicate_vectors(table(spark, EMBEDDINGS, [])))
        == []
    )
