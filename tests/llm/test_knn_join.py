import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fieldreach.llm.knn_join import quantize, top_inner_products
from tests.llm.support import table, with_clashing_columns
from tests.support import collect_sorted_tuples

VECTORS = {"vec_id": pa.int64(), "vector": pa.list_(pa.int64())}


def brute_force(query_ids, vectors, k):
    top_k = []
    for query_id in sorted(query_ids):
        scores = {
            vec_id: sum(map(int.__mul__, vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        ranked_ids = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        top_k += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], start=1)
        ]
    return top_k


def test_ties_duplicates_zeros_and_mixed_lengths_match_brute_force_with_small_tiles(
    spark,
):
    rng = np.random.default_rng(0)
    vectors = dict(
        enumerate(
            (rng.integers(-3, 4, (240, 4)) * rng.integers(1, 30, (240, 1))).tolist(),
            start=-20,
        )
    )
    vectors |= dict.fromkeys(range(300, 420), [50, 50, 0, -9]) | {
        501: [0, 0, 0, 0],
        504: [],
        507: [7],
        510: [1] * 6,
    }
    invalid_rows = [(600, None), (603, [1, None]), (None, [99] * 4), (606, [2**40])]
    df = with_clashing_columns(
        table(spark, VECTORS, [*vectors.items(), *invalid_rows, (0, vectors[0])])
    )
    result_df = top_inner_products(
        df.filter("vec_id % 3 = 0"), df, 4, queries_per_task=25, candidates_per_task=70
    )
    assert collect_sorted_tuples(result_df) == brute_force(
        [vec_id for vec_id in vectors if vec_id % 3 == 0], vectors, 4
    )


def test_prunes_candidate_pairs_for_clustered_vectors(spark, caplog):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(8, 8))
    points = np.repeat(
        centroids / np.linalg.norm(centroids, axis=1, keepdims=True), 200, axis=0
    )
    points += rng.normal(0, 0.02, points.shape)
    vectors = dict(
        enumerate(
            (2**30 * points / np.linalg.norm(points, axis=1, keepdims=True))
            .astype(int)
            .tolist()
        )
    )
    df = table(spark, VECTORS, vectors.items())
    with caplog.at_level(logging.INFO, "fieldreach.llm.knn_join"):
        result_df = top_inner_products(
            df.filter("vec_id % 10 = 0"), df, 3, queries_per_task=20
        )
    assert collect_sorted_tuples(result_df) == brute_force(
        range(0, 1600, 10), vectors, 3
    )
    assert caplog.records[-1].args[0] < 160 * 1600 / 3


def test_handles_fewer_than_k_candidates_and_empty_queries(spark):
    df = table(spark, VECTORS, [(1, [1, 2]), (2, [-3, -4])])
    assert collect_sorted_tuples(top_inner_products(df, df, 5)) == [
        (1, 1, 2, -11),
        (2, 1, 1, -11),
    ]
    assert collect_sorted_tuples(top_inner_products(df.limit(0), df, 5)) == []


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf]]
    df = table(
        spark, {"n": pa.int64(), "x": pa.list_(pa.float32())}, enumerate(vectors)
    )
    assert [
        vector
        for _, vector in collect_sorted_tuples(df, "n", quantize(F.col("x"), 256))
    ] == [[128, -1], *[None] * 4]
