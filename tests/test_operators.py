"""Test each operator against a brute-force reference implementation on skewed data."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldreach.operators.asof import find_next_events
from fieldreach.operators.frequent import find_frequent_keys
from fieldreach.operators.hierarchy import CYCLE, DANGLING, ROOT, walk_to_roots
from fieldreach.operators.keyed import first_per_key, last_per_key, left_join_lookup
from fieldreach.operators.ordering import number_rows, with_previous_row
from tests.support import (
    make_df_from_columns,
    physical_plan,
    settings,
    collect_sorted_tuples,
)


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small inputs are partitioned like large ones."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark


def generate_skewed_keys(rng, size, others):
    return [
        "hot" if rng.random() < 0.5 else f"k{rng.randrange(others)}"
        for _ in range(size)
    ]


def test_first_per_key_preserves_null_values_and_drops_null_keys(spark):
    df = make_df_from_columns(
        spark,
        row_no=[3, 1, 2, 4],
        key=["a", "a", None, ""],
        value=["late", None, "x", "y"],
    )
    assert collect_sorted_tuples(first_per_key(df, "key")) == [("", "y"), ("a", None)]


def test_last_per_key_treats_null_version_as_oldest(spark):
    df = make_df_from_columns(
        spark,
        value=["z", "old", "new", "only"],
        key=list("aaab"),
        version=[None, 1, 2, None],
    )
    assert collect_sorted_tuples(last_per_key(df, "key", ["version"])) == [
        ("new", "a", 2),
        ("only", "b", None),
    ]


def test_lookup_uses_skew_join_when_too_large_to_broadcast(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(60_000).select(
        F.col("id").alias("row_no"), F.col("id").alias("key"), F.lit(1).alias("hit")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        totals_df = left_join_lookup(
            skewed_df, first_per_key(lookup_df, "key"), "key"
        ).agg(F.sum("hit"), F.max("id"))
        assert totals_df.collect() == [(60_000, 59_999)]
    assert "skew=true" in physical_plan(totals_df)


@pytest.mark.parametrize("size", [0, 3, 500])
def test_rows_are_numbered_across_partitions(many_slices, size):
    df = many_slices.range(size).select((F.col("id") * 7919 % 503).alias("value"))
    expected = sorted((i * 7919 % 503 for i in range(size)), reverse=True)
    assert collect_sorted_tuples(
        number_rows(df, [F.desc("value")], "n"), "n", "value"
    ) == list(enumerate(expected, start=1))


def test_previous_row_crosses_partitions_but_not_keys(many_slices):
    rng = random.Random(1)
    keys = generate_skewed_keys(rng, 400, others=40)
    times = rng.sample(range(400), 400)
    rows = list(zip(keys, times))
    expected = [
        (key, time, max((t for k, t in rows if k == key and t < time), default=None))
        for key, time in rows
    ]
    result_df = with_previous_row(
        make_df_from_columns(many_slices, key=keys, time=times), "key", ["time"]
    )
    assert collect_sorted_tuples(result_df, "key", "time", "previous.time") == sorted(
        expected
    )


@pytest.mark.parametrize("horizon", [1, 10])
def test_next_event_is_strictly_later_and_within_horizon(spark, horizon):
    rng = random.Random(2)
    timeline = [
        (
            key,
            rng.randrange(-80, 80),
            row_id,
            rng.choice(["start", "start", "event", "both", None]),
        )
        for key, row_id in zip(
            generate_skewed_keys(rng, 500, others=9), rng.sample(range(500), 500)
        )
    ]
    events = [
        (key, ts, row_id)
        for key, ts, row_id, kind in timeline
        if kind in ("event", "both")
    ]

    def find_next_event_id(key, ts):
        candidates = [
            (event_ts, event_id)
            for k, event_ts, event_id in events
            if k == key and 0 < event_ts - ts <= horizon
        ]
        return min(candidates)[1] if candidates else None

    df = spark.createDataFrame(
        timeline + timeline[:50], "key string, at long, id long, kind string"
    )
    is_start = F.col("kind").isin("start", "both")
    is_event = F.col("kind").isin("event", "both")
    result_df = find_next_events(df, is_start, is_event, "key", "at", "id", horizon)
    expected = [
        (row_id, key, ts, find_next_event_id(key, ts))
        for key, ts, row_id, kind in timeline
        if kind in ("start", "both")
    ]
    assert collect_sorted_tuples(
        result_df, "id", "key", "at", "next_event.id"
    ) == sorted(expected)


def test_traversal_stops_at_root_dangling_parent_or_cycle(spark):
    rng = random.Random(3)
    parents = {node: rng.choice([*range(60), None, -1]) for node in range(60)}
    parents |= {node: node + 1 for node in range(100, 140)} | {140: None}
    parents |= {node: node + 1 for node in range(200, 220)} | {
        220: 203,
        300: 300,
        301: 302,
    }

    def walk(node):
        path = [node]
        while (parent := parents[path[-1]]) in parents and parent not in path:
            path.append(parent)
        return (
            node,
            path,
            ROOT if parent is None else CYCLE if parent in path else DANGLING,
        )

    nodes_df = make_df_from_columns(
        spark, node=list(parents), parent=list(parents.values())
    )
    assert collect_sorted_tuples(walk_to_roots(nodes_df, "node", "parent")) == sorted(
        map(walk, parents)
    )


def test_frequent_key_estimates_stay_within_error_bounds_at_high_cardinality(spark):
    rng = random.Random(4)
    keys = [str(int(rng.paretovariate(0.35))) for _ in range(40_000)] + [""] * 500
    exact_counts, inverse_support = Counter(keys), 100
    max_error = len(keys) / (2 * inverse_support)
    assert len(exact_counts) > 10 * 2 * inverse_support

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "700"}):
        estimates = find_frequent_keys(
            make_df_from_columns(spark, key=keys).repartition(5), "key", inverse_support
        ).collect()
    assert {key for key, count in exact_counts.items() if count > 2 * max_error} <= {
        row.key for row in estimates
    }
    assert all(
        max_error <= row.estimate <= exact_counts[row.key] <= row.estimate + max_error
        for row in estimates
    )
    assert {row.total for row in estimates} == {len(keys)}
