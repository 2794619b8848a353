import random
from pathlib import Path

import pyarrow as pa
import pytest

from fieldreach.llm.components import connected_components
from fieldreach.llm.running import with_exclusive_prefix_sum
from fieldreach.llm.workspace import (
    MAX_BROADCAST_ENTRIES,
    Workspace,
    broadcast_if_small,
    checkpoint_result,
)
from tests.llm.support import brute_force_components, table
from tests.support import physical_plan, settings, collect_sorted_tuples

NO_COALESCE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


def test_connected_components_of_chain_star_and_random_graphs_across_partitions(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 600)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)
    ] * 2
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    with settings(spark, NO_COALESCE_SETTINGS), Workspace(spark) as workspace:
        result_df = connected_components(
            table(spark, {"a": pa.int64(), "b": pa.int64()}, edges), workspace
        )
        assert collect_sorted_tuples(result_df) == sorted(
            (node, component_id)
            for node, component_id in expected.items()
            if node != component_id
        )


def test_exclusive_prefix_sum_carries_across_partitions(spark):
    df = spark.range(300).selectExpr(
        "if(id < 250, 0, id % 2 + 1) AS key", "-id AS place", "id % 7 AS weight"
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        actual = collect_sorted_tuples(
            with_exclusive_prefix_sum(df, ["key"], ["place"], "weight")
        )
    assert len(actual) == 300
    for key, position, _, prefix_sum in actual:
        assert prefix_sum == sum(
            weight
            for other_key, other_position, weight, _ in actual
            if other_key == key and other_position < position
        )


def test_workspace_is_cleaned_up_on_failure_and_checkpointed_result_remains_readable(
    spark,
):
    with pytest.raises(ZeroDivisionError), Workspace(spark) as workspace:
        materialized_df = workspace.table(spark.range(3).repartition(2))
        files = [
            Path(file.removeprefix("file:")) for file in materialized_df.inputFiles()
        ]
        assert all(file.exists() for file in files)
        result_df = checkpoint_result(materialized_df.distinct())
        raise ZeroDivisionError
    assert not any(file.exists() for file in files)
    assert collect_sorted_tuples(result_df) == [(0,), (1,), (2,)]


@pytest.mark.parametrize(
    ("entries", "is_broadcast"), [(None, True), (MAX_BROADCAST_ENTRIES + 1, False)]
)
def test_broadcasts_only_within_size_limit(spark, entries, is_broadcast):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(9).join(
            broadcast_if_small(spark.range(3), entries), "id"
        )
        assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast
