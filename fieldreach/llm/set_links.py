"""Find connected components of similar sets from candidate buckets, avoiding all-pairs comparison within a bucket.

A bucket of near-duplicates can contain a large fraction of all sets, so each bucket is processed in two passes. The
first compares each member only with the bucket's hub, which connects most duplicates in linear time. The second
generates only the pairs that are still in different components. No edge that could change a component is missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldreach.llm.components import connected_components
from fieldreach.llm.corpus import get_shuffle_partitions
from fieldreach.llm.heavy_light import OVERLAP
from fieldreach.llm.shingles import SKETCH_WORDS
from fieldreach.llm.workers import split_list_array
from fieldreach.llm.workspace import Workspace

# Approximate number of members on each side of a tile in a bucket's self-join.
TILE_MEMBERS = 1024
# Approximate number of shingles a task keeps in memory while comparing sets.
_BLOCK_SHINGLES = 2_000_000


def find_similarity_components(
    sets: DataFrame, members: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Return ``set_id`` and ``component`` for each set connected to a smaller id, directly or transitively."""
    n_shingles = sets.agg(F.sum("size")).first()[0] or 0
    blocks = max(
        n_shingles // _BLOCK_SHINGLES, get_shuffle_partitions(sets.sparkSession)
    )
    members = workspace.table(_with_bucket_hubs(members, workspace))

    hub_pairs = members.filter(
        _passes_size_filter(F.struct("size", "reach"), F.col("hub"))
    ).select("set_id", "hub.set_id")
    hub_pairs = (
        hub_pairs.toDF("set_id", "visitor")
        .filter(F.col("set_id") != F.col("visitor"))
        .distinct()
    )
    edges = workspace.table(
        _verified(
            hub_pairs.withColumn("component", F.col("set_id")), sets, percent, blocks
        )
    )
    components = workspace.table(
        connected_components(edges, workspace).toDF("set_id", "component")
    )

    cross_pairs = workspace.table(
        _find_cross_component_pairs(members, components, sets, percent, workspace)
    )
    if cross_pairs.count() == 0:
        return components
    cross_edges = workspace.table(_verified(cross_pairs, sets, percent, blocks))
    return connected_components(components.union(cross_edges), workspace).toDF(
        "set_id", "component"
    )


def _passes_size_filter(left: Column, right: Column) -> Column:
    return (left["size"] <= right["reach"]) & (right["size"] <= left["reach"])


def _with_bucket_hubs(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Add each bucket's ``hub`` (the member with the largest ``reach``) and prune members that cannot have a match."""
    hub = F.max(F.struct("reach", "set_id", "size")).alias("hub")
    buckets = members.groupBy("bucket").agg(
        hub, F.min("size").alias("smallest"), F.count("*").alias("n")
    )
    return (
        members.join(workspace.table(buckets.filter(F.col("n") > 1)), "bucket")
        .filter(
            (F.col("reach") >= F.col("smallest"))
            & (F.col("size") <= F.col("hub.reach"))
        )
        .drop("smallest", "n")
    )


def _find_cross_component_pairs(
    members: DataFrame,
    components: DataFrame,
    sets: DataFrame,
    percent: int,
    workspace: Workspace,
) -> DataFrame:
    """Return candidate pairs that span components: a target ``set_id``, its ``component``, and a query id, ``visitor``.

    At least one set in each pair is outside its bucket's largest component, so only those sets are used as queries.
    """
    labelled = members.drop("hub").join(components, "set_id", "left")
    labelled = workspace.table(
        labelled.withColumn("component", F.coalesce("component", "set_id"))
    )
    mixed_buckets = workspace.table(
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.ceil(F.sum("count") / TILE_MEMBERS).alias("columns"),
            F.ceil((F.sum("count") - F.max("count")) / TILE_MEMBERS).alias("rows"),
        )
        .filter(F.col("rows") > 0)
    )
    outside_largest = (F.col("component") != F.col("largest")).alias("is_outsider")
    member = F.struct(
        "set_id",
        "component",
        "size",
        "reach",
        "common",
        "probes",
        "sketch",
        outside_largest,
    )
    candidates = labelled.join(mixed_buckets, "bucket").join(
        sets.select("set_id", "sketch"), "set_id"
    )
    candidates = workspace.table(
        candidates.select("bucket", "rows", "columns", member.alias("member"))
    )

    def assign_tiles(
        df: DataFrame, alias: str, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        hashed_tile = F.pmod(F.xxhash64("member.set_id"), F.col(hash_axis)).alias(
            hash_axis
        )
        replicated_tiles = F.explode(
            F.sequence(F.lit(0), F.col(replicate_axis) - 1)
        ).alias(replicate_axis)
        return df.select(
            "bucket", hashed_tile, replicated_tiles, F.col("member").alias(alias)
        )

    queries = assign_tiles(
        candidates.filter("member.is_outsider"), "visitor", "rows", "columns"
    )
    targets = assign_tiles(candidates, "host", "columns", "rows")
    query, target = F.col("visitor"), F.col("host")
    hamming_dist = sum(
        F.bit_count(query["sketch"][i].bitwiseXOR(target["sketch"][i]))
        for i in range(SKETCH_WORDS)
    )
    # Query and target can swap roles between buckets, so use an order-independent key to count both orientations.
    pair_key = F.least(query["set_id"], target["set_id"]), F.greatest(
        query["set_id"], target["set_id"]
    )
    roles = F.struct(
        ~target["is_outsider"],
        "host.set_id",
        "host.component",
        query["set_id"].alias("visitor"),
    )
    return (
        queries.join(targets, ["bucket", "rows", "columns"])
        .filter(~target["is_outsider"] | (query["component"] < target["component"]))
        .filter(
            (query["probes"] | target["probes"]) & _passes_size_filter(query, target)
        )
        .filter(
            hamming_dist * (100 + percent)
            <= (query["size"] + target["size"]) * (100 - percent)
        )
        .groupBy(*pair_key)
        .agg(F.sum("host.common").alias("common"), F.max(roles).alias("roles"))
        .filter(F.col("common") >= OVERLAP)
        .select("roles.set_id", "roles.component", "roles.visitor")
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, percent: int, blocks: int
) -> DataFrame:
    """Verify pairs by exact Jaccard similarity and link each query (``visitor``) to every ``component`` with a match.

    A task keeps one block of sets in memory at a time. Each query set is shuffled once per block that contains any of
    its targets, regardless of how many.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block, block_sets = None, {}
        for batch in batches:
            edges = set()
            columns = (batch[name].to_pylist() for name in ("block", "set_id", "hosts"))
            for block, set_id, targets, shingles in zip(
                *columns, split_list_array(batch["shingles"])
            ):
                if block != current_block:
                    current_block, block_sets = block, {}
                if targets is None:
                    block_sets[set_id] = shingles
                for target, component in targets or ():
                    if (set_id, component) not in edges and _meets_jaccard_threshold(
                        shingles, block_sets[target], percent
                    ):
                        edges.add((set_id, component))
            yield pa.record_batch(
                list(np.array(list(edges), np.int64).reshape(-1, 2).T),
                ["visitor", "component"],
            )

    block = F.pmod(F.xxhash64("set_id"), F.lit(blocks)).alias("block")
    queries = pairs.groupBy(block, "visitor").agg(
        F.collect_list(F.array("set_id", "component")).alias("hosts")
    )
    queries = queries.withColumnRenamed("visitor", "set_id").join(
        sets.select("set_id", "shingles"), "set_id"
    )
    return (
        sets.select(block, "set_id", "shingles")
        .unionByName(queries, allowMissingColumns=True)
        .repartition("block")
        .sortWithinPartitions("block", F.col("hosts").isNotNull())
        .mapInArrow(verify_batches, "visitor long, component long")
    )


def _meets_jaccard_threshold(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    # A stable sort merges two sorted runs in one pass.
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return 100 * intersection_size >= percent * (len(merged) - intersection_size)
