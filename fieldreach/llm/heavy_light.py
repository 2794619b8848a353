"""Candidate generation for the Jaccard join: any two similar sets are guaranteed to share a bucket.

With shingles sorted by ascending frequency, two sets that meet the similarity threshold have their first two common
shingles within a short prefix of each. This prefix filter reduces the Jaccard join to an overlap join with threshold
two, solved with the size-aware algorithm of Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical
Guarantees" (2018). Light (small) sets enumerate every two-shingle subset of their prefix, and sets that share a subset
are candidates. Heavy (large) sets would produce too many subsets, so they scan the inverted lists of their prefix
instead, and any set found twice is a candidate.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldreach.llm.workspace import Workspace

logger = logging.getLogger(__name__)

# Number of shingles two sets must share to be a candidate pair.
OVERLAP = 2

# Costs are measured in shuffled rows. Scanning this many inverted list entries costs as much as shuffling one row.
_ENTRIES_PER_ROW = 256
# Longer lists come from near-duplicates. Those also share subsets, so the extra length favours neither strategy.
_MAX_CHANCE_POSTING_LENGTH = 1024
# Larger sets are always heavy and skip cost estimation, which bounds the size of the cost table.
_MAX_LIGHT_SET_SIZE = 4096


def compute_prefixes(sets: DataFrame, percent: int, workspace: Workspace) -> DataFrame:
    """Return each ``set_id`` and ``size`` with its ``prefix``: its rarest shingles that also occur in another set.

    Each prefix entry has the ``shingle``, the number of ``sets`` containing it, and ``reach``: the size of the largest
    set that could meet the threshold if this were one of the pair's first two common shingles. Shingles unique to one
    set sort first, so they count toward the prefix length but are not listed. Sets with too many of them are dropped.
    """
    postings = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    shared_df = workspace.table(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("sets"))
        .filter(F.col("sets") > 1)
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("set_id").orderBy(F.desc("sets"), F.desc("shingle"))
    )
    max_match_size = F.expr(f"overlap * {100 + percent} div {percent} - size")
    return (
        postings.join(shared_df, "shingle")
        .withColumn("overlap", F.least(suffix_length + OVERLAP - 1, F.col("size")))
        .filter(100 * F.col("overlap") >= percent * F.col("size"))
        .groupBy("set_id", "size")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("sets", "shingle", max_match_size.alias("reach"))
                )
            ).alias("prefix")
        )
        .filter(F.size("prefix") >= OVERLAP)
    )


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the light-set size limit that minimizes the total cost of subset enumeration and inverted list scans."""
    subset_cost = F.size("prefix") * (F.size("prefix") - 1) / 2

    def add_scan_cost(acc: Column, entry: Column) -> Column:
        return (
            acc
            + 1
            + F.least(entry["sets"], F.lit(_MAX_CHANCE_POSTING_LENGTH))
            / _ENTRIES_PER_ROW
        )

    savings = F.sum(F.aggregate("prefix", F.lit(0.0), add_scan_cost) - subset_cost)
    savings_by_size = (
        prefixes.filter(F.col("size") <= _MAX_LIGHT_SET_SIZE)
        .groupBy("size")
        .agg(savings)
        .collect()
    )
    boundary = 0
    best_savings = 0.0
    cumulative_savings = 0.0
    for size, savings_at_size in sorted(savings_by_size):
        cumulative_savings += savings_at_size
        if cumulative_savings > best_savings:
            boundary, best_savings = size, cumulative_savings
    logger.info("Sets of up to %d shingles are light", boundary)
    return boundary


def assign_buckets(prefixes: DataFrame, boundary: int) -> DataFrame:
    """Return one row per set and ``bucket``, with the ``set_id``, ``size`` and the set's ``reach`` in that bucket.

    ``common`` is the number of shingles that two sets in the bucket are guaranteed to share. A pair only counts if
    ``probes`` is true for at least one side: light sets are added to inverted lists only so that heavy sets no larger
    than their ``reach`` can find them.
    """
    is_light = F.col("size") <= boundary
    prefix = F.col("prefix")

    def build_member(
        bucket: Column, entry: Column, n_common: int, is_probe: Column
    ) -> Column:
        fields = {
            "bucket": bucket,
            "reach": entry["reach"],
            "common": F.lit(n_common),
            "probes": is_probe,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def build_subset_members(last: Column, index: Column) -> Column:
        return F.transform(
            F.slice(prefix, 1, index),
            lambda first: build_member(
                F.xxhash64(first["shingle"], last["shingle"]),
                last,
                OVERLAP,
                F.lit(True),
            ),
        )

    indexed_entries = F.filter(
        prefix, lambda entry: ~is_light | (entry["reach"] > boundary)
    )
    list_members = F.transform(
        indexed_entries,
        lambda entry: build_member(entry["shingle"], entry, 1, ~is_light),
    )
    subset_members = F.when(
        is_light, F.flatten(F.transform(prefix, build_subset_members))
    ).otherwise(F.array())
    return prefixes.select(
        "set_id", "size", F.inline(F.concat(list_members, subset_members))
    )
