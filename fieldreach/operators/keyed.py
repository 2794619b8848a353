"""Per-key deduplication, aggregation and lookup joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(rows: DataFrame, key: str, order_col: str = "row_no") -> DataFrame:
    """Return the first row per non-null key by the unique ``order_col``. Nulls are not filled from later rows.

    Uses an aggregate rather than a window, so hot keys are reduced before the shuffle. Each column is
    aggregated separately, so unused columns can be pruned from the scan.
    """
    first_values = [
        F.min_by(name, order_col).alias(name)
        for name in rows.columns
        if name not in (key, order_col)
    ]
    return rows.filter(F.col(key).isNotNull()).groupBy(key).agg(*first_values)


def last_per_key(rows: DataFrame, key: str, version: Sequence[str]) -> DataFrame:
    """Return the latest row per key by the ``version`` columns, with nulls sorting lowest."""
    value_cols = [name for name in rows.columns if name != key and name not in version]
    latest = F.max(F.struct(*version, *value_cols)).alias("last")
    return rows.groupBy(key).agg(latest).select(key, "last.*").select(*rows.columns)


def sum_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all remaining columns."""
    value_cols = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).sum(*value_cols).toDF(*keys, *value_cols)


def build_signed_changelog(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the before (``sign`` -1) and after (``sign`` 1) rows for the keys in the incoming batch.

    The before side holds the existing rows; the after side holds those plus the incoming rows. Computing a
    metric on each side and summing it with the sign gives the delta caused by the batch.
    """
    affected = existing.join(incoming, list(keys), "semi").withColumn(
        "sign", F.explode(F.lit([-1, 1]))
    )
    return affected.unionByName(incoming.withColumn("sign", F.lit(1)))


def left_join_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join potentially skewed rows to an aggregated lookup table with one row per key.

    Spark broadcasts the lookup if it is small at runtime, and otherwise splits the skewed key across tasks.
    Skew join optimisation only applies when both sides come directly from a shuffle, and an aggregate already
    partitioned by the join key would not be shuffled again. The rebalance hint forces that shuffle.
    """
    return rows.join(lookup.hint("rebalance"), key, "left")
