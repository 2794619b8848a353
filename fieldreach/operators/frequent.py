"""Frequent key (heavy hitter) detection using bounded summaries, without shuffling a count for every key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldreach.storage.scratch import checkpoint


def find_frequent_keys(df: DataFrame, key: str, inverse_support: int) -> DataFrame:
    """Return the frequent values of a non-null ``key``, each with a row count ``estimate`` and the exact ``total``.

    With e = total / (2 * inverse_support): estimates never overcount and undercount by at most e, every key with
    more than 2e rows is returned, and no key with fewer than e rows is returned.

    Each task keeps a Misra-Gries summary of at most 2 * inverse_support counters, so its output does not grow
    with its input. The combined error is less than e (Agarwal et al., "Mergeable Summaries", 2012).
    """
    max_counters = 2 * inverse_support

    def summarise_partition(batches):
        import numpy as np
        import pyarrow as pa

        def merge_and_prune(tables):
            counts = (
                pa.concat_tables(tables).group_by("key").aggregate([("rows", "sum")])
            )
            sums = counts["rows_sum"].to_numpy()
            if len(sums) > max_counters:
                sums = sums - np.partition(sums, -max_counters - 1)[-max_counters - 1]
            return pa.table({"key": counts["key"], "rows": sums}).filter(sums > 0)

        buffer, row_count = [], 0
        for batch in batches:
            row_count += batch.num_rows
            buffer.append(
                pa.table({"key": batch[0], "rows": np.ones(batch.num_rows, np.int64)})
            )
            if sum(map(len, buffer)) > 10 * max_counters:
                buffer = [merge_and_prune(buffer)]
        if buffer:
            summary = merge_and_prune(buffer)
            yield from summary.to_batches()
            yield pa.record_batch({"key": [None], "rows": [row_count]}, summary.schema)

    schema = f"key {df.schema[key].dataType.simpleString()}, rows bigint"
    key_counts = checkpoint(
        df.select(key)
        .mapInArrow(summarise_partition, schema)
        .groupBy("key")
        .agg(F.sum("rows").alias("rows"))
    )
    # Each task reports its row count under the null key.
    total = key_counts.filter(F.col("key").isNull()).agg(F.sum("rows")).first()[0] or 0
    return key_counts.filter(
        F.col("key").isNotNull() & (F.col("rows") * max_counters >= total)
    ).select(
        F.col("key").alias(key),
        F.col("rows").alias("estimate"),
        F.lit(total).cast("long").alias("total"),
    )
