"""Distributed row numbering and lag for sequences too large for a single window partition.

Rows are range-partitioned into evenly sized partitions. Each partition is processed independently, and
only one summary row per partition is needed to combine the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldreach.storage.scratch import checkpoint


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort, adding the partition ID ``_slice`` and a consecutive ``_position`` within it.

    Spark picks range boundaries by sampling, so the result is checkpointed: every downstream reader, and every
    retry after an executor is lost, must see the same boundaries.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(
        ordered.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a global 1-based row number ordered by ``order_by``."""
    partitioned = _range_partition_and_sort(df, order_by)
    partition_stats = partitioned.groupBy("_slice").agg(
        F.count("*").alias("size"), F.max("_position").alias("last")
    )
    running_count = F.sum("size").over(Window.orderBy("_slice"))
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    offsets = F.broadcast(
        partition_stats.select(
            "_slice", (running_count - F.col("last")).alias("_shift")
        )
    )
    row_number = F.col("_position") + F.col("_shift")
    return partitioned.join(offsets, "_slice").select(
        *df.columns, row_number.alias(output_col)
    )


def number_rows_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a 1-based row number per key ordered by ``order_by``. Null keys form their own group."""
    partitioned = _range_partition_and_sort(df, [key, *order_by]).withColumn(
        "_run", F.struct(key, "_slice")
    )
    run_stats = partitioned.groupBy("_run").agg(
        F.count("*").alias("size"), F.max("_position").alias("last")
    )
    running_count = F.sum("size").over(
        Window.partitionBy(F.col("_run")[key]).orderBy("_run._slice")
    )
    offsets = run_stats.select("_run", (running_count - F.col("last")).alias("_shift"))
    return partitioned.join(offsets, "_run").select(
        *df.columns, (F.col("_position") + F.col("_shift")).alias(output_col)
    )


def with_previous_row(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add a ``previous`` struct holding the preceding row with the same key, or null for the key's first row.

    ``order_by`` must uniquely identify each row within a key.
    """
    partitioned = _range_partition_and_sort(df, [key, *order_by])
    row_struct = F.struct(*df.columns)
    # Copy each partition's last row into the next partition so that lag works across the boundary.
    boundary_rows = (
        partitioned.groupBy("_slice")
        .agg(F.max_by(row_struct, "_position").alias("row"))
        .select(
            "row.*", F.lead("_slice").over(Window.orderBy("_slice")).alias("_slice")
        )
    )
    partition_window = Window.partitionBy(key, "_slice").orderBy(
        F.col("_position").asc_nulls_first()
    )
    return (
        partitioned.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn("previous", F.lag(row_struct).over(partition_window))
        .filter(F.col("_position").isNotNull())
        .drop("_slice", "_position")
    )
