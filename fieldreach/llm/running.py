"""Distributed prefix sums for groups too large for a single window partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldreach.llm.workspace import checkpoint_result


def with_exclusive_prefix_sum(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``before``: the sum of ``value_col`` over the preceding rows with the same non-null ``keys``.

    Rows are range-partitioned evenly, and offsets are computed from just one subtotal per partition and key. Spark
    samples the data to choose range boundaries, so the partitions are checkpointed to keep them stable across reads.
    """
    ranged = checkpoint_result(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    subtotals = ranged.groupBy(*keys, "_slice").agg(F.sum(value_col).alias("_sum"))
    partition_offset = F.sum("_sum").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - F.col("_sum")
    offsets = subtotals.select(*keys, "_slice", partition_offset.alias("_offset"))

    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranged.withColumn(
            "_within", F.sum(value_col).over(running_window) - F.col(value_col)
        )
        .join(offsets, [*keys, "_slice"])
        .select(*df.columns, (F.col("_offset") + F.col("_within")).alias("before"))
    )
