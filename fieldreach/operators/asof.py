"""A forward as-of join whose cost per key is bounded by the time range rather than the row count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def find_next_events(
    df: DataFrame,
    is_start: Column,
    is_event: Column,
    key: str,
    second: str,
    row_id: str,
    horizon: int,
) -> DataFrame:
    """Return each distinct start row with a ``next_event`` struct for the next event with the same key.

    The event must be strictly later and within ``horizon`` seconds; ties are broken by the lowest ``row_id``.
    The struct holds the event's ``second`` and ``row_id``, and is null if there is no match.

    To avoid a range join between starts and events, rows are aggregated to one per key and second, then bucketed
    into blocks of ``horizon`` seconds. A matching event is in the start's block or the next, so each window
    partition holds at most ``2 * horizon`` rows, regardless of key skew.
    """
    per_second = (
        df.filter(is_start | is_event)
        .groupBy(key, second)
        .agg(
            F.bool_or(is_start).alias("has_start"),
            F.min(F.when(is_event, F.col(row_id))).alias(row_id),
        )
    )
    block_id = F.floor(F.col(second) / horizon)
    has_event = F.col(row_id).isNotNull()
    target_blocks = F.when(has_event, F.array(block_id, block_id - 1)).otherwise(
        F.array(block_id)
    )

    # Descending time order gives an expanding window frame, which Spark evaluates in one pass.
    later_window = (
        Window.partitionBy(key, "block")
        .orderBy(F.desc(second))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matches = (
        per_second.withColumn("block", F.explode(target_blocks))
        .withColumn(
            "next_event",
            F.min(F.when(has_event, F.struct(second, row_id))).over(later_window),
        )
        .filter(F.col("has_start") & (F.col("block") == block_id))
        .filter(F.col("next_event")[second] - F.col(second) <= horizon)
        .select(key, second, "next_event")
    )
    starts = df.filter(is_start).select(key, second, row_id).distinct()
    return starts.join(matches, [key, second], "left")
