"""Streaming sinks that merge each micro-batch into a table exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.operators.keyed import last_per_key
from fieldreach.sources.schemas import to_ddl
from fieldreach.storage.running_table import COMPACTION_INTERVAL, IncrementalTable
from fieldreach.storage.scratch import materialize, new_scratch_folder


@dataclass(frozen=True)
class StreamConfig:
    """Batch size, trigger and compaction settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of input files per micro-batch; the rest are left for later batches.
        every: Trigger interval such as ``"5 minutes"``, or None to stop once all available data is processed.
        rewrite_every: Number of batches between table compactions.
    """

    files_per_batch: int = 10_000
    every: str | None = None
    rewrite_every: int = COMPACTION_INTERVAL


CATCH_UP = StreamConfig()


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    folder: str,
    pace: StreamConfig,
) -> None:
    """Call ``handle`` with each micro-batch and its number. The last batch may be replayed after a restart.

    Spark does not optimize across the ``foreachBatch`` boundary, so the stream should already be pruned to the rows
    and columns that ``handle`` needs.
    """
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(handle)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def merge_summaries(
    stream: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    table: IncrementalTable,
    pace: StreamConfig,
) -> None:
    """Aggregate each micro-batch and merge the result into the table.

    The table is the only state, which suits aggregates whose keys would grow without bound in a state store.
    """

    def merge_batch(batch_df: DataFrame, batch_no: int) -> None:
        table.merge(str(batch_no), aggregate_fn(batch_df), pace.rewrite_every)

    run_batches(stream, merge_batch, table.path, pace)


def process_batch_summaries(
    stream: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    handle: Callable[[DataFrame, str], None],
    table: IncrementalTable,
    pace: StreamConfig,
) -> None:
    """Call ``handle`` with each batch's aggregate and ID. Its last step must be to merge into ``table`` under that ID.

    The aggregate is materialized temporarily, so it can be reused with only one pass over the batch, and
    Spark knows its size when planning joins.
    """

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        if str(batch_no) not in table.batches:
            with new_scratch_folder(batch_df.sparkSession) as scratch_dir:
                handle(
                    materialize(aggregate_fn(batch_df), f"{scratch_dir}/summary"),
                    str(batch_no),
                )

    run_batches(stream, process_batch, table.path, pace)


class MaterializedAggregate:
    """A materialized streaming aggregate, maintained by upserting the rows changed in each micro-batch."""

    def __init__(
        self, spark: SparkSession, path: str, columns: dict[str, str], key: str
    ):
        keep_latest = partial(last_per_key, key=key, version=["batch_no"])
        self._table = IncrementalTable(
            spark, path, to_ddl(columns | {"batch_no": "bigint"}), keep_latest
        )

    def read(self) -> DataFrame:
        """Read the aggregate as of the last committed batch."""
        return self._table.read().drop("batch_no")

    def follow(self, aggregate_df: DataFrame, pace: StreamConfig) -> None:
        """Run the streaming aggregation and upsert its output into the table."""

        def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
            versioned_df = batch_df.withColumn("batch_no", F.lit(batch_no).cast("long"))
            if not self._table.merge(str(batch_no), versioned_df, pace.rewrite_every):
                # Spark updates the state store only when a batch is computed, so evaluate replayed batches too.
                batch_df.write.format("noop").mode("append").save()

        run_batches(aggregate_df, upsert_batch, self._table.path, pace)
