"""Atomic publishing: readers never see a partially written table or report book at its final path."""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fieldreach.storage.files import Files, ManagedFolder

logger = logging.getLogger(__name__)

BACKUP_DIR = "_replaced"

# A deferred write that runs when called.
WriteTask = Callable[[], None]


@contextmanager
def replacing(spark: SparkSession, folder: str, names: Sequence[str]) -> Iterator[str]:
    """Yield a hidden staging directory whose named entries replace those in ``folder`` if the block succeeds.

    Other entries in ``folder`` are untouched, and nothing changes if the block fails. Previous versions are
    backed up under ``_replaced/<time>`` so that a bad run can be rolled back. A named entry that the block did
    not write is moved to the backup without a replacement.
    """
    fs = Files(spark)
    with ManagedFolder(fs, folder, "_staging") as staging_dir:
        yield staging_dir
        backup_dir = (
            f"{folder}/{BACKUP_DIR}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}"
        )
        moves = []
        for name in names:
            moves += [
                (f"{folder}/{name}", f"{backup_dir}/{name}"),
                (f"{staging_dir}/{name}", f"{folder}/{name}"),
            ]
        _move_with_rollback(fs, [move for move in moves if fs.exists(move[0])])
    logger.info("Published in %s: %s", folder, ", ".join(names))


def _move_with_rollback(fs: Files, moves: Iterable[tuple[str, str]]) -> None:
    completed = []
    try:
        for source, target in moves:
            fs.rename(source, target)
            completed.append((source, target))
    except BaseException:
        for source, target in reversed(completed):
            fs.rename(target, source)
        raise


def publish_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as the Parquet table ``folder/name``, replacing any previous version, and read it back."""
    spark = df.sparkSession
    with replacing(spark, folder, [name]) as staging_dir:
        df.write.parquet(f"{staging_dir}/{name}")
    return spark.read.schema(df.schema).parquet(f"{folder}/{name}")


def write_partitioned(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Append ``df`` to the staging directory ``path`` as Parquet, partitioned by ``partition_columns``.

    The rebalance hint coalesces each small partition into one file and splits large ones across tasks.
    """
    df.hint("rebalance", *partition_columns).write.mode("append").partitionBy(
        *partition_columns
    ).parquet(path)
