"""Intermediate tables for multi-step operators, written to shared storage so that they survive executor loss."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.storage.scratch import checkpoint, materialize, new_scratch_folder

# With a few numeric fields per entry, this gives a hash table of tens of megabytes.
MAX_BROADCAST_ENTRIES = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A temporary folder of Parquet tables that is deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._folder = new_scratch_folder(spark)
        self._numbers = itertools.count()

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table that stays readable until the ``with`` block exits."""
        with _shuffle_cleanup_enabled(df.sparkSession):
            return materialize(df, f"{self._folder.path}/{next(self._numbers)}")

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard()


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so that it stays readable after its workspace is deleted."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return checkpoint(df)


def broadcast_if_small(df: DataFrame, n_entries: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is small; otherwise the join shuffles as usual.

    ``n_entries`` defaults to the row count. Pass the total number of elements when rows contain arrays.
    """
    n_entries = df.count() if n_entries is None else n_entries
    return F.broadcast(df) if n_entries <= MAX_BROADCAST_ENTRIES else df


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as a result is materialized, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
