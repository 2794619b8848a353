"""Publish validation results: write accepted rows to a typed table and quarantine the rest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldreach.concurrency import run_concurrently
from fieldreach.storage.publish import write_partitioned, replacing

ACCEPTED = "accepted"


def publish_validated(
    typed: DataFrame,
    raw: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Write ``name/accepted`` and ``name/quarantine``, and read both back.

    ``typed`` and ``raw`` are two views of the same rows, each with an ``outcome`` column. Both tables are
    overwritten together, so every input row is always in exactly one of them.
    """
    spark = typed.sparkSession
    accepted = typed.filter(F.col("outcome") == ACCEPTED)
    quarantined = raw.filter(F.col("outcome") != ACCEPTED)

    def write_accepted(path: str) -> None:
        if partition_by:
            write_partitioned(accepted, path, *partition_by)
        else:
            accepted.write.parquet(path)

    with replacing(spark, folder, [name]) as staging_dir:
        write_tasks = [
            lambda: write_accepted(f"{staging_dir}/{name}/accepted"),
            lambda: quarantined.write.parquet(f"{staging_dir}/{name}/quarantine"),
        ]
        run_concurrently(spark, write_tasks)
    return (
        spark.read.schema(accepted.schema).parquet(f"{folder}/{name}/accepted"),
        spark.read.schema(quarantined.schema).parquet(f"{folder}/{name}/quarantine"),
    )
