"""Exactly-once ingestion of contact entries into a typed table.

Entries are deduplicated against the target table itself. This avoids unbounded streaming state, catches duplicates
however late they arrive, and makes replays idempotent: a replayed batch adds only the missing rows.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.functions.dates import utc_day
from fieldreach.jobs import job
from fieldreach.sources.schemas import to_ddl
from fieldreach.storage.files import Files, ManagedFolder
from fieldreach.storage.publish import write_partitioned
from fieldreach.storage.scratch import (
    materialize,
    resolve_output_dir,
    new_scratch_folder,
)
from fieldreach.streaming.contacts import stream_contacts
from fieldreach.streaming.sinks import CATCH_UP, StreamConfig, run_batches

logger = logging.getLogger(__name__)

_COLUMNS = {
    "contact_id": "bigint",
    "application_id": "string",
    "contact_day": "date",
    "contact_ts": "timestamp",
    "feedback_type": "string",
    "disposition": "string",
    "ptp_day": "date",
    "agent_emp_id": "string",
    "received_at": "timestamp",
}
_FOLDER = "landed_contacts"
_DAY_COLUMN = "received_day"


def _deduplicate_new_contacts(
    entries: DataFrame, path: str, scratch_dir: str
) -> DataFrame:
    """Deduplicate entries by ``contact_id`` and drop those already in the table.

    Duplicates are identical in every column, so only the batch's own day partitions and ID range need to be scanned.
    The batch is parsed once and materialized in ``scratch_dir``, so computing those bounds reads only two columns.
    """
    spark = entries.sparkSession
    existing_partitions = set(Files(spark).names_in(path))
    if not existing_partitions:
        return entries.dropDuplicates(["contact_id"])
    entries = materialize(entries, f"{scratch_dir}/entries")
    partition_name = F.concat(
        F.lit(f"{_DAY_COLUMN}="), F.col(_DAY_COLUMN).cast("string")
    )
    partitions, min_id, max_id = entries.agg(
        F.collect_set(partition_name), F.min("contact_id"), F.max("contact_id")
    ).first()
    partition_paths = [
        f"{path}/{partition}"
        for partition in existing_partitions.intersection(partitions)
    ]
    existing_ids = (
        spark.read.schema("contact_id bigint")
        .option("recursiveFileLookup", True)
        .parquet(*partition_paths)
    )
    ids_in_range = existing_ids.filter(F.col("contact_id").between(min_id, max_id))
    return entries.dropDuplicates(["contact_id"]).join(
        ids_in_range, "contact_id", "anti"
    )


def land_batch(path: str, entries: DataFrame, batch_no: int) -> None:
    """Append a batch's new entries to the table at ``path``, which is partitioned by arrival day.

    Each partition is written to a staging directory and then renamed into place. Spark's append mode is unsafe here:
    uncommitted files left in the table directory by a killed run would be published along with the replayed batch.
    """
    fs = Files(entries.sparkSession)
    staging = ManagedFolder(fs, path, "_staging")
    with staging as staging_dir, new_scratch_folder(
        entries.sparkSession
    ) as scratch_dir:
        entries_with_day = entries.withColumn(
            _DAY_COLUMN, utc_day(F.col("received_at"))
        )
        write_partitioned(
            _deduplicate_new_contacts(entries_with_day, path, scratch_dir),
            staging_dir,
            _DAY_COLUMN,
        )
        for partition in fs.names_in(staging_dir):
            fs.rename(
                f"{staging_dir}/{partition}",
                f"{path}/{partition}/delivery={batch_no}-{staging.unique_id}",
            )
    logger.info("Landed batch %s in %s", batch_no, path)


def read_live_contacts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the contacts ingested so far by ``stream_contact_ingest``."""
    return (
        spark.read.schema(to_ddl(_COLUMNS))
        .parquet(f"{output_dir}/{_FOLDER}/table")
        .select(*_COLUMNS)
    )


@job
def stream_contact_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: StreamConfig = CATCH_UP,
) -> DataFrame:
    """Ingest incoming contact entries into a typed table, writing each entry exactly once."""
    entries = stream_contacts(
        spark, input_dir, pace, "agent_emp_id", "received_at"
    ).select(*_COLUMNS)
    output_path = resolve_output_dir(spark, output_dir)
    table_path = f"{output_path}/{_FOLDER}/table"
    Files(spark).make_folder(table_path)
    run_batches(
        entries, partial(land_batch, table_path), f"{output_path}/{_FOLDER}", pace
    )
    return read_live_contacts(spark, output_path)
