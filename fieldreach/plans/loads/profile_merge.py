"""Incrementally update the stored contact profile from new contact log files."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.cycle import REPORT_DATE
from fieldreach.jobs import job
from fieldreach.plans.contacts.log import newest, with_parsed_times
from fieldreach.plans.contacts.profile import CYCLE_COUNTS, cycle_counts
from fieldreach.sources.deliveries import read_files, find_new_or_changed_files
from fieldreach.sources.schemas import CONTACT_LOG, to_ddl
from fieldreach.sources.tables import InputError
from fieldreach.storage.running_table import COMPACTION_INTERVAL, IncrementalTable
from fieldreach.storage.scratch import checkpoint, resolve_output_dir

# Store all ordering columns of the latest contact, so a late-arriving older row cannot overwrite it.
_LAST_CONTACT_SCHEMA = {
    "contact_id": "bigint",
    "contact_day": "date",
    "contact_second": "int",
}
_PROFILE_SCHEMA = {
    "application_id": "string",
    **dict.fromkeys(CYCLE_COUNTS, "bigint"),
    **_LAST_CONTACT_SCHEMA,
}


def _aggregate_counts_and_last_contact(
    df: DataFrame, count_exprs: Iterable[Column], *extra_keys: str
) -> DataFrame:
    grouped = df.filter(F.col("application_id").isNotNull()).groupBy(
        "application_id", *extra_keys
    )
    return grouped.agg(
        *count_exprs,
        *(newest("contact_id")[name].alias(name) for name in _LAST_CONTACT_SCHEMA),
    )


def _build_profiles(contacts: DataFrame, *extra_keys: str) -> DataFrame:
    return _aggregate_counts_and_last_contact(contacts, cycle_counts(), *extra_keys)


def _combine_profiles(profiles: DataFrame) -> DataFrame:
    return _aggregate_counts_and_last_contact(
        profiles, (F.sum(name).alias(name) for name in CYCLE_COUNTS)
    )


def _merge_delivery(
    spark: SparkSession,
    input_dir: str,
    table: IncrementalTable,
    delivery: dict[str, Any],
) -> None:
    """Split a delivery into batches at its cutoff timestamps and merge them, skipping batches already committed.

    The delivery is recorded in the commit metadata until it completes, so a retry produces the same batches. The
    files are read once, and batches are stored as deltas that are periodically compacted into the profile.
    """
    contacts = with_parsed_times(
        read_files(spark, input_dir, CONTACT_LOG, delivery["files"], "received_at")
    )
    last_index = len(delivery["cutoffs"])
    cutoff_flags = [
        (F.col("received_at") >= datetime.fromisoformat(cutoff)).cast("int")
        for cutoff in delivery["cutoffs"]
    ]
    profiles = checkpoint(
        _build_profiles(
            contacts.withColumn(
                "stretch", F.coalesce(sum(cutoff_flags), F.lit(last_index))
            ),
            "stretch",
        )
    )
    for batch_index in range(last_index + 1):
        final_metadata = {
            "unfinished": None,
            "files": table.notes.get("files", {}) | delivery["files"],
        }
        metadata = (
            final_metadata if batch_index == last_index else {"unfinished": delivery}
        )
        batch = profiles.filter(F.col("stretch") == batch_index).drop("stretch")
        table.merge(
            f"delivery {delivery['number']} stretch {batch_index}",
            batch,
            COMPACTION_INTERVAL,
            **metadata,
        )


@job
def contact_profile_merge(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge unprocessed contact log files into the stored profile, regardless of when their rows were received.

    Rows are split into four batches: one for each of the two days before the report date, one for earlier rows and
    one for later rows. A file modified after being merged raises ``InputError``, as its rows could be double-counted.
    """
    table = IncrementalTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/contact_profile",
        to_ddl(_PROFILE_SCHEMA),
        _combine_profiles,
    )
    if pending_delivery := table.notes.get("unfinished"):
        _merge_delivery(spark, input_dir, table, pending_delivery)

    processed_files = table.notes.get("files", {})
    files = find_new_or_changed_files(spark, input_dir, CONTACT_LOG, processed_files)
    if changed_files := files.keys() & processed_files.keys():
        raise InputError(
            f"{min(changed_files)} has changed since it was merged; deliver new rows in new files"
        )
    if files:
        midnight = datetime.combine(report_date, time(), timezone.utc)
        cutoffs = [
            (midnight - timedelta(days=days_before)).isoformat()
            for days_before in (2, 1, 0)
        ]
        _merge_delivery(
            spark,
            input_dir,
            table,
            {"number": len(table.batches), "files": files, "cutoffs": cutoffs},
        )
    return table.read().select(
        "application_id",
        *CYCLE_COUNTS,
        F.col("contact_id").alias("last_contact_id"),
        F.col("contact_day").alias("last_contact_day"),
    )
