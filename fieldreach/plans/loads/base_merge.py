"""Incrementally upsert the daily exports into the stored account base."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.jobs import job
from fieldreach.plans.loads.account_updates import (
    VALUE_COLUMNS,
    get_accepted_updates,
    to_baseline_update,
)
from fieldreach.sources.deliveries import (
    fingerprint,
    read_files,
    find_new_or_changed_files,
)
from fieldreach.sources.schemas import ACCOUNT_UPDATES, LOAN_ACCOUNTS
from fieldreach.sources.tables import read_table
from fieldreach.storage.running_table import COMPACTION_INTERVAL, IncrementalTable
from fieldreach.storage.scratch import resolve_output_dir


def _to_versioned_values(df: DataFrame, in_base: bool) -> DataFrame:
    """Wrap each non-null value in a struct that starts with its version: the export day and row number.

    The maximum struct in a column then holds its latest value. Versions are persisted so that a late-arriving
    export cannot overwrite values from a newer one.
    """

    def with_version(name: str) -> Column:
        value = F.col(name)
        return F.when(
            value.isNotNull(), F.struct("export_day", "row_no", value.alias("value"))
        ).alias(name)

    last_export_day = F.col("export_day").alias("last_export_day")
    return df.select(
        "application_no",
        *map(with_version, VALUE_COLUMNS),
        last_export_day,
        F.lit(in_base).alias("in_base"),
    )


def _get_latest_values(stamped: DataFrame) -> DataFrame:
    max_aggregates = (
        F.max(name).alias(name)
        for name in (*VALUE_COLUMNS, "last_export_day", "in_base")
    )
    return stamped.groupBy("application_no").agg(*max_aggregates)


def _exclude_base_values(stored: DataFrame) -> DataFrame:
    """Keep only the rows and values that came from exports."""
    export_values = {
        name: F.when(F.col(name)["export_day"].isNotNull(), F.col(name))
        for name in VALUE_COLUMNS
    }
    return stored.filter(F.col("last_export_day").isNotNull()).withColumns(
        {**export_values, "in_base": F.lit(False)}
    )


@job
def account_base_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the daily exports into the stored account base: insert new accounts and update existing ones.

    Each column takes its latest non-null value, so the merge is idempotent and independent of arrival order. Only
    new or changed files are read. A changed base replaces the old one, and export values still take precedence.
    """
    base = _to_versioned_values(
        to_baseline_update(read_table(spark, input_dir, LOAN_ACCOUNTS)), in_base=True
    )
    table = IncrementalTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/current_accounts",
        base.schema,
        _get_latest_values,
    )
    merged_files = table.notes.get("files", {})
    pending_files = find_new_or_changed_files(
        spark, input_dir, ACCOUNT_UPDATES, merged_files
    )

    base_fingerprint = fingerprint(spark, input_dir, LOAN_ACCOUNTS)
    if table.notes.get("base") != base_fingerprint:
        rebased = (
            _get_latest_values(_exclude_base_values(table.read()).unionByName(base))
            if table.batches
            else base
        )
        table.replace("base", rebased, base=base_fingerprint)
    if pending_files:
        updates = get_accepted_updates(
            read_files(spark, input_dir, ACCOUNT_UPDATES, pending_files)
        )
        batch = _get_latest_values(_to_versioned_values(updates, in_base=False))
        table.merge(
            f"exports {len(table.batches)}",
            batch,
            COMPACTION_INTERVAL,
            files=merged_files | pending_files,
        )

    merge_action = (
        F.when(~F.col("in_base"), "inserted")
        .when(F.col("last_export_day").isNotNull(), "updated")
        .otherwise("untouched")
    )
    value_columns = (F.col(f"{name}.value").alias(name) for name in VALUE_COLUMNS)
    return table.read().select(
        "application_no",
        *value_columns,
        "last_export_day",
        merge_action.alias("merge_action"),
    )
