"""Load the collections desk's text exports. Every row is either stored or quarantined with its raw values."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.concurrency import run_concurrently
from fieldreach.cycle import REPORT_DATE
from fieldreach.jobs import job
from fieldreach.operators.frames import union_all
from fieldreach.plans.loads.date_repair import repair_dates
from fieldreach.sources.exports import (
    ACCOUNT_EXPORT,
    CONTACT_EXPORT,
    EXPORTS,
    Export,
    find_export,
    read_export,
)
from fieldreach.storage.publish import replacing
from fieldreach.storage.scratch import materialize, resolve_output_dir

logger = logging.getLogger(__name__)

QUARANTINE_DIR = "quarantine"
_SUMMARY_TABLE = "load_summary"


def _parse_export(
    spark: SparkSession, export_dir: str, export: Export, report_date: date
) -> DataFrame:
    df = read_export(spark, find_export(spark, export_dir, export, report_date), export)
    if export is not CONTACT_EXPORT:
        return df
    return (
        repair_dates(df)
        .withColumn("unreadable_cells", F.size("unreadable"))
        .drop("unreadable")
    )


def _write_staged_rows(
    df: DataFrame, staging_dir: str, table: str, quarantine_table: str
) -> DataFrame:
    """Parse the export once, write valid and invalid rows to separate staging tables, and return their counts."""
    parsed = materialize(df, f"{staging_dir}/parsed/{table}")
    is_valid = F.col("fault").isNull()
    parsed.filter(is_valid).drop("fault", "unreadable_cells").write.parquet(
        f"{staging_dir}/{table}"
    )
    parsed.filter(~is_valid).select("fault.*").write.parquet(
        f"{staging_dir}/{quarantine_table}"
    )
    return parsed.agg(
        F.count_if(is_valid).alias("row_count"),
        F.count_if(~is_valid).alias("quarantined_rows"),
        F.coalesce(F.sum(F.when(is_valid, F.col("unreadable_cells"))), F.lit(0)).alias(
            "unreadable_cells"
        ),
    )


@job
def load_account_export(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the report date's account export into the typed table ``account_base``, overwriting any previous load.

    Exports for other dates are ignored. A missing export or column fails the load before anything is written.
    Invalid rows are written to ``account_base_quarantine``.
    """
    key_column, *value_columns = ACCOUNT_EXPORT.headers
    parsed = _parse_export(spark, input_dir, ACCOUNT_EXPORT, report_date)
    accounts = parsed.select(
        key_column,
        F.lit(report_date).alias("export_day"),
        *value_columns,
        "fault",
        "unreadable_cells",
    )
    folder = resolve_output_dir(spark, output_dir)
    table_names = ["account_base", f"account_base_{QUARANTINE_DIR}"]
    with replacing(spark, folder, table_names) as staging_dir:
        if (
            quarantined_count := _write_staged_rows(accounts, staging_dir, *table_names)
            .first()
            .quarantined_rows
        ):
            logger.warning(
                "%d rows of the account export are in %s/%s",
                quarantined_count,
                folder,
                table_names[1],
            )
    return spark.read.parquet(f"{folder}/account_base")


@job
def load_desk_exports(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert the desk's six text exports to input tables, and return stored and quarantined row counts for each.

    Dates and times may use spreadsheet formats; ``unreadable_cells`` counts the unparseable values in stored rows.
    All six tables are overwritten together, so a run never mixes accounts and contact logs from different days.
    """
    tables = {
        export.table.name: _parse_export(spark, input_dir, export, report_date)
        for export in EXPORTS
    }
    folder = resolve_output_dir(spark, output_dir)
    with replacing(
        spark,
        folder,
        [
            *(export.table.file_name for export in EXPORTS),
            QUARANTINE_DIR,
            _SUMMARY_TABLE,
        ],
    ) as staging_dir:

        def load_table(name: str, file_name: str) -> DataFrame:
            counts = _write_staged_rows(
                tables[name], staging_dir, file_name, f"{QUARANTINE_DIR}/{name}"
            )
            return counts.select(F.lit(name).alias("table_name"), "*")

        counts = run_concurrently(
            spark,
            [
                partial(load_table, export.table.name, export.table.file_name)
                for export in EXPORTS
            ],
        )
        union_all(counts).write.parquet(f"{staging_dir}/{_SUMMARY_TABLE}")
    return spark.read.parquet(f"{folder}/{_SUMMARY_TABLE}")
