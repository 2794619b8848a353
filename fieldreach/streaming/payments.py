"""Payment status, updated incrementally from incoming account exports.

The table stores both inputs to an account's status: its latest statement, and whether the delinquency base
shows it as caught up. A batch of exports can therefore be merged without reading any other table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.jobs import job
from fieldreach.plans.accounts.status import caught_up_accounts, final_status
from fieldreach.plans.loads.account_updates import (
    to_baseline_update,
    get_payment_updates,
)
from fieldreach.sources.deliveries import fingerprint
from fieldreach.sources.schemas import (
    ACCOUNT_UPDATES,
    DELINQUENCY_BASE,
    LOAN_ACCOUNTS,
    to_ddl,
)
from fieldreach.sources.tables import read_table, stream_table
from fieldreach.storage.running_table import IncrementalTable
from fieldreach.storage.scratch import resolve_output_dir
from fieldreach.streaming.sinks import CATCH_UP, StreamConfig, merge_summaries

_COLUMNS = {
    "application_no": "string",
    # The max of this struct is the latest statement. It is null for accounts found only in the delinquency base.
    "statement": "struct<export_day: date, row_no: bigint, paid_emi_count: int>",
    "caught_up": "boolean",
}


def _extract_statements(updates: DataFrame) -> DataFrame:
    return updates.select(
        "application_no",
        F.struct("export_day", "row_no", "paid_emi_count").alias("statement"),
    )


def _aggregate_by_account(rows: DataFrame) -> DataFrame:
    latest_statement = F.max("statement").alias("statement")
    caught_up = F.bool_or("caught_up").alias("caught_up")
    return rows.groupBy("application_no").agg(latest_statement, caught_up)


def _open_payment_status_table(
    spark: SparkSession, output_dir: str
) -> IncrementalTable:
    return IncrementalTable(
        spark,
        f"{output_dir}/live_payment_status",
        to_ddl(_COLUMNS),
        _aggregate_by_account,
    )


def read_live_statuses(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the payment statuses committed so far by ``stream_payment_status``."""
    return (
        _open_payment_status_table(spark, output_dir)
        .read()
        .filter(F.col("statement").isNotNull())
        .select(
            "application_no",
            "statement.paid_emi_count",
            "statement.export_day",
            "caught_up",
        )
        .withColumn("status", final_status())
        .drop("caught_up")
    )


@job
def stream_payment_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: StreamConfig = CATCH_UP,
) -> DataFrame:
    """Upsert incoming exports into the status table, so that paid accounts leave the field lists promptly.

    The table is seeded from the account base. The latest export takes precedence regardless of arrival order, so a
    reversed payment makes an account unpaid again and a stale export has no effect. If the account base or delinquency
    base has changed on restart, the baseline is rebuilt, with all exports still taking precedence over it.
    """
    exports = stream_table(
        spark, input_dir, ACCOUNT_UPDATES, files_per_batch=pace.files_per_batch
    )
    updates = _extract_statements(get_payment_updates(exports)).withColumn(
        "caught_up", F.lit(None).cast("boolean")
    )
    baseline = _extract_statements(
        to_baseline_update(read_table(spark, input_dir, LOAN_ACCOUNTS))
    )
    caught_up = caught_up_accounts(read_table(spark, input_dir, DELINQUENCY_BASE))

    output_path = resolve_output_dir(spark, output_dir)
    table = _open_payment_status_table(spark, output_path)
    source_fingerprint = fingerprint(spark, input_dir, LOAN_ACCOUNTS, DELINQUENCY_BASE)
    if table.notes.get("base") != source_fingerprint:
        stored_updates = (
            table.read()
            .filter(F.col("statement.export_day").isNotNull())
            .drop("caught_up")
        )
        rebased = stored_updates.unionByName(baseline).unionByName(
            caught_up, allowMissingColumns=True
        )
        table.replace("base", _aggregate_by_account(rebased), base=source_fingerprint)
    merge_summaries(updates, _aggregate_by_account, table, pace)
    return read_live_statuses(spark, output_path)
