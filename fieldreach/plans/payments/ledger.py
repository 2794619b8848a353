"""Clean the payment ledger: deduplicate payments, apply reversals and exclude invalid entries."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.cycle import REPORT_DATE
from fieldreach.functions.numbers import finite_or_null
from fieldreach.functions.text import is_blank
from fieldreach.jobs import job
from fieldreach.plans.loads.screening import ACCEPTED
from fieldreach.sources.deliveries import read_files, find_new_or_changed_files
from fieldreach.sources.schemas import PAYMENTS, to_ddl
from fieldreach.sources.tables import read_table
from fieldreach.storage.running_table import IncrementalTable
from fieldreach.storage.scratch import resolve_output_dir

# The stored ledger is partitioned by ID range. IDs follow booking order, so a daily load touches few partitions.
IDS_PER_RANGE = 2**22
_NUM_ID_BUCKETS = 4096

# Besides accepted payments, the table stores excluded entries and pending IDs (so far referenced only by a reversal).
_EXCLUDED = "set_aside"
_PENDING = "awaited"

_VALUE_COLUMNS = ("application_no", "paid_on", "amount", "pay_mode", "reverses_id")


def _extract_payment_events(ledger: DataFrame) -> DataFrame:
    """Emit an ``entry`` event for each row's own ID and, for a reversal, a ``reversed_by`` event for its target ID."""
    is_target_event = F.col("of_target")
    return (
        ledger.withColumn("of_target", F.explode(F.lit([False, True])))
        .select(
            F.when(is_target_event, F.col("reverses_id"))
            .otherwise(F.col("payment_id"))
            .alias("payment_id"),
            F.when(~is_target_event, F.struct(*_VALUE_COLUMNS)).alias("entry"),
            F.when(is_target_event, F.col("payment_id")).alias("reversed_by"),
        )
        .filter(F.col("payment_id").isNotNull())
    )


def _stored_to_events(stored: DataFrame) -> DataFrame:
    entry = F.when(F.col("outcome") != _PENDING, F.struct(*_VALUE_COLUMNS)).alias(
        "entry"
    )
    return stored.select("payment_id", entry, "reversed_by")


def _classify_payments(events: DataFrame, report_date: date) -> DataFrame:
    """Return one row per ID with the first matching ``outcome``. One aggregation handles duplicates and reversals."""
    merged = events.groupBy("payment_id").agg(
        F.max("entry").alias("entry"), F.min("reversed_by").alias("reversed_by")
    )
    outcome = (
        F.when(F.col("entry").isNull(), _PENDING)
        .when(F.col("entry.reverses_id").isNotNull(), "reversal")
        .when(F.col("reversed_by").isNotNull(), "reversed")
        .when(is_blank(F.col("entry.application_no")), "no_account")
        .when(
            F.col("entry.paid_on").isNull() | (F.col("entry.paid_on") > report_date),
            "bad_date",
        )
        .when(finite_or_null(F.col("entry.amount")) > 0, ACCEPTED)
        .otherwise("bad_amount")
    )
    return merged.select(
        "payment_id", "entry.*", outcome.alias("outcome"), "reversed_by"
    )


def read_payments(
    spark: SparkSession, input_dir: str, report_date: date, since: date | None = None
) -> DataFrame:
    """Read accepted payments from the input ledger, optionally only those paid on or after ``since``."""
    ledger = read_table(spark, input_dir, PAYMENTS)
    if since:
        # Reversals apply regardless of their date.
        ledger = ledger.filter(
            (F.col("paid_on") >= since) | F.col("reverses_id").isNotNull()
        )
    accepted = _classify_payments(_extract_payment_events(ledger), report_date).filter(
        F.col("outcome") == ACCEPTED
    )
    return accepted.select(
        "payment_id", "application_no", "paid_on", "amount", "pay_mode"
    )


def _id_bucket() -> Column:
    return F.pmod(
        F.call_function("div", F.col("payment_id"), F.lit(IDS_PER_RANGE)),
        _NUM_ID_BUCKETS,
    )


def _open_ledger_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    outcome = F.col("outcome")
    partition_prefix = F.when(outcome.isin(ACCEPTED, _PENDING), outcome).otherwise(
        _EXCLUDED
    )
    schema = to_ddl(PAYMENTS.core | {"outcome": "string", "reversed_by": "bigint"})
    # Partitions are always overwritten in full, so the combine function is a no-op.
    return IncrementalTable(
        spark,
        f"{output_dir}/ledger",
        schema,
        lambda df: df,
        F.concat_ws("-", partition_prefix, _id_bucket()),
    )


def read_accepted_payments(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the accepted payments stored by ``load_payments``, pruning all other partitions."""
    table = _open_ledger_table(spark, output_dir)
    accepted = table.read(
        [partition for partition in table.sections if partition.startswith(ACCEPTED)]
    )
    return accepted.drop("reverses_id", "outcome", "reversed_by")


@job
def load_payments(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge new or changed payment files into the stored ledger, and return every entry with its outcome.

    A reversal permanently cancels its payment, regardless of arrival order. A future-dated payment is accepted
    once the report date reaches it. Only the affected ID ranges are rewritten.
    """
    table = _open_ledger_table(spark, resolve_output_dir(spark, output_dir))
    processed_files = table.notes.get("files", {})
    previous_report_date = table.notes.get("report_date", str(report_date))
    incoming_files = find_new_or_changed_files(
        spark, input_dir, PAYMENTS, processed_files
    )
    events = _extract_payment_events(
        read_files(spark, input_dir, PAYMENTS, incoming_files)
    )

    affected_ids = events.select("payment_id")
    start_date, end_date = sorted(
        [date.fromisoformat(previous_report_date), report_date]
    )
    if start_date < end_date:
        entries_to_reclassify = table.read().filter(
            (F.col("paid_on") > start_date) & (F.col("paid_on") <= end_date)
        )
        affected_ids = affected_ids.union(entries_to_reclassify.select("payment_id"))
    id_buckets = affected_ids.agg(F.collect_set(_id_bucket())).first()[0]
    if incoming_files or id_buckets:
        partitions = [
            f"{prefix}-{bucket}"
            for prefix in (ACCEPTED, _EXCLUDED, _PENDING)
            for bucket in id_buckets
        ]
        classified = _classify_payments(
            events.unionByName(_stored_to_events(table.read(partitions))), report_date
        )
        table.replace(
            "load",
            classified,
            partitions,
            files=processed_files | incoming_files,
            report_date=str(report_date),
        )

    entries = table.read().filter(F.col("outcome") != _PENDING).drop("reverses_id")
    return entries.withColumn(
        "reversed_by", F.when(F.col("outcome") == "reversed", F.col("reversed_by"))
    )
