"""Zone-level metrics, updated incrementally as contacts arrive."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.cycle import REPORT_DATE
from fieldreach.jobs import job
from fieldreach.operators.keyed import build_signed_changelog, sum_per_key
from fieldreach.plans.accounts.table import is_open, read_held_accounts
from fieldreach.plans.contacts.log import (
    is_call,
    is_call_or_visit,
    is_from_dialer,
    is_visit,
    filter_valid_times,
)
from fieldreach.plans.contacts.profile import with_coverage
from fieldreach.plans.reports.coverage import ZONE
from fieldreach.plans.reports.lines import MEASURES, build_report_from_aggregates
from fieldreach.sources.deliveries import fingerprint
from fieldreach.sources.schemas import (
    ALLOCATIONS,
    DELINQUENCY_BASE,
    LOAN_ACCOUNTS,
    to_ddl,
)
from fieldreach.sources.tables import read_table
from fieldreach.storage.running_table import IncrementalTable
from fieldreach.storage.scratch import checkpoint, resolve_output_dir
from fieldreach.streaming.contacts import stream_contacts
from fieldreach.streaming.counts import (
    CYCLE,
    count_by_day,
    select_count_inputs,
    open_counts_table,
)
from fieldreach.streaming.sinks import CATCH_UP, StreamConfig, process_batch_summaries

_ACTIVITY_SCHEMA = "contact_day date, zone_name string, calls bigint, dialer_calls bigint, visits bigint"


def _select_account_zones(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("application_no").alias("application_id"), "zone_name")


def _sum_by_day_and_zone(counts: DataFrame) -> DataFrame:
    return sum_per_key(counts, ["contact_day", "zone_name"])


def _count_by_account_and_day(contacts: DataFrame) -> DataFrame:
    return contacts.groupBy("application_id", "contact_day").agg(
        F.count_if(is_call()).alias("calls"),
        F.count_if(is_call() & is_from_dialer()).alias("dialer_calls"),
        F.count_if(is_visit()).alias("visits"),
    )


def daily_zone_activity(daily_counts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roll up daily account counts by day and zone. Unmatched accounts are grouped under a null zone.

    Even the busiest account has only one row per day, which limits join skew. The account base is first semi-joined to
    the batch's accounts; Spark broadcasts a small batch for that join, so the base is not shuffled.
    """
    zones = _select_account_zones(accounts).join(daily_counts, "application_id", "semi")
    return _sum_by_day_and_zone(
        daily_counts.join(zones, "application_id", "left").drop("application_id")
    )


def _open_activity_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    return IncrementalTable(
        spark,
        f"{output_dir}/live_zone_activity",
        _ACTIVITY_SCHEMA,
        _sum_by_day_and_zone,
    )


def read_live_zone_activity(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the activity counts committed so far by ``stream_daily_zone_activity``."""
    return _open_activity_table(spark, output_dir).read()


@job
def stream_daily_zone_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: StreamConfig = CATCH_UP,
) -> DataFrame:
    """Incrementally count calls, dialer calls and visits by event date and zone."""
    accounts = read_table(spark, input_dir, LOAN_ACCOUNTS)
    valid_contacts = filter_valid_times(
        stream_contacts(spark, input_dir, pace).filter(is_call_or_visit()),
        "contact_day",
    )
    contacts = valid_contacts.select(
        "application_id", "contact_day", "feedback_type", "disposition"
    )
    output_path = resolve_output_dir(spark, output_dir)
    table = _open_activity_table(spark, output_path)

    def merge_batch(daily_counts: DataFrame, batch_id: str) -> None:
        table.merge(
            batch_id, daily_zone_activity(daily_counts, accounts), pace.rewrite_every
        )

    process_batch_summaries(
        contacts, _count_by_account_and_day, merge_batch, table, pace
    )
    return table.read()


def _open_zone_measures_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    """Open the zone measures table: one row per zone and day, plus a null-day row with each zone's cycle totals."""
    schema = to_ddl(
        {
            "contact_day": "date",
            "zone_name": "string",
            **dict.fromkeys(MEASURES, "bigint"),
        }
    )
    return IncrementalTable(
        spark, f"{output_dir}/live_zone_report/tally", schema, _sum_by_day_and_zone
    )


def _compute_signed_measures(counts: DataFrame, sign: Column) -> DataFrame:
    """Compute measures from counts joined to a zone, multiplied by ``sign``. Coverage applies only to cycle rows."""
    measures = with_coverage(counts).withColumn("accounts", F.lit(0).cast("long"))
    return measures.select(
        "contact_day",
        "zone_name",
        *((sign * F.col(name)).alias(name) for name in MEASURES),
    )


def _compute_full_measures(accounts: DataFrame, counts: DataFrame) -> DataFrame:
    account_rows = accounts.select("zone_name", F.lit(1).alias("accounts"))
    measures = _compute_signed_measures(
        counts.join(accounts, "application_id"), F.lit(1)
    )
    return _sum_by_day_and_zone(
        measures.unionByName(account_rows, allowMissingColumns=True).fillna(0)
    )


def _compute_measure_deltas(
    accounts: DataFrame, cycle_counts: DataFrame, batch_counts: DataFrame
) -> DataFrame:
    """Compute a batch's deltas: the new measures of the affected open accounts minus their previous measures.

    Only coverage depends on previous state, and it applies only to cycle rows. The far more numerous daily rows
    are additive, so they skip the changelog and go straight to the zone join.
    """
    is_cycle = F.col("contact_day").isNull()
    cycle_rows = batch_counts.filter(is_cycle)
    daily_rows = batch_counts.filter(~is_cycle).withColumn("sign", F.lit(1))
    changelog = build_signed_changelog(cycle_counts, cycle_rows, ["application_id"])
    counts = sum_per_key(
        changelog, ["application_id", "contact_day", "sign"]
    ).unionByName(daily_rows)
    affected_accounts = accounts.join(cycle_rows, "application_id", "semi")
    return _sum_by_day_and_zone(
        _compute_signed_measures(
            counts.join(affected_accounts, "application_id"), F.col("sign")
        )
    )


def read_live_zone_report(
    spark: SparkSession, output_dir: str, report_date: date
) -> DataFrame:
    """Return the zone report for the given date, as of the last batch committed by ``stream_zone_coverage``."""
    day = F.col("contact_day")
    measures = (
        _open_zone_measures_table(spark, output_dir)
        .read()
        .filter(day.isNull() | (day == report_date - timedelta(days=1)))
    )
    return build_report_from_aggregates(measures, ZONE)


@job
def stream_zone_coverage(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
    pace: StreamConfig = CATCH_UP,
) -> DataFrame:
    """Incrementally update the main zone report by adding each contact batch's deltas to the stored measures.

    The set of open accounts is fixed at job start. If its source tables have changed, the measures are recomputed
    from the stored per-account counts. Neither a recompute nor a new report date rescans the contact log.
    """
    contacts = select_count_inputs(stream_contacts(spark, input_dir, pace))
    output_path = resolve_output_dir(spark, output_dir)
    counts = open_counts_table(spark, f"{output_path}/live_zone_report/counts")
    measures = _open_zone_measures_table(spark, output_path)
    source_fingerprint = fingerprint(
        spark, input_dir, LOAN_ACCOUNTS, DELINQUENCY_BASE, ALLOCATIONS
    )
    accounts = checkpoint(
        _select_account_zones(read_held_accounts(spark, input_dir).filter(is_open()))
    )
    if measures.notes.get("accounts") != source_fingerprint:
        measures.replace(
            "accounts",
            _compute_full_measures(accounts, counts.read()),
            accounts=source_fingerprint,
            start=len(measures.batches),
        )

    def merge_batch(batch_counts: DataFrame, batch_id: str) -> None:
        # Commit the measures first, while the counts still exclude this batch. A recompute from those counts also
        # excludes it, so the commit ID is scoped to the last recompute to let a replay reapply the batch.
        deltas = _compute_measure_deltas(accounts, counts.read([CYCLE]), batch_counts)
        measures.merge(
            f"{batch_id} after {measures.notes['start']}", deltas, pace.rewrite_every
        )
        counts.merge(batch_id, batch_counts, pace.rewrite_every)

    process_batch_summaries(contacts, count_by_day, merge_batch, counts, pace)
    return read_live_zone_report(spark, output_path, report_date)
