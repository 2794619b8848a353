"""Detect bursts of repeated calls to one account, which raise intensity without adding coverage.

A session window would require a watermark and would shuffle all calls of the busiest account into one task.
Instead, calls are pre-aggregated into time slots as long as the session gap. Calls in one slot always belong to the
same session, so a session is a run of slots, and a late call that falls between two runs can merge them.

Slots and runs are both partitioned by day. Each batch computes the runs of the affected accounts and days, before and
after adding its calls, and stores the delta. Only bursts and runs near midnight are stored, and only the latter are
sessionized again on read.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldreach.functions.dates import utc_day
from fieldreach.jobs import job
from fieldreach.operators.keyed import build_signed_changelog, sum_per_key
from fieldreach.plans.contacts.log import is_call, is_connected, filter_valid_times
from fieldreach.sources.schemas import to_ddl
from fieldreach.storage.running_table import IncrementalTable
from fieldreach.storage.scratch import resolve_output_dir
from fieldreach.streaming.contacts import stream_contacts
from fieldreach.streaming.sinks import CATCH_UP, StreamConfig, process_batch_summaries

# The gap must divide a day evenly so that no slot crosses midnight.
BURST_GAP = timedelta(minutes=30)
MIN_BURST_CALLS = 3

_SPAN_COLUMNS = {
    "application_id": "string",
    "first_ts": "timestamp",
    "last_ts": "timestamp",
    "calls": "bigint",
    "connected": "bigint",
}


def _merge_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
    return spans.groupBy("application_id", *group_cols).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("calls").alias("calls"),
        F.sum("connected").alias("connected"),
    )


def _merge_spans_by_slot(spans: DataFrame) -> DataFrame:
    return _merge_spans(spans, "day", "slot")


def _apply_run_retractions(runs: DataFrame) -> DataFrame:
    """Drop retracted runs. A run that was extended or merged with another is retracted by a copy with ``sign`` -1."""
    return sum_per_key(runs, ["day", *_SPAN_COLUMNS]).filter(F.col("sign") != 0)


def _is_near_midnight() -> Column:
    return utc_day(F.col("first_ts") - BURST_GAP) != utc_day(
        F.col("last_ts") + BURST_GAP
    )


def calls_as_spans(contacts: DataFrame) -> DataFrame:
    """Convert each call to a single-call span, tagged with its ``day`` and time ``slot``."""
    calls = filter_valid_times(
        contacts.filter(is_call() & F.col("application_id").isNotNull()), "contact_ts"
    )
    return calls.select(
        "application_id",
        utc_day(F.col("contact_ts")).alias("day"),
        F.floor(F.unix_seconds("contact_ts") / BURST_GAP.total_seconds()).alias("slot"),
        F.col("contact_ts").alias("first_ts"),
        F.col("contact_ts").alias("last_ts"),
        F.lit(1).alias("calls"),
        F.when(is_connected(), 1).otherwise(0).alias("connected"),
    )


def sessionize_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Merge each account's spans that overlap or are at most ``BURST_GAP`` apart."""
    window = Window.partitionBy("application_id", *group_cols).orderBy("first_ts")
    max_previous_ts = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "breaks", F.col("first_ts") > max_previous_ts + BURST_GAP
    )
    return _merge_spans(
        flagged.withColumn("run", F.count_if("breaks").over(window)), *group_cols, "run"
    ).drop("run")


def _compute_run_deltas(stored_slots: DataFrame, new_slots: DataFrame) -> DataFrame:
    runs = sessionize_spans(
        build_signed_changelog(stored_slots, new_slots, ["application_id", "day"]),
        "day",
        "sign",
    )
    return _apply_run_retractions(
        runs.filter((F.col("calls") >= MIN_BURST_CALLS) | _is_near_midnight())
    )


def _open_slots_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    schema = to_ddl(_SPAN_COLUMNS | {"day": "date", "slot": "bigint"})
    return IncrementalTable(
        spark,
        f"{output_dir}/live_call_slots",
        schema,
        _merge_spans_by_slot,
        F.col("day").cast("string"),
    )


def _open_runs_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    schema = to_ddl(_SPAN_COLUMNS | {"day": "date", "sign": "bigint"})
    return IncrementalTable(
        spark,
        f"{output_dir}/live_call_runs",
        schema,
        _apply_run_retractions,
        F.col("day").cast("string"),
    )


def read_live_bursts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the bursts among the calls that ``stream_call_bursts`` has processed so far."""
    runs = _open_runs_table(spark, output_dir).read().select(*_SPAN_COLUMNS)
    midnight_runs = sessionize_spans(runs.filter(_is_near_midnight()))
    return (
        runs.filter(~_is_near_midnight())
        .unionByName(midnight_runs)
        .filter(F.col("calls") >= MIN_BURST_CALLS)
    )


@job
def stream_call_bursts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: StreamConfig = CATCH_UP,
) -> DataFrame:
    """Detect runs of three or more calls on an account, each within 30 minutes of the previous call."""
    spans = calls_as_spans(stream_contacts(spark, input_dir, pace))
    output_path = resolve_output_dir(spark, output_dir)
    slots_table = _open_slots_table(spark, output_path)
    runs_table = _open_runs_table(spark, output_path)

    def merge_batch(new_slots: DataFrame, batch_id: str) -> None:
        days = new_slots.agg(F.collect_set(F.col("day").cast("string"))).first()[0]
        # Commit the runs first: if the job fails between commits, the slots they were computed from are unchanged.
        runs_table.merge(
            batch_id,
            _compute_run_deltas(slots_table.read(days), new_slots),
            pace.rewrite_every,
        )
        slots_table.merge(batch_id, new_slots, pace.rewrite_every)

    process_batch_summaries(spans, _merge_spans_by_slot, merge_batch, slots_table, pace)
    return read_live_bursts(spark, output_path)
