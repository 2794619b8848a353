"""Streaming jobs that maintain each account's contact profile and latest feedback."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldreach import labels
from fieldreach.cycle import REPORT_DATE
from fieldreach.jobs import job
from fieldreach.plans.contacts.log import is_from_dialer, newest, with_parsed_times
from fieldreach.plans.contacts.profile import (
    PREVIOUS_DAY_COUNTS,
    aggregate_by_account,
    with_coverage,
)
from fieldreach.sources.schemas import CONTACT_LOG
from fieldreach.sources.tables import stream_table
from fieldreach.storage.running_table import IncrementalTable
from fieldreach.storage.scratch import resolve_output_dir
from fieldreach.streaming.counts import (
    count_by_day,
    select_count_inputs,
    read_counts_as_of,
    open_counts_table,
)
from fieldreach.streaming.sinks import (
    CATCH_UP,
    StreamConfig,
    MaterializedAggregate,
    merge_summaries,
)


def stream_contacts(
    spark: SparkSession, input_dir: str, pace: StreamConfig, *extra_cols: str
) -> DataFrame:
    """Read the contact log as a stream and parse its date and time columns."""
    return with_parsed_times(
        stream_table(
            spark,
            input_dir,
            CONTACT_LOG,
            *extra_cols,
            files_per_batch=pace.files_per_batch,
        )
    )


def _open_profiles_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    return open_counts_table(spark, f"{output_dir}/live_contact_profile")


def read_live_profiles(
    spark: SparkSession, output_dir: str, report_date: date
) -> DataFrame:
    """Read the profiles committed so far by ``stream_contact_profile``, for the given report date."""
    return with_coverage(
        read_counts_as_of(_open_profiles_table(spark, output_dir), report_date)
    ).select(
        "application_id",
        "call_intensity",
        "visit_intensity",
        "total_coverage",
        "dialer_contact",
        "dialer_intensity",
        *PREVIOUS_DAY_COUNTS,
    )


@job
def stream_contact_profile(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
    pace: StreamConfig = CATCH_UP,
) -> DataFrame:
    """Incrementally update each account's coverage, intensity, dialer and previous-day counts.

    Counts are stored for every day, so the report date only selects which of them are returned.
    """
    contacts = select_count_inputs(stream_contacts(spark, input_dir, pace))
    output_path = resolve_output_dir(spark, output_dir)
    merge_summaries(
        contacts, count_by_day, _open_profiles_table(spark, output_path), pace
    )
    return read_live_profiles(spark, output_path, report_date)


def _open_feedback_table(spark: SparkSession, output_dir: str) -> MaterializedAggregate:
    columns = {
        "application_id": "string",
        "contact_id": "bigint",
        "contact_day": "date",
        "disposition": "string",
    }
    return MaterializedAggregate(
        spark, f"{output_dir}/live_disposition", columns, key="application_id"
    )


def read_live_feedback(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the feedback committed so far by ``stream_latest_disposition``."""
    return _open_feedback_table(spark, output_dir).read()


@job
def stream_latest_disposition(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: StreamConfig = CATCH_UP,
) -> DataFrame:
    """Maintain the latest agent feedback for each account, even when entries arrive out of order."""
    feedback = stream_contacts(spark, input_dir, pace).filter(~is_from_dialer())
    latest_feedback = (
        aggregate_by_account(
            feedback, newest("contact_id", "disposition").alias("latest")
        )
        .select(
            "application_id",
            "latest.contact_id",
            "latest.contact_day",
            "latest.disposition",
        )
        .fillna({"disposition": labels.NO_FEEDBACK})
    )
    output_path = resolve_output_dir(spark, output_dir)
    _open_feedback_table(spark, output_path).follow(latest_feedback, pace)
    return read_live_feedback(spark, output_path)
