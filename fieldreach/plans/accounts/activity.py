"""Contact activity per account: coverage, intensity, latest feedback and the current promise to pay."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach import labels
from fieldreach.cycle import REPORT_DATE
from fieldreach.jobs import job
from fieldreach.plans.accounts.status import base_status
from fieldreach.plans.contacts.log import NO_PROMISE_SENTINEL_DATE, read_contacts
from fieldreach.plans.contacts.profile import (
    CYCLE_COUNTS,
    PREVIOUS_DAY_COUNTS,
    profile_contacts,
    with_coverage,
)
from fieldreach.sources.schemas import LOAN_ACCOUNTS
from fieldreach.sources.tables import read_table


def ptp_type(report_date: date) -> Column:
    """Classify the promise to pay by comparing ``ptp_date`` with the report date.

    Intentionally uses the base status: an account that is caught up only according to the delinquency base
    keeps its classification, so broken promises stay visible.
    """
    ptp_date = F.col("ptp_date")
    return (
        F.when(
            (base_status() == labels.PAID) | (ptp_date == NO_PROMISE_SENTINEL_DATE),
            labels.NO_PTP,
        )
        .when(ptp_date < report_date, labels.BROKEN_PTP)
        .when(ptp_date == report_date, labels.TODAYS_PTP)
        .when(ptp_date > report_date, labels.FUTURE_PTP)
        .otherwise(labels.NO_PTP)
    )


def with_activity(
    accounts: DataFrame, contacts: DataFrame, report_date: date
) -> DataFrame:
    """Add the account's contact profile, coverage flags and ``ptp_type``. Counts are 0 for uncontacted accounts."""
    profiles = profile_contacts(contacts, report_date).withColumnRenamed(
        "application_id", "application_no"
    )
    defaults = dict.fromkeys(CYCLE_COUNTS + PREVIOUS_DAY_COUNTS, 0) | {
        "disposition": labels.NO_FEEDBACK
    }
    enriched = accounts.join(profiles, "application_no", "left").fillna(defaults)
    return with_coverage(enriched).withColumn("ptp_type", ptp_type(report_date))


def _read_activity(
    spark: SparkSession, input_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    accounts = read_table(spark, input_dir, LOAN_ACCOUNTS)
    return with_activity(accounts, read_contacts(spark, input_dir), report_date)


@job
def contact_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return whether each account was called or visited, and how often."""
    return _read_activity(spark, input_dir).select(
        "application_no",
        "call_coverage",
        "visit_coverage",
        "total_coverage",
        "call_intensity",
        "visit_intensity",
        "total_intensity",
    )


@job
def dialer_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each account's dialer attempts and connections."""
    return _read_activity(spark, input_dir).select(
        "application_no", "dialer_coverage", "dialer_contact", "dialer_intensity"
    )


@job
def ftd_counts(
    spark: SparkSession, input_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count each account's dialer calls, calls and visits on the day before the report date."""
    return _read_activity(spark, input_dir, report_date).select(
        "application_no", *PREVIOUS_DAY_COUNTS
    )


@job
def latest_disposition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each account's latest agent disposition, ignoring the dialer's automatic outcomes."""
    return _read_activity(spark, input_dir).select(
        "application_no", "disposition", F.col("feedback_id").alias("contact_id")
    )


@job
def ptp_classes(
    spark: SparkSession, input_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Classify each account's current promise to pay as future, due today or broken."""
    return _read_activity(spark, input_dir, report_date).select(
        "application_no", "ptp_date", "ptp_type"
    )
