"""Aggregate the contact log to one row per account.

One aggregation computes everything the reports need from the log, so the largest table is scanned once.
Partial aggregation handles skew: even an account with a third of all contacts shuffles only one row per task.
"""

from datetime import date, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.functions.dates import parse_day
from fieldreach.functions.text import title_case
from fieldreach.jobs import job
from fieldreach.plans.contacts.log import (
    is_call,
    is_connected,
    is_from_dialer,
    is_visit,
    newest,
    read_contacts,
)

CYCLE_COUNTS = (
    "call_intensity",
    "visit_intensity",
    "dialer_contact",
    "dialer_intensity",
)
PREVIOUS_DAY_COUNTS = ("click_to_ftd_calls", "total_ftd_calls", "ftd_visits")


def aggregate_by_account(contacts: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate contacts by ``application_id``, excluding null keys."""
    return (
        contacts.filter(F.col("application_id").isNotNull())
        .groupBy("application_id")
        .agg(*aggregates)
    )


@cache
def cycle_counts() -> tuple[Column, ...]:
    """Return aggregates counting calls, visits, dialer connections and dialer attempts, including duplicate rows."""
    return (
        F.count_if(is_call()).alias("call_intensity"),
        F.count_if(is_visit()).alias("visit_intensity"),
        F.count_if(is_connected()).alias("dialer_contact"),
        F.count_if(is_from_dialer()).alias("dialer_intensity"),
    )


def day_counts(day_filter: Column) -> tuple[Column, ...]:
    """Return aggregates counting the dialer calls, total calls and visits that match ``day_filter``."""
    return (
        F.count_if(day_filter & is_call() & is_from_dialer()).alias(
            "click_to_ftd_calls"
        ),
        F.count_if(day_filter & is_call()).alias("total_ftd_calls"),
        F.count_if(day_filter & is_visit()).alias("ftd_visits"),
    )


@cache
def _previous_day_counts() -> tuple[Column, ...]:
    return day_counts(F.col("on_previous_day"))


def count_contacts(
    contacts: DataFrame, report_date: date, *extra_aggregates: Column
) -> DataFrame:
    """Count each account's contacts for the cycle and "for the day" (FTD), the day before the report date.

    ``extra_aggregates`` are computed in the same pass.
    """
    ftd_date = report_date - timedelta(days=1)
    # Every supported format contains the two-digit day, so checking for it first skips parsing for most rows.
    is_ftd = F.col("contact_date").contains(f"{ftd_date.day:02d}") & (
        F.col("contact_day") == ftd_date
    )
    flagged_contacts = contacts.withColumn("on_previous_day", is_ftd)
    return aggregate_by_account(
        flagged_contacts, *cycle_counts(), *_previous_day_counts(), *extra_aggregates
    )


@cache
def _coverage_columns() -> dict[str, Column]:
    total = F.col("call_intensity") + F.col("visit_intensity")
    return {
        "total_intensity": total,
        "call_coverage": (F.col("call_intensity") > 0).cast("int"),
        "visit_coverage": (F.col("visit_intensity") > 0).cast("int"),
        "total_coverage": (total > 0).cast("int"),
        "dialer_coverage": (F.col("dialer_intensity") > 0).cast("int"),
    }


def with_coverage(counts: DataFrame) -> DataFrame:
    """Add ``total_intensity`` and the 0/1 coverage flags that indicate at least one contact."""
    return counts.withColumns(_coverage_columns())


@cache
def _clean_name_and_promise() -> tuple[Column, Column]:
    """Normalize the name and promise date in the aggregated ``contact`` struct, so it runs only once per account."""
    return title_case(F.col("contact.customer_name")), parse_day(
        F.col("contact.ptp_date")
    )


def profile_contacts(contacts: DataFrame, report_date: date) -> DataFrame:
    """Return each account's counts, the name and promise date on its latest contact, and its latest agent feedback."""
    customer_name, promise_date = _clean_name_and_promise()
    return count_contacts(
        contacts,
        report_date,
        newest("customer_name", "ptp_date").alias("contact"),
        newest("disposition", "contact_id", where=~is_from_dialer()).alias("feedback"),
    ).select(
        "application_id",
        *CYCLE_COUNTS,
        *PREVIOUS_DAY_COUNTS,
        customer_name.alias("customer_name"),
        promise_date.alias("ptp_date"),
        "feedback.disposition",
        F.col("feedback.contact_id").alias("feedback_id"),
    )


@job
def latest_contact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each logged account's latest contact, the source of its customer name and current promise to pay."""
    customer_name, promise_date = _clean_name_and_promise()
    contact = newest("contact_id", "customer_name", "feedback_type", "ptp_date")
    return aggregate_by_account(
        read_contacts(spark, input_dir), contact.alias("contact")
    ).select(
        "application_id",
        "contact.contact_id",
        "contact.contact_day",
        customer_name.alias("customer_name"),
        "contact.feedback_type",
        promise_date.alias("ptp_day"),
    )
