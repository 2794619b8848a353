"""Measure how late-arriving and duplicate log entries affect the reported counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.functions.dates import utc_day
from fieldreach.jobs import job
from fieldreach.plans.contacts.log import (
    is_call,
    is_call_or_visit,
    read_contacts,
    filter_valid_times,
)
from fieldreach.plans.contacts.profile import aggregate_by_account


def summarize_late_arrivals(contacts: DataFrame) -> DataFrame:
    """Count on-time and late-arriving entries per day and channel.

    ``accounts_missed`` counts the accounts that appeared uncontacted that day because all their entries arrived late.
    """
    delay = F.datediff(utc_day(F.col("received_at")), "contact_day")
    account_days = (
        filter_valid_times(
            contacts.filter(is_call_or_visit() & F.col("application_id").isNotNull()),
            "contact_day",
        )
        .groupBy("contact_day", "feedback_type", "application_id")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(delay > 0).alias("late"),
            F.max(delay).alias("delay"),
        )
    )
    return account_days.groupBy("contact_day", "feedback_type").agg(
        F.sum("entries").alias("final_count"),
        F.sum(F.col("entries") - F.col("late")).alias("on_time_count"),
        F.sum("late").alias("late_count"),
        F.count_if(F.col("late") == F.col("entries")).alias("accounts_missed"),
        F.greatest(F.max("delay"), F.lit(0)).alias("max_days_late"),
    )


def _contact_dedup_key() -> list[Column | str]:
    """Return the deduplication key for an account's calls and visits: the channel plus these raw columns.

    Nearly every log row is shuffled on this key, so it is kept small: the channel is a boolean, and the
    low-cardinality strings are adjacent at the end so that they compress together in the shuffle.
    """
    return [
        "agent_emp_id",
        "contact_time",
        is_call().alias("is_call"),
        "disposition",
        "contact_date",
    ]


def find_duplicate_contacts(contact_log: DataFrame) -> DataFrame:
    """Find accounts with duplicate contacts, either resent with the same id or entered under different ids.

    Rows with the same id are copies, so each id maps to one contact and a single pass can count rows, ids and contacts.
    """
    per_contact = (
        contact_log.filter(is_call_or_visit())
        .groupBy("application_id", *_contact_dedup_key())
        .agg(F.count("*").alias("rows"), F.count_distinct("contact_id").alias("ids"))
    )
    row_count = F.sum("rows")
    id_count = F.sum("ids")
    contact_count = F.count("*")
    return aggregate_by_account(
        per_contact,
        row_count.alias("logged_rows"),
        contact_count.alias("true_contacts"),
        (row_count - id_count).alias("resent_rows"),
        (id_count - contact_count).alias("double_entries"),
    ).filter(F.col("logged_rows") > F.col("true_contacts"))


@job
def late_contact_restatement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how much each day's call and visit counts were understated because of late-arriving entries."""
    return summarize_late_arrivals(read_contacts(spark, input_dir, "received_at"))


@job
def repeated_contacts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the accounts whose intensity is inflated by resent rows and double entries."""
    return find_duplicate_contacts(read_contacts(spark, input_dir, "agent_emp_id"))
