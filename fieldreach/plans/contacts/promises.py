"""Classify the outcome of every promise to pay (PTP)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.cycle import REPORT_DATE
from fieldreach.jobs import job
from fieldreach.plans.contacts.log import (
    NO_PROMISE_SENTINEL_DATE,
    read_contacts,
    filter_valid_times,
)
from fieldreach.sources.schemas import LOAN_ACCOUNTS
from fieldreach.sources.tables import read_table
from fieldreach.storage.scratch import checkpoint


def resolve_promise_outcomes(
    accounts: DataFrame, contacts: DataFrame, report_date: date
) -> DataFrame:
    """Return one row per promise, keyed by account, contact date and due date, with its ``outcome``.

    A promise is ``kept`` if the latest payment falls between its contact and due dates, ``renewed`` if a later day
    in that range has a promise with a later due date, ``open`` if it is not yet overdue, and otherwise ``broken``.

    Contacts are aggregated to promises first. Renewals are then derived from one last renewal date per account and
    due date, which avoids comparing promises pairwise on high-volume accounts.
    """
    contact_day = F.col("contact_day")
    due_date = F.col("ptp_day")
    promises = checkpoint(find_promises(contacts))
    outcome = (
        F.when(F.col("last_payment_date").between(contact_day, due_date), "kept")
        .when(F.col("last_renewal") > contact_day, "renewed")
        .when(due_date >= report_date, "open")
        .otherwise("broken")
    )
    due_dates = _get_due_dates(accounts, promises).hint("rebalance")
    enriched_promises = promises.join(due_dates, ["application_id", "ptp_day"])
    return enriched_promises.select(*promises.columns, outcome.alias("outcome"))


def find_promises(contacts: DataFrame) -> DataFrame:
    """Return one row per account, contact date and due date, with its count of distinct ``contacts``."""
    due_date = F.col("ptp_day")
    return (
        filter_valid_times(
            contacts.dropna(subset=["application_id", "ptp_date"]),
            "contact_day",
            "ptp_day",
        )
        .filter(
            (due_date >= F.col("contact_day")) & (due_date != NO_PROMISE_SENTINEL_DATE)
        )
        .groupBy("application_id", "contact_day", "ptp_day")
        .agg(F.count_distinct("contact_id").alias("contacts"))
    )


def _get_due_dates(accounts: DataFrame, promises: DataFrame) -> DataFrame:
    """Return each known account's due dates with ``last_payment_date`` and ``last_renewal``.

    ``last_renewal`` is the latest contact date, on or before the due date, on which a later due date was promised.
    """
    due_date = F.col("ptp_day")
    daily = promises.groupBy("application_id", "contact_day").agg(
        F.max(due_date).alias("furthest")
    )
    histories = daily.groupBy("application_id").agg(
        F.collect_list(F.struct("contact_day", "furthest")).alias("days")
    )
    payments = accounts.select(
        F.col("application_no").alias("application_id"), "last_payment_date"
    )
    renewals = F.filter(
        "days", lambda day: (day.contact_day <= due_date) & (day.furthest > due_date)
    )
    return (
        promises.select("application_id", due_date)
        .distinct()
        .join(histories.join(payments, "application_id"), "application_id")
        .select(
            "application_id",
            due_date,
            "last_payment_date",
            F.array_max(renewals["contact_day"]).alias("last_renewal"),
        )
    )


@job
def ptp_outcomes(
    spark: SparkSession, input_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Classify every promise to pay, not only the latest, as kept, renewed, open or broken."""
    accounts = read_table(spark, input_dir, LOAN_ACCOUNTS, "last_payment_date")
    return resolve_promise_outcomes(
        accounts, read_contacts(spark, input_dir), report_date
    )
