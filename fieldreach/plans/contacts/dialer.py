"""Dialer connect rates and missed call follow-ups."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach import labels
from fieldreach.functions.dates import SECONDS_PER_HOUR
from fieldreach.jobs import job
from fieldreach.operators.asof import find_next_events
from fieldreach.plans.contacts.log import (
    is_connected,
    is_from_dialer,
    is_visit,
    read_contacts,
    filter_valid_times,
)

FOLLOWUP_WITHIN = timedelta(hours=72)


def compute_connect_rates(contacts: DataFrame) -> DataFrame:
    """Aggregate dialer attempts and connections by weekday (Monday is 1) and hour."""
    return (
        filter_valid_times(
            contacts.filter(is_from_dialer()), "contact_day", "contact_second"
        )
        .groupBy(
            (F.weekday("contact_day") + 1).alias("weekday_no"),
            F.floor(F.col("contact_second") / SECONDS_PER_HOUR)
            .cast("int")
            .alias("hour_no"),
        )
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_connected()).alias("connected"),
            (F.count_if(is_connected()) / F.count("*")).alias("connect_rate"),
            F.count_distinct(F.when(is_connected(), F.col("application_id"))).alias(
                "accounts_reached"
            ),
        )
    )


def find_missed_call_followups(
    contacts: DataFrame, within: timedelta = FOLLOWUP_WITHIN
) -> DataFrame:
    """Match each missed attempt to the account's next visit or connected call within the time limit, if any."""
    valid_contacts = filter_valid_times(
        contacts.filter(F.col("application_id").isNotNull()), "contact_ts"
    )
    return find_next_events(
        valid_contacts.withColumn("second", F.unix_seconds("contact_ts")),
        is_start=F.col("disposition") == labels.MISSED,
        is_event=is_visit() | is_connected(),
        key="application_id",
        second="second",
        row_id="contact_id",
        horizon=int(within.total_seconds()),
    ).select(
        "contact_id",
        "application_id",
        F.timestamp_seconds("second").alias("missed_ts"),
        F.col("next_event.contact_id").alias("followup_id"),
        (F.col("next_event.second") - F.col("second")).alias("wait_seconds"),
    )


@job
def dialer_connect_by_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return dialer connect rates by weekday and hour."""
    return compute_connect_rates(read_contacts(spark, input_dir))


@job
def missed_call_followup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each missed dialer attempt with the next visit or connected call within three days, if any."""
    return find_missed_call_followups(read_contacts(spark, input_dir))
