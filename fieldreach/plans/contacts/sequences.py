"""Per-account contact sequences: gaps between contacts and disposition transitions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldreach.cycle import REPORT_DATE
from fieldreach.functions.dates import SECONDS_PER_HOUR
from fieldreach.jobs import job
from fieldreach.operators.ordering import with_previous_row
from fieldreach.plans.contacts.log import (
    is_call_or_visit,
    is_from_dialer,
    read_contacts,
    filter_valid_times,
)
from fieldreach.sources.schemas import LOAN_ACCOUNTS
from fieldreach.sources.tables import read_table


def measure_gaps(
    accounts: DataFrame, contacts: DataFrame, report_date: date
) -> DataFrame:
    """Compute each account's contact days, longest gap and longest streak up to the report date.

    Rows are deduplicated by account and day first, so each window partition is bounded by the number of days.
    """
    contact_days = (
        filter_valid_times(contacts.filter(is_call_or_visit()), "contact_day")
        .filter(F.col("contact_day") <= report_date)
        .select(F.col("application_id").alias("application_no"), "contact_day")
        .distinct()
    )
    account_window = Window.partitionBy("application_no").orderBy("contact_day")
    starts_streak = ~F.col("gap").eqNullSafe(1)
    per_account = (
        contact_days.withColumn(
            "gap", F.datediff("contact_day", F.lag("contact_day").over(account_window))
        )
        .withColumn(
            "streak_start",
            F.max(F.when(starts_streak, F.col("contact_day"))).over(account_window),
        )
        .groupBy("application_no")
        .agg(
            F.count("*").alias("days_contacted"),
            F.min("contact_day").alias("first_day"),
            F.max("contact_day").alias("last_day"),
            F.datediff(F.lit(report_date), F.max("contact_day")).alias(
                "days_since_last"
            ),
            F.max("gap").alias("longest_gap"),
            F.max(F.datediff("contact_day", "streak_start") + 1).alias(
                "longest_streak"
            ),
        )
    )
    return (
        accounts.select("application_no")
        .join(per_account, "application_no", "left")
        .fillna(0, ["days_contacted", "longest_streak"])
    )


def count_transitions(contacts: DataFrame) -> DataFrame:
    """Count transitions between an account's consecutive agent dispositions, with the mean hours between them."""
    feedback = (
        filter_valid_times(
            contacts.filter(~is_from_dialer()).dropna(
                subset=["application_id", "disposition"]
            ),
            "contact_ts",
        )
        .select(
            "application_id",
            F.unix_seconds("contact_ts").alias("second"),
            "contact_id",
            "disposition",
        )
        .distinct()
    )
    transitions = (
        with_previous_row(feedback, "application_id", ["second", "contact_id"])
        .filter(F.col("previous").isNotNull())
        .groupBy(
            F.col("previous.disposition").alias("from_disposition"),
            F.col("disposition").alias("to_disposition"),
        )
        .agg(
            F.count("*").alias("transitions"),
            (
                F.avg(F.col("second") - F.col("previous.second")) / SECONDS_PER_HOUR
            ).alias("mean_hours"),
        )
    )
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_disposition")
    )
    return transitions.select(
        "from_disposition",
        "to_disposition",
        "transitions",
        share.alias("transition_share"),
        "mean_hours",
    )


@job
def contact_gaps(
    spark: SparkSession, input_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Report each account's contact days, longest gap, longest streak and days since the last contact."""
    return measure_gaps(
        read_table(spark, input_dir, LOAN_ACCOUNTS),
        read_contacts(spark, input_dir),
        report_date,
    )


@job
def disposition_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the frequency and mean duration of transitions between agent dispositions on the same account."""
    return count_transitions(read_contacts(spark, input_dir))
