"""Officer rankings, prioritized worklists and unassigned accounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldreach import labels
from fieldreach.cycle import REPORT_DATE
from fieldreach.jobs import job
from fieldreach.operators.keyed import left_join_lookup
from fieldreach.plans.accounts.table import (
    is_open,
    read_held_accounts,
    read_open_accounts,
)
from fieldreach.sources.schemas import STAFF_ROSTER
from fieldreach.sources.tables import read_table
from fieldreach.storage.scratch import checkpoint

WORKLIST_LENGTH = 5


def rank_officers(accounts: DataFrame) -> DataFrame:
    """Rank officers within each zone by visit rate, then by account count.

    Zones can be heavily skewed, so this avoids sorting a zone's officers in a single task. Officers with equal
    account and visited counts tie, so the window runs over the much smaller set of distinct count pairs.
    """
    officers = checkpoint(
        accounts.dropna(subset=["zone_name", "officer_emp_id"])
        .groupBy("zone_name", "officer_emp_id")
        .agg(F.count("*").alias("accounts"), F.sum("visit_coverage").alias("visited"))
    )
    rank_keys = ["zone_name", "accounts", "visited"]
    num_accounts = F.col("accounts")
    num_visited = F.col("visited")
    num_officers = F.col("count")
    zone_window = Window.partitionBy("zone_name")
    rank_window = zone_window.orderBy(
        (num_visited / num_accounts).desc(), num_accounts.desc()
    )
    ranks = (
        officers.groupBy(*rank_keys)
        .count()
        .select(
            *rank_keys,
            (num_visited / num_accounts).alias("visit_rate"),
            (
                F.sum(num_visited * num_officers).over(zone_window)
                / F.sum(num_accounts * num_officers).over(zone_window)
            ).alias("zone_visit_rate"),
            (F.sum(num_officers).over(rank_window) - num_officers + 1).alias(
                "zone_rank"
            ),
        )
    )
    return officers.join(ranks, rank_keys).select(
        *officers.columns, "visit_rate", "zone_visit_rate", "zone_rank"
    )


def build_worklists(accounts: DataFrame, length: int = WORKLIST_LENGTH) -> DataFrame:
    """Return each officer's largest accounts with a broken promise or at most one contact, tagged with the reason.

    Spark applies the limit in each task before the shuffle, so a large portfolio is never shuffled in full.
    """
    reason = (
        F.when(F.col("ptp_type") == labels.BROKEN_PTP, "broken_promise")
        .when(F.col("total_intensity") == 0, "no_contact")
        .when(F.col("total_intensity") == 1, "one_contact")
    )
    principal = F.when(~F.isnan("opening_pos"), F.col("opening_pos"))
    priority_window = Window.partitionBy("officer_emp_id").orderBy(
        principal.desc_nulls_last(), "application_no"
    )
    return (
        accounts.withColumn("reason", reason)
        .dropna(subset=["officer_emp_id", "reason"])
        .withColumn("priority_no", F.row_number().over(priority_window))
        .filter(F.col("priority_no") <= length)
        .select(
            "officer_emp_id",
            "priority_no",
            "application_no",
            "customer_name",
            "opening_pos",
            "reason",
        )
    )


def find_unassigned_accounts(accounts: DataFrame, roster: DataFrame) -> DataFrame:
    """Return accounts whose officer is null or missing from the roster, with a ``reason`` column."""
    staff = roster.select(
        F.col("employee_id").alias("officer_emp_id"), F.lit(True).alias("on_roster")
    ).distinct()
    reason = F.when(F.col("officer_emp_id").isNull(), "no_officer").otherwise(
        "officer_not_on_roster"
    )
    return (
        left_join_lookup(accounts, staff, "officer_emp_id")
        .filter(F.col("on_roster").isNull())
        .select(
            "application_no",
            "zone_name",
            "cluster_name",
            "officer_emp_id",
            "opening_pos",
            reason.alias("reason"),
        )
    )


@job
def officer_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank officers within their zone by the visit rate of their open accounts."""
    return rank_officers(read_open_accounts(spark, input_dir))


@job
def officer_worklist(
    spark: SparkSession, input_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """List each officer's five largest open accounts with a broken promise to pay or at most one contact."""
    return build_worklists(read_open_accounts(spark, input_dir, report_date))


@job
def unattended_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List open accounts that are marked as field-held but have no officer on the roster and need reallocation."""
    accounts = read_held_accounts(spark, input_dir).filter(is_open())
    return find_unassigned_accounts(
        accounts, read_table(spark, input_dir, STAFF_ROSTER)
    )
