"""Daily activity metrics per agent."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldreach.jobs import job
from fieldreach.operators.keyed import first_per_key
from fieldreach.plans.contacts.log import (
    is_call,
    is_call_or_visit,
    is_visit,
    read_contacts,
    filter_valid_times,
)
from fieldreach.sources.schemas import ALLOCATIONS
from fieldreach.sources.tables import read_table


def aggregate_daily_agent_activity(
    contacts: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Count calls, visits and contacted accounts per agent and day, with a rolling 7-day contact total.

    ``own_accounts`` counts the contacted accounts that are allocated to the agent.
    """
    account_activity = (
        filter_valid_times(
            contacts.filter(is_call_or_visit() & F.col("agent_emp_id").isNotNull()),
            "contact_day",
        )
        .groupBy("agent_emp_id", "contact_day", "application_id")
        .agg(
            F.count_if(is_call()).alias("calls"), F.count_if(is_visit()).alias("visits")
        )
    )
    account_owners = first_per_key(allocations, "application_no").select(
        F.col("application_no").alias("application_id"),
        F.col("officer_emp_id").alias("agent_emp_id"),
        F.lit(True).alias("is_own"),
    )
    # Including the agent in the join key avoids skew from accounts that many agents call.
    daily_activity = (
        account_activity.join(
            account_owners, ["application_id", "agent_emp_id"], "left"
        )
        .groupBy("agent_emp_id", "contact_day")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("visits").alias("visits"),
            F.count("application_id").alias("accounts"),
            F.count("is_own").alias("own_accounts"),
        )
    )
    window_7d = (
        Window.partitionBy("agent_emp_id")
        .orderBy(F.unix_date("contact_day"))
        .rangeBetween(-6, 0)
    )
    return daily_activity.withColumn(
        "contacts_7d", F.sum(F.col("calls") + F.col("visits")).over(window_7d)
    )


@job
def agent_daily_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each agent's daily calls, visits, contacted accounts (total and own) and rolling 7-day contacts."""
    return aggregate_daily_agent_activity(
        read_contacts(spark, input_dir, "agent_emp_id"),
        read_table(spark, input_dir, ALLOCATIONS),
    )
