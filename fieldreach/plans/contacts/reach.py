"""Sketch-based approximate metrics over the contact log, for when a full shuffle by account is too expensive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldreach.jobs import job
from fieldreach.operators.frequent import find_frequent_keys
from fieldreach.plans.contacts.log import (
    is_call_or_visit,
    read_contacts,
    filter_valid_times,
)

ANY_CHANNEL = "Any"
# An account is over-contacted if its share of all calls and visits exceeds 1 / OVERCONTACTED_ONE_IN.
OVERCONTACTED_ONE_IN = 10_000

# 2**14 registers give a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def estimate_reach(contacts: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct account counts per channel.

    Each task shuffles only one HyperLogLog sketch per day and channel; all other metrics come from their unions.
    """
    daily_sketches = (
        filter_valid_times(
            contacts.filter(is_call_or_visit() & F.col("application_id").isNotNull()),
            "contact_day",
        )
        .groupBy("contact_day", "feedback_type")
        # Hash first, because the sketch ignores empty strings.
        .agg(
            F.hll_sketch_agg(F.xxhash64("application_id"), _HLL_LG_CONFIG_K).alias(
                "sketch"
            )
        )
        .withColumn("channel", F.explode(F.array("feedback_type", F.lit(ANY_CHANNEL))))
        .groupBy("contact_day", "channel")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("channel").orderBy("contact_day")
    )
    return daily_sketches.select(
        "contact_day",
        "channel",
        F.hll_sketch_estimate("sketch").alias("day_accounts"),
        F.hll_sketch_estimate(cumulative_sketch).alias("accounts_to_date"),
    )


def find_overcontacted(
    contact_log: DataFrame, one_in: int = OVERCONTACTED_ONE_IN
) -> DataFrame:
    """Find every account with more than ``1 / one_in`` of all calls and visits, and none below half that share."""
    contacts = contact_log.filter(
        is_call_or_visit() & F.col("application_id").isNotNull()
    )
    return find_frequent_keys(contacts, "application_id", one_in).toDF(
        "application_id", "estimated_contacts", "all_contacts"
    )


@job
def approx_accounts_reached(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct accounts called or visited."""
    return estimate_reach(read_contacts(spark, input_dir))


@job
def approx_overcontacted_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the heavy-hitter accounts whose share of all calls and visits skews the intensity metrics."""
    return find_overcontacted(read_contacts(spark, input_dir))
