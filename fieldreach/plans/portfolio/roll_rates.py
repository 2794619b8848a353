"""Roll rates: account transitions between days-past-due buckets since the start of the cycle."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldreach.functions.numbers import finite_sum
from fieldreach.jobs import job
from fieldreach.plans.loads.account_updates import get_accepted_updates
from fieldreach.sources.schemas import ACCOUNT_UPDATES, LOAN_ACCOUNTS
from fieldreach.sources.tables import read_table


def compute_roll_rates(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Aggregate account counts and opening principal by opening bucket and latest exported bucket.

    ``roll_rate`` is each transition's share of the updated accounts in its opening bucket. Accounts with an unknown
    opening or current bucket are excluded, because their transition cannot be determined.
    """
    latest_buckets = (
        get_accepted_updates(updates)
        .filter(F.col("dpd_bucket").isNotNull())
        .groupBy("application_no")
        .agg(
            F.max_by("dpd_bucket", F.struct("export_day", "row_no")).alias(
                "current_bucket"
            )
        )
    )
    opening = F.col("opening_bucket")
    current = F.col("current_bucket")
    movement = (
        F.when(current > opening, "rolled_forward")
        .when(current < opening, "rolled_back")
        .otherwise("stable")
    )
    return (
        accounts.filter(F.col("dpd_bucket").isNotNull())
        .join(latest_buckets, "application_no")
        .groupBy(F.col("dpd_bucket").alias("opening_bucket"), current)
        .agg(
            F.count("*").alias("accounts"),
            finite_sum(F.col("opening_pos")).alias("principal"),
        )
        .withColumn(
            "roll_rate",
            F.col("accounts") / F.sum("accounts").over(Window.partitionBy(opening)),
        )
        .withColumn("movement", movement)
    )


@job
def bucket_roll_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the share of accounts in each opening bucket that rolled forward, stayed stable or rolled back."""
    return compute_roll_rates(
        read_table(spark, input_dir, LOAN_ACCOUNTS),
        read_table(spark, input_dir, ACCOUNT_UPDATES),
    )
