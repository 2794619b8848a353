"""Account payment status for the current cycle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach import labels
from fieldreach.jobs import job
from fieldreach.sources.schemas import DELINQUENCY_BASE, LOAN_ACCOUNTS
from fieldreach.sources.tables import read_table


def base_status() -> Column:
    """Return Unpaid if ``paid_emi_count`` is 0 and Paid otherwise, so a null count never triggers collections."""
    return F.when(F.col("paid_emi_count") == 0, labels.UNPAID).otherwise(labels.PAID)


def caught_up_accounts(delinquency: DataFrame) -> DataFrame:
    """Return the accounts with at least one delinquency base row showing no pending instalments."""
    caught_up = (
        delinquency.filter(F.col("pending_emi_count") == 0)
        .select("application_no")
        .distinct()
    )
    return caught_up.withColumn("caught_up", F.lit(True))


def final_status() -> Column:
    """Return the base status, overridden to Paid for accounts flagged by ``caught_up_accounts``."""
    # The condition is never null, so a downstream filter on status can be pushed down to the account base scan.
    is_unpaid = F.col("paid_emi_count").eqNullSafe(0) & F.col("caught_up").isNull()
    return F.when(is_unpaid, labels.UNPAID).otherwise(labels.PAID)


def with_status(accounts: DataFrame, delinquency: DataFrame) -> DataFrame:
    """Add the final ``status``."""
    flagged = accounts.join(caught_up_accounts(delinquency), "application_no", "left")
    return flagged.withColumn("status", final_status()).drop("caught_up")


def read_accounts(spark: SparkSession, input_dir: str, *extra_cols: str) -> DataFrame:
    """Read the account base, add ``status``, and rename ``dpd_bucket`` to its report name ``opening_bucket``."""
    base = read_table(spark, input_dir, LOAN_ACCOUNTS, *extra_cols).withColumnRenamed(
        "dpd_bucket", "opening_bucket"
    )
    return with_status(base, read_table(spark, input_dir, DELINQUENCY_BASE))


@job
def payment_status_update(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each account's payment status before and after the delinquency base override."""
    return read_accounts(spark, input_dir).select(
        "application_no",
        base_status().alias("base_status"),
        "status",
        (F.col("status") != base_status()).alias("overridden"),
    )
