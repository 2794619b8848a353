"""Payment status history per account, as a type 2 slowly changing dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldreach.cycle import REPORT_DATE
from fieldreach.jobs import job
from fieldreach.plans.accounts.status import base_status
from fieldreach.plans.loads.account_updates import get_payment_updates
from fieldreach.sources.schemas import ACCOUNT_UPDATES, LOAN_ACCOUNTS
from fieldreach.sources.tables import read_table


def build_status_history(
    base: DataFrame, updates: DataFrame, base_date: date
) -> DataFrame:
    """Return one row per account and interval of unchanged status; ``valid_to`` is null for the current interval.

    If an account has several records on one day, the last one delivered is used. The window therefore processes
    one row per account and day, however often the account is updated.
    """
    records = base.select(
        "application_no", F.lit(base_date).alias("export_day"), "paid_emi_count"
    ).unionByName(get_payment_updates(updates), allowMissingColumns=True)
    # Wrap row_no in a struct so that the base's null sorts below any update instead of being ignored.
    daily_status = records.groupBy(
        "application_no", F.col("export_day").alias("valid_from")
    ).agg(F.max_by(base_status(), F.struct("row_no")).alias("status"))
    account_window = Window.partitionBy("application_no").orderBy("valid_from")
    return (
        daily_status.withColumn(
            "unchanged",
            F.lag("status").over(account_window).eqNullSafe(F.col("status")),
        )
        .filter(~F.col("unchanged"))
        .select(
            "application_no",
            "valid_from",
            F.lead("valid_from").over(account_window).alias("valid_to"),
            "status",
        )
    )


@job
def payment_status_history(
    spark: SparkSession, input_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Build each account's paid and unpaid date ranges from the account base and subsequent exports."""
    base = read_table(spark, input_dir, LOAN_ACCOUNTS)
    return build_status_history(
        base, read_table(spark, input_dir, ACCOUNT_UPDATES), report_date
    )
