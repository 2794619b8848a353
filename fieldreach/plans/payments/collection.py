"""Daily collections job: total the cycle's payments by account, zone and bucket, and reconcile account statuses."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.concurrency import run_concurrently
from fieldreach.cycle import CYCLE_START, REPORT_DATE, format_month_label
from fieldreach.functions.numbers import finite_sum
from fieldreach.jobs import job
from fieldreach.plans.accounts.activity import with_activity
from fieldreach.plans.accounts.status import read_accounts
from fieldreach.plans.accounts.table import is_unpaid
from fieldreach.plans.contacts.log import read_contacts
from fieldreach.plans.payments.ledger import read_payments
from fieldreach.storage.publish import replacing
from fieldreach.storage.scratch import materialize, resolve_output_dir

_ACCOUNT_COLUMNS = (
    "application_no",
    "zone_name",
    "opening_bucket",
    "opening_pos",
    "status",
    "total_coverage",
)


def _has_paid() -> Column:
    return F.col("payments") > 0


def add_payment_totals(
    accounts: DataFrame, payments: DataFrame, report_date: date
) -> DataFrame:
    """Add each account's payment count, total collected, and amount collected on the day before the report date."""
    totals = payments.groupBy("application_no").agg(
        F.count("*").alias("payments"),
        F.sum("amount").alias("collected"),
        finite_sum(
            F.col("amount"), where=F.col("paid_on") == report_date - timedelta(days=1)
        ).alias("ftd_collected"),
    )
    return accounts.join(totals, "application_no", "left").fillna(0, totals.columns[1:])


def build_collection_report(account_totals: DataFrame) -> DataFrame:
    """Aggregate accounts, principal and collections by zone and bucket. Null keys form their own groups."""
    return account_totals.groupBy("zone_name", "opening_bucket").agg(
        F.count("*").alias("accounts"),
        F.count_if(_has_paid()).alias("paying_accounts"),
        finite_sum(F.col("opening_pos")).alias("principal"),
        F.sum("collected").alias("collected"),
        F.sum("ftd_collected").alias("ftd_collected"),
        finite_sum(F.col("collected"), where=F.col("total_coverage") == 0).alias(
            "uncovered_collected"
        ),
        F.count_if(is_unpaid() & _has_paid()).alias("unpaid_with_payment"),
        F.count_if(~is_unpaid() & ~_has_paid()).alias("paid_without_payment"),
    )


@job
def daily_collection_run(
    spark: SparkSession,
    input_dir: str,
    cycle_start: date = CYCLE_START,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Join the cycle's payments to accounts and publish collections by zone and bucket.

    The month's folder also holds per-account totals, accounts whose status conflicts with the ledger, the cycle's
    payments, and payments with no matching account. A rerun overwrites only that folder.
    """
    accounts = with_activity(
        read_accounts(spark, input_dir), read_contacts(spark, input_dir), report_date
    )
    cycle_payments = read_payments(spark, input_dir, report_date, since=cycle_start)
    folder = resolve_output_dir(spark, output_dir)
    name = f"Collections {format_month_label(report_date)}"
    with replacing(spark, folder, [name]) as staging_dir:
        path = f"{staging_dir}/{name}"
        payments = materialize(cycle_payments, f"{path}/payments")
        account_totals = add_payment_totals(
            accounts.select(*_ACCOUNT_COLUMNS), payments, report_date
        )
        account_totals = materialize(account_totals, f"{path}/accounts")
        tables = {
            "report": build_collection_report(account_totals),
            "contradicted_accounts": account_totals.filter(is_unpaid() == _has_paid()),
            "unmatched_payments": payments.join(
                account_totals, "application_no", "anti"
            ),
        }
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, f"{path}/{table}")
                for table, df in tables.items()
            ],
        )
    return spark.read.schema(tables["report"].schema).parquet(f"{folder}/{name}/report")
