"""Reconcile each report's grand total against the number of open accounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.functions.numbers import finite_sum
from fieldreach.jobs import job
from fieldreach.plans.accounts.table import is_open, read_managed_accounts
from fieldreach.plans.reports import coverage
from fieldreach.plans.reports.lines import ReportLayout, has_non_null_keys

# Reports that are expected to cover every open account.
FULL_REPORTS = {
    "report_zone": coverage.ZONE,
    "report_bucket_zone": coverage.BUCKET_ZONE,
    "report_zone_bucket": coverage.ZONE_BUCKET,
    "report_state_bucket": coverage.STATE_BUCKET,
    "report_officer": coverage.OFFICER,
    "report_manager": coverage.MANAGER,
}


def _reconciliation_counts(report_name: str, layout: ReportLayout) -> Column:
    is_listed = has_non_null_keys(layout.keys)
    return F.struct(
        F.lit(report_name).alias("report"),
        F.count("*").alias("open_accounts"),
        F.count_if(is_listed).alias("listed_accounts"),
        F.count_if(~is_listed).alias("unlisted_accounts"),
        finite_sum(F.col("opening_pos"), where=~is_listed).alias("unlisted_principal"),
    )


def reconcile_reports(open_accounts: DataFrame) -> DataFrame:
    """Count the accounts included in each report's grand total and those excluded by a null grouping key."""
    report_counts = F.array(
        *(_reconciliation_counts(name, layout) for name, layout in FULL_REPORTS.items())
    )
    return open_accounts.agg(report_counts.alias("balances")).select(
        F.inline("balances")
    )


@job
def report_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Total the open accounts and principal each report excludes due to a null location, bucket, officer or manager."""
    return reconcile_reports(read_managed_accounts(spark, input_dir).filter(is_open()))
