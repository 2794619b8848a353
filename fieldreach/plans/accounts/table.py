"""The account table: one row per loan with all the columns that the reports read.

Every other input is reduced to one row per account before it is joined. This avoids join fan-out and
key skew, and lets all joins share one partitioning by account number.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach import labels
from fieldreach.cycle import REPORT_DATE
from fieldreach.jobs import job
from fieldreach.plans.accounts.activity import with_activity
from fieldreach.plans.accounts.allocation import with_officer, with_officer_and_manager
from fieldreach.plans.accounts.risk import with_risk
from fieldreach.plans.accounts.status import read_accounts
from fieldreach.plans.contacts.log import read_contacts
from fieldreach.sources.schemas import ALLOCATIONS, RISK_SCRUB, STAFF_ROSTER
from fieldreach.sources.tables import validate_table, read_table
from fieldreach.storage.publish import publish_table
from fieldreach.storage.scratch import resolve_output_dir

# The account table's columns, in their published order.
COLUMNS = (
    "application_no",
    "nbfc",
    "customer_name",
    "opening_bucket",
    "officer_name",
    "officer_mobile",
    "officer_emp_id",
    "opening_pos",
    "status",
    "city",
    "state_name",
    "zone_name",
    "cluster_name",
    "risk_segment_1",
    "risk_segment_2",
    "allocation_logic",
    "allocation_status",
    "field_allocation",
    "call_coverage",
    "visit_coverage",
    "total_coverage",
    "disposition",
    "call_intensity",
    "visit_intensity",
    "total_intensity",
    "manager_name",
    "ptp_date",
    "ptp_type",
    "dialer_coverage",
    "dialer_contact",
    "dialer_intensity",
    "click_to_ftd_calls",
    "total_ftd_calls",
    "ftd_visits",
)


def is_unpaid() -> Column:
    """Whether the final status is Unpaid, after applying overrides from the delinquency base."""
    return F.col("status") == labels.UNPAID


def is_in_field() -> Column:
    """Whether the account is allocated to an officer or manager, rather than to an agency or not at all."""
    return F.col("field_allocation") == labels.YES


def is_open() -> Column:
    """Whether the account is in scope for the reports: unpaid and allocated to field staff."""
    return is_unpaid() & is_in_field()


def read_held_accounts(
    spark: SparkSession, input_dir: str, *extra_columns: str
) -> DataFrame:
    """Read all accounts with their status and officer, enough to evaluate ``is_open`` without the contact log."""
    return with_officer(
        read_accounts(spark, input_dir, *extra_columns),
        read_table(spark, input_dir, ALLOCATIONS),
    )


def read_managed_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the same accounts as ``read_held_accounts``, enriched with each officer's roster details."""
    return with_officer_and_manager(
        read_accounts(spark, input_dir),
        read_table(spark, input_dir, ALLOCATIONS),
        read_table(spark, input_dir, STAFF_ROSTER),
    )


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read an account table stored by ``account_table`` or the daily run. Metrics are as of that run's report date."""
    validate_table(spark, path, COLUMNS, may_be_empty=False)
    return spark.read.parquet(path).select(*COLUMNS)


def read_open_accounts(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    stored_table: str | None = None,
) -> DataFrame:
    """Read open accounts with their activity from ``stored_table``, or compute them without risk scrub and roster."""
    if stored_table:
        return read_stored_table(spark, stored_table).filter(is_open())
    accounts = read_held_accounts(spark, input_dir).filter(is_open())
    return with_activity(accounts, read_contacts(spark, input_dir), report_date)


def build_account_table(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    stored_table: str | None = None,
) -> DataFrame:
    """Read ``stored_table`` if given, else build the table lazily. Fail fast on a missing input or required column."""
    if stored_table:
        return read_stored_table(spark, stored_table)
    accounts = with_risk(
        read_managed_accounts(spark, input_dir),
        read_table(spark, input_dir, RISK_SCRUB),
    )
    return with_activity(accounts, read_contacts(spark, input_dir), report_date).select(
        *COLUMNS
    )


@job
def account_table(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the account table and publish it as ``account_table``, overwriting any previous output."""
    table = build_account_table(spark, input_dir, report_date)
    return publish_table(table, resolve_output_dir(spark, output_dir), "account_table")


@job
def open_field_accounts(
    spark: SparkSession, input_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the account table filtered to unpaid accounts allocated to field staff."""
    return build_account_table(spark, input_dir, report_date).filter(is_open())
