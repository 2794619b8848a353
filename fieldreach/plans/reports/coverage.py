"""Reports on contact coverage and intensity by location, bucket and staff."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.cycle import REPORT_DATE
from fieldreach.functions.numbers import half_even
from fieldreach.jobs import job
from fieldreach.plans.accounts.activity import with_activity
from fieldreach.plans.accounts.status import read_accounts
from fieldreach.plans.accounts.table import (
    is_open,
    is_unpaid,
    read_managed_accounts,
    read_open_accounts,
    read_stored_table,
)
from fieldreach.plans.contacts.log import read_contacts
from fieldreach.plans.reports.lines import (
    GroupOrder,
    ReportLayout,
    build_coverage_report,
)

BUCKET_ZONE = ReportLayout(
    ("opening_bucket", "zone_name"),
    day_calls=None,
    rounding=F.ceil,
    total_rounding=F.floor,
    whole_subtotals=True,
)
ZONE = ReportLayout(("zone_name",))
ZONE_BUCKET = ReportLayout(
    ("zone_name", "opening_bucket"), group_order=GroupOrder.SHORTEST_FIRST
)
STATE_BUCKET = ReportLayout(
    ("state_name", "opening_bucket"), group_order=GroupOrder.LONGEST_FIRST
)
POOL_X = ReportLayout(("zone_name",), day_calls="click_to_ftd_calls")
POOL_30 = ReportLayout(
    ("zone_name",), day_calls="click_to_ftd_calls", total_rounding=half_even
)
CALL_INTENSITY = ReportLayout(("called", "zone_name"), day_calls=None)
VISIT_INTENSITY = ReportLayout(("visited", "zone_name"), day_calls=None)
OFFICER = ReportLayout(
    ("officer_name",),
    day_calls="click_to_ftd_calls",
    rounding=half_even,
    total_rounding=half_even,
    long=True,
)
MANAGER = ReportLayout(("manager_name", "officer_name"), long=True)

# Maximum number of contacts (inclusive) for an account to count as low intensity.
LOW_INTENSITY = 1


def with_low_intensity_keys(accounts: DataFrame) -> DataFrame:
    """Add the ``called`` and ``visited`` grouping keys.

    Each is 0 or 1 for at most one contact, and otherwise null, which excludes the account from the report.
    """
    return accounts.withColumns(
        {
            "called": F.when(
                F.col("call_intensity") <= LOW_INTENSITY, F.col("call_coverage")
            ),
            "visited": F.when(
                F.col("visit_intensity") <= LOW_INTENSITY, F.col("visit_coverage")
            ),
        }
    )


@job
def report_zone(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    stored_table: str | None = None,
) -> DataFrame:
    """Report the core measures for open accounts by zone: previous-day activity, coverage and intensity."""
    return build_coverage_report(
        read_open_accounts(spark, input_dir, report_date, stored_table), ZONE
    )


@job
def report_bucket_zone(
    spark: SparkSession, input_dir: str, stored_table: str | None = None
) -> DataFrame:
    """Report open account coverage by bucket and zone in whole percent, rounded up (down for the grand total)."""
    return build_coverage_report(
        read_open_accounts(spark, input_dir, stored_table=stored_table), BUCKET_ZONE
    )


@job
def report_zone_bucket(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    stored_table: str | None = None,
) -> DataFrame:
    """Report the core measures by zone and bucket, with a subtotal per zone."""
    return build_coverage_report(
        read_open_accounts(spark, input_dir, report_date, stored_table), ZONE_BUCKET
    )


@job
def report_state_bucket(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    stored_table: str | None = None,
) -> DataFrame:
    """Report the core measures by state and bucket, with a subtotal per state."""
    return build_coverage_report(
        read_open_accounts(spark, input_dir, report_date, stored_table), STATE_BUCKET
    )


@job
def report_call_intensity(
    spark: SparkSession, input_dir: str, stored_table: str | None = None
) -> DataFrame:
    """Report open accounts with at most one call, by zone."""
    accounts = read_open_accounts(spark, input_dir, stored_table=stored_table)
    return build_coverage_report(with_low_intensity_keys(accounts), CALL_INTENSITY)


@job
def report_visit_intensity(
    spark: SparkSession, input_dir: str, stored_table: str | None = None
) -> DataFrame:
    """Report open accounts with at most one visit, by zone."""
    accounts = read_open_accounts(spark, input_dir, stored_table=stored_table)
    return build_coverage_report(with_low_intensity_keys(accounts), VISIT_INTENSITY)


@job
def report_officer(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    stored_table: str | None = None,
) -> DataFrame:
    """Report the core measures by officer name. Officers with the same name are aggregated into one row."""
    return build_coverage_report(
        read_open_accounts(spark, input_dir, report_date, stored_table), OFFICER
    )


@job
def report_manager(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    stored_table: str | None = None,
) -> DataFrame:
    """Report the core measures by manager and officer, with a subtotal per manager."""
    if stored_table:
        return build_coverage_report(
            read_stored_table(spark, stored_table).filter(is_open()), MANAGER
        )
    accounts = read_managed_accounts(spark, input_dir).filter(is_open())
    return build_coverage_report(
        with_activity(accounts, read_contacts(spark, input_dir), report_date), MANAGER
    )


def _read_stress_pool(
    spark: SparkSession,
    input_dir: str,
    report_date: date,
    stored_table: str | None,
    bucket: int,
) -> DataFrame:
    in_pool = is_unpaid() & (F.col("opening_bucket") == bucket)
    if stored_table:
        return read_stored_table(spark, stored_table).filter(in_pool)
    return with_activity(
        read_accounts(spark, input_dir).filter(in_pool),
        read_contacts(spark, input_dir),
        report_date,
    )


@job
def report_pool_x(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    stored_table: str | None = None,
) -> DataFrame:
    """Report contact activity by zone for stress pool X: all unpaid bucket-0 accounts, regardless of allocation."""
    return build_coverage_report(
        _read_stress_pool(spark, input_dir, report_date, stored_table, bucket=0), POOL_X
    )


@job
def report_pool_30(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    stored_table: str | None = None,
) -> DataFrame:
    """Report contact activity by zone for stress pool 30: all unpaid bucket-30 accounts, regardless of allocation."""
    return build_coverage_report(
        _read_stress_pool(spark, input_dir, report_date, stored_table, bucket=30),
        POOL_30,
    )
