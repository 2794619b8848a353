"""Coverage and principal broken down by risk, promise to pay (PTP), outcome and geography.

Unlike in the book's reports, null keys form their own groups and values are not rounded.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach import labels
from fieldreach.cycle import REPORT_DATE
from fieldreach.functions.numbers import finite_or_null, finite_sum
from fieldreach.jobs import job
from fieldreach.operators.frames import append_null_row
from fieldreach.plans.accounts.activity import with_activity
from fieldreach.plans.accounts.risk import with_risk
from fieldreach.plans.accounts.table import (
    is_in_field,
    is_unpaid,
    read_held_accounts,
    read_open_accounts,
)
from fieldreach.plans.contacts.log import read_contacts
from fieldreach.plans.reports.lines import COVERAGES
from fieldreach.sources.schemas import RISK_SCRUB
from fieldreach.sources.tables import read_table

QUANTILES = (50, 90, 99)
# The maximum relative rank error of percentile_approx is 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def coverage_by_risk(accounts: DataFrame) -> DataFrame:
    """Aggregate coverage and the principal of uncovered accounts by risk tier, sub-segment and bucket."""
    principal = F.col("opening_pos")
    return accounts.groupBy("risk_segment_1", "risk_segment_2", "opening_bucket").agg(
        F.count("*").alias("accounts"),
        *(F.sum(name).alias(name) for name in COVERAGES),
        F.avg("total_intensity").alias("mean_intensity"),
        finite_sum(principal).alias("principal"),
        finite_sum(principal, where=F.col("total_coverage") == 0).alias(
            "uncovered_principal"
        ),
    )


def promises_by_cluster(accounts: DataFrame, report_date: date) -> DataFrame:
    """Count accounts of each PTP type by zone and cluster, with the principal and mean age of broken PTPs."""
    ptp_type = F.col("ptp_type")
    is_broken = ptp_type == labels.BROKEN_PTP
    return accounts.groupBy("zone_name", "cluster_name").agg(
        F.count("*").alias("accounts"),
        F.count_if(ptp_type == labels.FUTURE_PTP).alias("future_ptp"),
        F.count_if(ptp_type == labels.TODAYS_PTP).alias("today_ptp"),
        F.count_if(is_broken).alias("broken_ptp"),
        F.count_if(ptp_type == labels.NO_PTP).alias("no_ptp"),
        finite_sum(F.col("opening_pos"), where=is_broken).alias("broken_principal"),
        F.avg(F.when(is_broken, F.datediff(F.lit(report_date), "ptp_date"))).alias(
            "mean_days_broken"
        ),
    )


def resolution_by_band(accounts: DataFrame) -> DataFrame:
    """Compute the share of paid accounts by bucket and by call and visit intensity band (0, 1 or 2+)."""

    def to_band(intensity_column: str) -> Column:
        return F.when(F.col(intensity_column) >= 2, "2+").otherwise(
            F.col(intensity_column).cast("string")
        )

    principal = F.col("opening_pos")
    is_paid = ~is_unpaid()
    return accounts.groupBy(
        "opening_bucket",
        to_band("call_intensity").alias("call_band"),
        to_band("visit_intensity").alias("visit_band"),
    ).agg(
        F.count("*").alias("accounts"),
        F.count_if(is_paid).alias("paid_accounts"),
        (F.count_if(is_paid) / F.count("*")).alias("resolution_rate"),
        finite_sum(principal).alias("principal"),
        finite_sum(principal, where=is_paid).alias("paid_principal"),
    )


def roll_up_geography(accounts: DataFrame) -> DataFrame:
    """Roll up coverage by city, state, zone and overall. ``rollup_level`` distinguishes totals from null keys."""
    geo_columns = ("zone_name", "state_name", "city")
    # Pre-aggregate by officer, because a rollup replicates its input once per level.
    officer_totals = accounts.groupBy(*geo_columns, "officer_emp_id").agg(
        F.count("*").alias("accounts"),
        F.sum("total_coverage").alias("covered"),
        F.sum("total_intensity").alias("contacts"),
        finite_sum(F.col("opening_pos")).alias("principal"),
    )
    level = F.lit(["city", "state", "zone", "all"])[F.bit_count(F.grouping_id())]
    return (
        append_null_row(officer_totals)
        .rollup(*geo_columns)
        .agg(
            level.alias("rollup_level"),
            *(F.sum(name).alias(name) for name in ("accounts", "covered", "principal")),
            F.count_distinct("officer_emp_id").alias("officers"),
            (F.sum("contacts") / F.sum("accounts")).alias("mean_intensity"),
        )
        .filter(F.col("accounts").isNotNull() | (F.col("rollup_level") == "all"))
        .fillna(0, ["accounts", "covered", "principal"])
        .select(
            "rollup_level",
            *geo_columns,
            "accounts",
            "covered",
            "officers",
            "mean_intensity",
            "principal",
        )
    )


def estimate_quantiles(accounts: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of intensity and principal per zone, using mergeable sketches."""
    values = (
        accounts.select(
            "zone_name", F.col("total_intensity").cast("double"), "opening_pos"
        )
        .unpivot("zone_name", None, "measure_name", "value")
        .filter(
            F.col("zone_name").isNotNull() & finite_or_null(F.col("value")).isNotNull()
        )
    )
    approx_quantiles = F.percentile_approx(
        "value", [quantile / 100 for quantile in QUANTILES], _QUANTILE_ACCURACY
    )
    estimates = F.map_from_arrays(F.lit(list(QUANTILES)), approx_quantiles)
    return (
        values.groupBy("zone_name", "measure_name")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", F.explode("estimates").alias("quantile_pct", "estimate"))
        .select("zone_name", "measure_name", "quantile_pct", "value_count", "estimate")
    )


@job
def risk_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report coverage and uncovered principal of open accounts by risk segment."""
    risk_scrub = read_table(spark, input_dir, RISK_SCRUB)
    return coverage_by_risk(with_risk(read_open_accounts(spark, input_dir), risk_scrub))


@job
def ptp_summary(
    spark: SparkSession, input_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Summarize future, due and broken PTPs of open accounts by zone and cluster."""
    return promises_by_cluster(
        read_open_accounts(spark, input_dir, report_date), report_date
    )


@job
def resolution_by_intensity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the resolution rate of field accounts by bucket and by call and visit intensity."""
    field_accounts = read_held_accounts(spark, input_dir).filter(is_in_field())
    return resolution_by_band(
        with_activity(field_accounts, read_contacts(spark, input_dir), REPORT_DATE)
    )


@job
def geography_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up coverage of open accounts from city to portfolio level, with account-weighted means."""
    return roll_up_geography(read_open_accounts(spark, input_dir))


@job
def approx_portfolio_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report approximate quantiles of intensity and principal by zone, since outliers distort the means."""
    return estimate_quantiles(read_open_accounts(spark, input_dir))
