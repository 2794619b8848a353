"""Backfill zone counts for past report dates."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldreach.cycle import FIRST_REPORT_DATE, REPORT_DATE, days_between
from fieldreach.jobs import job
from fieldreach.operators.keyed import sum_per_key
from fieldreach.plans.accounts.table import is_open, read_held_accounts
from fieldreach.plans.contacts.log import (
    is_call,
    is_call_or_visit,
    is_visit,
    read_contacts,
    filter_valid_times,
)
from fieldreach.plans.reports.lines import COVERAGES
from fieldreach.storage.publish import write_partitioned, replacing
from fieldreach.storage.scratch import checkpoint, resolve_output_dir


def zone_history(
    accounts: DataFrame, contacts: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Return one row per zone and report date, with the previous day's contact counts and cumulative coverage.

    Coverage is a running sum of first contacts, so the log is read once regardless of the date range.
    """
    deltas = checkpoint(_compute_daily_deltas(accounts, contacts, last_date))
    # Build a date spine for each zone, so days without contacts are reported too.
    date_spine = deltas.select("zone_name").distinct()
    date_spine = date_spine.withColumn(
        "report_date", F.explode(F.sequence(F.lit(first_date), F.lit(last_date)))
    )
    daily_counts = sum_per_key(
        deltas.unionByName(date_spine, allowMissingColumns=True),
        ["report_date", "zone_name"],
    )

    zone_window = Window.partitionBy("zone_name")
    running_totals = {
        name: F.sum(name).over(zone_window.orderBy("report_date")) for name in COVERAGES
    }
    return (
        daily_counts.fillna(0)
        .withColumns(
            {"accounts": F.sum("accounts").over(zone_window), **running_totals}
        )
        .filter(F.col("report_date") >= first_date)
    )


def _compute_daily_deltas(
    accounts: DataFrame, contacts: DataFrame, last_date: date
) -> DataFrame:
    """Count contacts and newly covered accounts per zone and ``report_date`` (the day after the contact).

    Accounts without contacts are counted under a null date.
    """
    daily_contacts = (
        filter_valid_times(contacts.filter(is_call_or_visit()), "contact_day")
        .filter(F.col("contact_day") < last_date)
        .groupBy(
            F.col("application_id").alias("application_no"),
            F.date_add("contact_day", 1).alias("report_date"),
        )
        .agg(
            F.count_if(is_call()).alias("calls"), F.count_if(is_visit()).alias("visits")
        )
    )

    def is_first_day(condition: Column) -> Column:
        first_day = F.min(F.when(condition, F.col("report_date"))).over(
            Window.partitionBy("application_no")
        )
        return F.col("report_date") == first_day

    return (
        accounts.filter(F.col("zone_name").isNotNull())
        .join(daily_contacts, "application_no", "left")
        .withColumns(
            {
                "call_coverage": is_first_day(F.col("calls") > 0),
                "visit_coverage": is_first_day(F.col("visits") > 0),
                "total_coverage": is_first_day(F.lit(True)),
            }
        )
        .groupBy("zone_name", "report_date")
        .agg(
            F.count_if(F.col("report_date").isNull() | F.col("total_coverage")).alias(
                "accounts"
            ),
            F.sum("calls").alias("total_ftd_calls"),
            F.sum("visits").alias("ftd_visits"),
            *(F.count_if(name).alias(name) for name in COVERAGES),
        )
    )


@job
def zone_backfill(
    spark: SparkSession,
    input_dir: str,
    first_date: date = FIRST_REPORT_DATE,
    last_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Recompute the zone counts of currently open accounts for a range of past report dates.

    Results are written to ``zone_history``, partitioned by date. Partitions outside the range are unchanged.
    """
    partitions = [f"report_date={day}" for day in days_between(first_date, last_date)]
    accounts = read_held_accounts(spark, input_dir).filter(is_open())
    history = zone_history(
        accounts, read_contacts(spark, input_dir), first_date, last_date
    )
    path = f"{resolve_output_dir(spark, output_dir)}/zone_history"
    with replacing(spark, path, partitions) as staging_dir:
        write_partitioned(history, staging_dir, "report_date")
    stored = spark.read.schema(history.schema).parquet(path)
    return stored.filter(F.col("report_date").between(first_date, last_date)).select(
        *history.columns
    )
