"""Distribution of open accounts by latest disposition.

Window functions run on aggregated data, with one row per disposition in each window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldreach.functions.numbers import divide_half_even, half_even, percent
from fieldreach.jobs import job
from fieldreach.operators.frames import append_null_row
from fieldreach.plans.accounts.table import read_open_accounts

# The zones that have a column in the disposition report.
ZONES = ("East", "North 1", "North 2", "South", "West 1", "West 2")
TOTAL = "Total"
BASIS_POINTS = 10_000


def share_column(zone: str) -> str:
    """Return the name of a zone's percentage column, e.g. ``north_1_pct`` for ``North 1``."""
    return f"{zone.lower().replace(' ', '_')}_pct"


def disposition_by_zone(
    open_accounts: DataFrame, zones: Sequence[str] = ZONES, bucket: int = 0
) -> DataFrame:
    """Return each disposition's percentage of accounts per zone and overall, followed by a total row.

    Accounts with a null zone count towards the overall share, but dispositions found only on them are omitted.
    """
    overall_column = share_column(TOTAL)
    counts = (
        open_accounts.filter(F.col("opening_bucket") == bucket)
        .groupBy("disposition")
        .agg(
            *(
                F.count_if(F.col("zone_name") == zone).alias(share_column(zone))
                for zone in zones
            ),
            F.count("*").alias(overall_column),
            F.count("zone_name").alias("with_zone"),
        )
    )
    # An account's disposition is never null, so the appended null row can serve as the total row.
    is_total = F.col("disposition").isNull()

    def percent_of_total(name: str) -> Column:
        column_total = F.sum(name).over(Window.partitionBy())
        numerator = F.when(is_total, column_total).otherwise(F.col(name))
        return F.coalesce(half_even(percent(numerator, column_total), 2), F.lit(0.0))

    shares = {name: percent_of_total(name) for name in map(share_column, zones)}
    shares[overall_column] = F.when(is_total, 100.0).otherwise(
        percent_of_total(overall_column)
    )
    line_no = (
        F.row_number()
        .over(Window.orderBy(F.asc_nulls_last("disposition")))
        .cast("long")
    )
    return (
        append_null_row(counts)
        .withColumns(shares)
        .filter(is_total | (F.col("with_zone") > 0))
        .withColumn("line_no", line_no)
        .select(
            "line_no",
            F.coalesce("disposition", F.lit(TOTAL)).alias("disposition"),
            *shares,
        )
    )


def compute_balanced_shares(open_accounts: DataFrame) -> DataFrame:
    """Compute each disposition's share of its bucket and zone in basis points.

    The rounding residual is added to the largest share in each group.
    """
    keys = ["opening_bucket", "zone_name"]
    group_window = Window.partitionBy(*keys)
    counts = (
        open_accounts.dropna(subset=keys)
        .groupBy(*keys, "disposition")
        .agg(F.count("*").alias("accounts"))
    )
    rounded_bp = divide_half_even(
        F.col("accounts") * BASIS_POINTS, F.sum("accounts").over(group_window)
    )
    is_largest = (
        F.row_number().over(group_window.orderBy(F.desc("accounts"), "disposition"))
        == 1
    )
    adjustment = F.when(
        is_largest, BASIS_POINTS - F.sum("nearest").over(group_window)
    ).otherwise(0)
    return (
        counts.withColumn("nearest", rounded_bp)
        .withColumn("adjustment_bp", adjustment)
        .withColumn("share_bp", F.col("nearest") + F.col("adjustment_bp"))
        .select(*keys, "disposition", "accounts", "share_bp", "adjustment_bp")
    )


@job
def report_disposition(
    spark: SparkSession, input_dir: str, stored_table: str | None = None
) -> DataFrame:
    """Report the distribution of latest dispositions for open bucket-0 accounts, per zone and overall."""
    return disposition_by_zone(
        read_open_accounts(spark, input_dir, stored_table=stored_table)
    )


@job
def disposition_shares_balanced(
    spark: SparkSession, input_dir: str, stored_table: str | None = None
) -> DataFrame:
    """Report the distribution of latest dispositions per bucket and zone, with shares summing to exactly 100%."""
    return compute_balanced_shares(
        read_open_accounts(spark, input_dir, stored_table=stored_table)
    )
