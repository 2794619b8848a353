"""Pre-aggregated contact counts that can be queried for any report date.

A row with a null ``contact_day`` holds an account's cycle totals. Other rows hold daily counts, which are reported as
previous-day counts on the following day. The table is partitioned by day, so a report date reads only two partitions.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldreach.operators.keyed import sum_per_key
from fieldreach.plans.contacts.profile import (
    CYCLE_COUNTS,
    PREVIOUS_DAY_COUNTS,
    cycle_counts,
    day_counts,
)
from fieldreach.sources.schemas import to_ddl
from fieldreach.storage.running_table import IncrementalTable

CYCLE = "cycle"

_KEY_COLUMNS = {"application_id": "string", "contact_day": "date"}


def select_count_inputs(contacts: DataFrame) -> DataFrame:
    """Select the rows and columns that ``count_by_day`` needs."""
    return contacts.filter(F.col("application_id").isNotNull()).select(
        *_KEY_COLUMNS, "feedback_type", "disposition"
    )


def count_by_day(contacts: DataFrame) -> DataFrame:
    """Return one row of cycle totals per account, plus one row for each day it was called or visited.

    Contacts are aggregated by day first, so the window sees only one row per day even for the busiest account. The
    cycle row is exploded from the account's first daily row, so it is produced after the last shuffle.
    """
    day_window = Window.partitionBy("application_id").orderBy("contact_day")
    cycle_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_cycle = F.col("is_cycle")
    return (
        contacts.groupBy(*_KEY_COLUMNS)
        .agg(*cycle_counts(), *day_counts(F.lit(True)))
        .withColumns({name: F.sum(name).over(cycle_window) for name in CYCLE_COUNTS})
        .withColumn("is_first", F.row_number().over(day_window) == 1)
        .withColumn(
            "is_cycle",
            F.explode(
                F.when(F.col("is_first"), F.lit([True, False])).otherwise(
                    F.lit([False])
                )
            ),
        )
        .filter(
            is_cycle
            | (
                F.col("contact_day").isNotNull()
                & (F.greatest(*PREVIOUS_DAY_COUNTS) > 0)
            )
        )
        .withColumn("contact_day", F.when(~is_cycle, F.col("contact_day")))
        .withColumns(
            {name: F.when(is_cycle, F.col(name)).otherwise(0) for name in CYCLE_COUNTS}
        )
        .withColumns(
            {
                name: F.when(is_cycle, 0).otherwise(F.col(name))
                for name in PREVIOUS_DAY_COUNTS
            }
        )
        .drop("is_first", "is_cycle")
    )


def open_counts_table(spark: SparkSession, path: str) -> IncrementalTable:
    """Open an incremental table that sums the output of ``count_by_day``."""
    schema = to_ddl(
        _KEY_COLUMNS | dict.fromkeys(CYCLE_COUNTS + PREVIOUS_DAY_COUNTS, "bigint")
    )
    partition_expr = F.coalesce(F.col("contact_day").cast("string"), F.lit(CYCLE))
    return IncrementalTable(
        spark,
        path,
        schema,
        lambda df: sum_per_key(df, list(_KEY_COLUMNS)),
        partition_expr,
    )


def read_counts_as_of(table: IncrementalTable, report_date: date) -> DataFrame:
    """Return one row per account, with its cycle totals and its counts for the day before the report date."""
    counts = table.read([CYCLE, str(report_date - timedelta(days=1))])
    return sum_per_key(counts.drop("contact_day"), ["application_id"])
