"""Contact log helpers: date and time parsing, contact type predicates and latest-record selection."""

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach import labels
from fieldreach.functions.dates import parse_day, parse_second_of_day, utc_timestamp
from fieldreach.jobs import job
from fieldreach.operators.frames import prevent_filter_pushdown
from fieldreach.sources.schemas import CONTACT_LOG
from fieldreach.sources.tables import read_table

# The placeholder date that the dialer writes when no promise to pay was made.
NO_PROMISE_SENTINEL_DATE = date(1970, 1, 1)


@cache
def _parse_time_columns() -> dict[str, Column]:
    return {
        "contact_day": parse_day(F.col("contact_date")),
        "contact_second": parse_second_of_day(F.col("contact_time")),
        "ptp_day": parse_day(F.col("ptp_date")),
    }


def with_parsed_times(contact_log: DataFrame) -> DataFrame:
    """Add ``contact_day``, ``contact_second``, ``contact_ts`` and ``ptp_day``, null where parsing fails."""
    contact_ts = utc_timestamp(F.col("contact_day"), F.col("contact_second"))
    return contact_log.withColumns(_parse_time_columns()).withColumn(
        "contact_ts", contact_ts
    )


def read_contacts(
    spark: SparkSession, input_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the contact log with parsed dates and times. Column pruning skips parsing any that a query does not use."""
    return with_parsed_times(read_table(spark, input_dir, CONTACT_LOG, *extra_columns))


def filter_valid_times(contacts: DataFrame, *time_columns: str) -> DataFrame:
    """Keep the contacts for which all the given ``with_parsed_times`` columns parsed successfully."""
    return prevent_filter_pushdown(contacts, *time_columns).dropna(subset=time_columns)


def is_call() -> Column:
    """Whether the contact is a dialer or manual call."""
    return F.col("feedback_type") == labels.CALL


def is_visit() -> Column:
    """Whether the contact is a visit."""
    return F.col("feedback_type") == labels.VISIT


def is_call_or_visit() -> Column:
    """Whether the contact counts towards coverage; text messages and mistyped channels do not."""
    return F.col("feedback_type").isin(labels.CALL, labels.VISIT)


def is_connected() -> Column:
    """Whether the dialer attempt connected."""
    return F.col("disposition") == labels.CONNECTED


def is_from_dialer() -> Column:
    """Whether the dialer set the disposition. Never null, so its negation keeps rows with a null disposition."""
    return F.coalesce(
        F.col("disposition").isin(labels.CONNECTED, labels.MISSED), F.lit(False)
    )


def newest(*columns: str, where: Column | None = None) -> Column:
    """Aggregate to a struct with the day, time and given columns of the latest contact matching ``where``.

    Contacts are ranked by latest day, then latest time, then lowest contact_id; an unparseable day or time
    ranks below any valid one. Arrival order is ignored.
    """
    contact = F.struct(
        "contact_day",
        "contact_second",
        F.bitwise_not("contact_id").alias("tie_break"),
        *columns
    )
    return F.max(contact if where is None else F.when(where, contact))


@job
def lenient_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse every log row's mixed-format dates and times, returning null for invalid values."""
    return read_contacts(spark, input_dir).select(
        "contact_id", "contact_day", "contact_second", "contact_ts", "ptp_day"
    )
