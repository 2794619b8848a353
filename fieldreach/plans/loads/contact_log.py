"""Load the raw contact log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.cycle import REPORT_DATE
from fieldreach.functions.text import is_blank
from fieldreach.jobs import job
from fieldreach.operators.frames import prevent_filter_pushdown
from fieldreach.plans.contacts.log import is_call_or_visit, with_parsed_times
from fieldreach.plans.loads.screening import ACCEPTED, publish_validated
from fieldreach.sources.schemas import CONTACT_LOG
from fieldreach.sources.tables import read_table
from fieldreach.storage.scratch import resolve_output_dir


def validate_contacts(contact_log: DataFrame, report_date: date) -> DataFrame:
    """Add the parsed time columns and ``outcome``, the row's first validation error, if any.

    An unparseable contact time or promise date does not fail validation.
    """
    return prevent_filter_pushdown(
        with_parsed_times(contact_log), "contact_day"
    ).withColumn(
        "outcome",
        F.when(is_blank(F.col("application_id")), "no_account")
        .when(F.col("contact_day").isNull(), "bad_date")
        .when(F.col("contact_day") > report_date, "future_date")
        .when(is_call_or_visit(), ACCEPTED)
        .otherwise("other_channel"),
    )


@job
def load_contact_log(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write valid log rows typed and partitioned by day, quarantine the rest, and return counts of the written rows."""
    contact_log = read_table(spark, input_dir, CONTACT_LOG, *CONTACT_LOG.extra)
    validated = validate_contacts(contact_log, report_date)
    accepted, quarantined = publish_validated(
        typed=validated.drop("contact_date", "contact_time", "ptp_date"),
        raw=validated.select(*contact_log.columns, "contact_day", "outcome"),
        folder=resolve_output_dir(spark, output_dir),
        name="contact_log",
        partition_by=["contact_day"],
    )
    return (
        accepted.unionByName(quarantined, allowMissingColumns=True)
        .groupBy("outcome", "contact_day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("contact_id").alias("contacts"),
            F.count_distinct("application_id").alias("accounts"),
        )
    )
