"""Repair a contact log whose dates and times were reformatted by a spreadsheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.functions.dates import (
    normalize_date_string,
    parse_day,
    normalize_time_string,
)
from fieldreach.functions.text import is_blank
from fieldreach.jobs import job
from fieldreach.sources.schemas import CONTACT_LOG
from fieldreach.sources.tables import validate_table
from fieldreach.storage.publish import replacing
from fieldreach.storage.scratch import materialize, resolve_output_dir

_DATE_COLUMNS = ("contact_date", "ptp_date")
_DATE_TIME_COLUMNS = (*_DATE_COLUMNS, "contact_time")


def repair_dates(contact_log: DataFrame) -> DataFrame:
    """Format parseable dates as ``2025-02-04`` and times as ``09:30:00``, leaving all other values unchanged.

    ``unreadable`` lists the row's date and time columns that are neither parseable nor blank. Each value is parsed
    independently, and the repair is idempotent.
    """
    padded = contact_log.withColumn(
        "padded",
        F.struct(
            *(normalize_date_string(F.col(name)).alias(name) for name in _DATE_COLUMNS)
        ),
    )
    iso_dates = (
        parse_day(F.col("padded")[name]).cast("string").alias(name)
        for name in _DATE_COLUMNS
    )
    parsed = padded.withColumn(
        "plain",
        F.struct(
            *iso_dates,
            normalize_time_string(F.col("contact_time")).alias("contact_time"),
        ),
    )

    normalized = F.col("plain")
    unparseable = F.array(
        *(
            F.when(normalized[name].isNull() & ~is_blank(F.col(name)), name)
            for name in _DATE_TIME_COLUMNS
        )
    )
    repaired = {name: F.coalesce(normalized[name], name) for name in _DATE_TIME_COLUMNS}
    return parsed.withColumns(
        {**repaired, "unreadable": F.array_compact(unparseable)}
    ).drop("padded", "plain")


@job
def repair_log_dates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the contact log with dates and times that the daily run can parse, and count the unparseable values.

    All log columns are preserved. The count for each repaired column is written to a sibling ``unreadable_cells`` table.
    """
    source_path = f"{input_dir}/{CONTACT_LOG.file_name}"
    validate_table(spark, source_path, CONTACT_LOG.core, may_be_empty=False)
    repaired = repair_dates(spark.read.parquet(source_path)).drop("unreadable")
    target_dir = resolve_output_dir(spark, output_dir)
    with replacing(
        spark, target_dir, [CONTACT_LOG.file_name, "unreadable_cells"]
    ) as staging_dir:
        staged_log = repair_dates(
            materialize(repaired, f"{staging_dir}/{CONTACT_LOG.file_name}")
        )
        counts = staged_log.agg(
            *(
                F.count_if(F.array_contains("unreadable", name)).alias(name)
                for name in _DATE_TIME_COLUMNS
            )
        )
        counts.unpivot(
            [], list(_DATE_TIME_COLUMNS), "column_name", "unreadable_cells"
        ).write.parquet(f"{staging_dir}/unreadable_cells")
    return (
        repair_dates(
            spark.read.schema(repaired.schema).parquet(
                f"{target_dir}/{CONTACT_LOG.file_name}"
            )
        )
        .withColumn("unreadable_cells", F.size("unreadable"))
        .select(
            "contact_id", "contact_date", "contact_time", "ptp_date", "unreadable_cells"
        )
    )
