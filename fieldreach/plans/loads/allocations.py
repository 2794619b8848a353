"""Load the manually maintained allocation sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.jobs import job
from fieldreach.sources.schemas import ALLOCATIONS
from fieldreach.sources.tables import read_table
from fieldreach.storage.publish import publish_table
from fieldreach.storage.scratch import resolve_output_dir


def deduplicate_allocations(allocations: DataFrame) -> DataFrame:
    """Keep each account's first row, with the number of duplicates dropped and whether any conflict with it."""
    row = F.struct(*allocations.drop("application_no").columns)
    assignment = F.struct("officer_emp_id", "allocation_logic", "allocation_status")
    return (
        allocations.filter(F.col("application_no").isNotNull())
        .groupBy("application_no")
        .agg(
            F.min_by(row, "row_no").alias("first"),
            (F.count("*") - 1).alias("rows_dropped"),
            # The min and max differ exactly when some row's assignment differs from the first row's.
            (F.min(assignment) != F.max(assignment)).alias("conflicting"),
        )
        .select("application_no", "first.*", "rows_dropped", "conflicting")
    )


@job
def load_allocations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the sheet's first row per account as ``allocations``, with conflicting entries flagged."""
    deduplicated = deduplicate_allocations(read_table(spark, input_dir, ALLOCATIONS))
    return publish_table(
        deduplicated, resolve_output_dir(spark, output_dir), "allocations"
    )
