"""Allocation of accounts to officers and managers, and the field allocation flag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach import labels
from fieldreach.jobs import job
from fieldreach.operators.keyed import first_per_key, left_join_lookup
from fieldreach.sources.schemas import ALLOCATIONS, LOAN_ACCOUNTS, STAFF_ROSTER
from fieldreach.sources.tables import read_table

# Values of allocation_logic that mean the account is allocated to an officer.
OFFICER_LOGIC = ("Field ", "Bucket Allocation", labels.OFFICER_ALLOCATION)
# Values of allocation_status that mean the account is allocated to field staff.
FIELD_STATUSES = (labels.OFFICER_ALLOCATION, labels.MANAGERS_ALLOCATION)


def with_officer(accounts: DataFrame, allocations: DataFrame) -> DataFrame:
    """Add the normalised columns of the account's first allocation row, and ``field_allocation``."""
    is_officer_allocation = F.col("allocation_logic").isin(*OFFICER_LOGIC)
    officer_label = F.when(is_officer_allocation, labels.OFFICER_ALLOCATION)
    # Most reports need only this flag. Unlike a string, a boolean can be aggregated without a sort.
    flagged = allocations.withColumn(
        "in_field",
        is_officer_allocation | F.col("allocation_status").isin(*FIELD_STATUSES),
    )
    return (
        accounts.join(
            first_per_key(flagged, "application_no"), "application_no", "left"
        )
        .withColumns(
            {
                "allocation_logic": F.coalesce(
                    officer_label, "allocation_logic", F.lit(labels.DASH)
                ),
                "allocation_status": F.coalesce(officer_label, "allocation_status"),
                "field_allocation": F.when(F.col("in_field"), labels.YES).otherwise(
                    labels.NO
                ),
            }
        )
        .drop("in_field")
    )


def with_officer_and_manager(
    accounts: DataFrame, allocations: DataFrame, roster: DataFrame
) -> DataFrame:
    """Apply ``with_officer``, add ``manager_name``, and relabel accounts allocated directly to a manager."""
    staff = first_per_key(roster, "employee_id").select(
        F.col("employee_id").alias("officer_emp_id"),
        F.col("reports_to").alias("manager_name"),
        F.col("job_role").contains("Manager").alias("is_manager"),
    )
    # Join the roster to the narrow allocations table first, so the wide account rows are shuffled by account only.
    enriched = with_officer(
        accounts, left_join_lookup(allocations, staff, "officer_emp_id")
    )
    status = F.col("allocation_status")
    is_manager_allocation = F.col("is_manager") & (status == labels.OFFICER_ALLOCATION)
    return enriched.withColumn(
        "allocation_status",
        F.when(is_manager_allocation, labels.MANAGERS_ALLOCATION).otherwise(status),
    ).drop("is_manager")


@job
def officer_allocation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each account's officer and manager, and whether it is allocated to field staff."""
    return with_officer_and_manager(
        read_table(spark, input_dir, LOAN_ACCOUNTS),
        read_table(spark, input_dir, ALLOCATIONS),
        read_table(spark, input_dir, STAFF_ROSTER),
    ).select(
        "application_no",
        "officer_name",
        "officer_mobile",
        "officer_emp_id",
        "cluster_name",
        "manager_name",
        "allocation_logic",
        "allocation_status",
        "field_allocation",
    )
