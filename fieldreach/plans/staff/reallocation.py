"""Reallocate open accounts without an active officer to the least loaded officers in their cluster.

Greedy assignment fills officers up to a common target load (water-filling). That target can be computed from the
loads alone, so all slots up to it are generated at once and a cluster's n-th account is joined to its n-th lowest
slot. This needs no iteration, and no cluster has to fit in a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldreach.jobs import job
from fieldreach.operators.keyed import left_join_lookup
from fieldreach.operators.ordering import number_rows_per_key
from fieldreach.plans.accounts.allocation import with_officer
from fieldreach.plans.accounts.status import read_accounts
from fieldreach.plans.accounts.table import is_open
from fieldreach.sources.schemas import ALLOCATIONS, STAFF_ROSTER
from fieldreach.sources.tables import read_table, require_distinct_output_dir
from fieldreach.storage.publish import replacing
from fieldreach.storage.scratch import checkpoint, materialize, resolve_output_dir

_OFFICER_COLUMNS = ("officer_emp_id", "officer_name", "officer_mobile")
# Generate each officer's slots in chunks of this size to bound the array length per row.
_PLACES_AT_ONCE = 10_000


def plan_reallocations(open_accounts: DataFrame, roster: DataFrame) -> DataFrame:
    """Return accounts without an active officer, with the assigned officer (struct ``new``) and their ``new_load``.

    An officer's home cluster is the one where they have the most open accounts. Accounts are assigned in
    ``application_no`` order, each to the currently least loaded officer based in its cluster. Ties are broken by
    cluster name and officer ID, respectively. ``new`` is null if no officer is based in the cluster.
    """
    staff = roster.select(
        F.col("employee_id").alias("officer_emp_id"), F.lit(True).alias("serving")
    ).distinct()
    accounts = checkpoint(left_join_lookup(open_accounts, staff, "officer_emp_id"))
    unassigned = accounts.filter(F.col("serving").isNull()).drop("serving")
    unassigned_counts = unassigned.groupBy("cluster_name").agg(
        F.count("*").alias("waiting")
    )
    slots = _generate_capacity_slots(
        checkpoint(_build_officer_profiles(accounts.filter("serving"))),
        unassigned_counts,
    )

    ranked_accounts = number_rows_per_key(
        unassigned, "cluster_name", ["application_no"], "turn"
    )
    ranked_slots = number_rows_per_key(
        slots, "cluster_name", ["new_load", "new"], "turn"
    )
    return ranked_accounts.join(ranked_slots, ["cluster_name", "turn"], "left").drop(
        "turn"
    )


def _build_officer_profiles(assigned_accounts: DataFrame) -> DataFrame:
    """Return each officer's ``load``, home cluster, and a ``new`` struct of their ID and most used name and mobile."""
    num_accounts = F.col("count")
    by_details = assigned_accounts.groupBy(*_OFFICER_COLUMNS, "cluster_name").count()
    sortable_details = F.struct(
        F.col("officer_name").isNull(),
        -num_accounts,
        F.struct(*_OFFICER_COLUMNS).alias("new"),
    )
    by_cluster = by_details.groupBy("officer_emp_id", "cluster_name").agg(
        F.sum(num_accounts).alias("count"), F.min(sortable_details).alias("cells")
    )
    home_cluster = F.min(
        F.when(
            F.col("cluster_name").isNotNull(), F.struct(-num_accounts, "cluster_name")
        )
    )["cluster_name"]
    return by_cluster.groupBy("officer_emp_id").agg(
        F.min("cells")["new"].alias("new"),
        F.sum(num_accounts).alias("load"),
        home_cluster.alias("cluster_name"),
    )


def _generate_capacity_slots(
    officers: DataFrame, unassigned_counts: DataFrame
) -> DataFrame:
    """Generate a row per officer and ``new_load``, up to the lowest target load that fits all unassigned accounts."""
    load_window = Window.partitionBy("cluster_name").orderBy("load")

    def weighted_running_sum(value: Column) -> Column:
        return F.sum(value * F.col("count")).over(load_window)

    # Target load if only the officers at or below this load received accounts.
    candidate_load = F.ceil(
        (F.col("waiting") + weighted_running_sum(F.col("load")))
        / weighted_running_sum(F.lit(1))
    )
    load_counts = (
        officers.groupBy("cluster_name", "load")
        .count()
        .join(unassigned_counts, "cluster_name")
    )
    target_loads = (
        load_counts.withColumn("level", candidate_load)
        .groupBy("cluster_name")
        .agg(F.min("level").alias("level"))
    )

    slot_chunk = F.sequence(
        "first", F.least(F.col("first") + _PLACES_AT_ONCE - 1, F.col("level"))
    )
    return (
        left_join_lookup(officers, target_loads, "cluster_name")
        .filter(F.col("load") < F.col("level"))
        .withColumn(
            "first",
            F.explode(F.sequence(F.col("load") + 1, "level", F.lit(_PLACES_AT_ONCE))),
        )
        .select("cluster_name", "new", F.explode(slot_chunk).alias("new_load"))
    )


def apply_reallocations(sheet: DataFrame, reallocations: DataFrame) -> DataFrame:
    """Return the full allocation sheet, with the officer updated in each reallocated account's effective row."""
    new_officer = F.col("new")
    updates = {
        name: F.when(new_officer.isNull(), F.col(name)).otherwise(new_officer[name])
        for name in _OFFICER_COLUMNS
    }
    return (
        sheet.join(reallocations.select("row_no", "new"), "row_no", "left")
        .withColumns(updates)
        .select(*sheet.columns)
    )


@job
def account_reallocation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reallocate open accounts without an active officer and write the updated allocation sheet.

    The sheet is written in input table format alongside the ``moves`` table. The source sheet is never modified.
    """
    sheet = read_table(spark, input_dir, ALLOCATIONS)
    accounts_with_officer = with_officer(
        read_accounts(spark, input_dir), sheet.withColumn("first_row", F.col("row_no"))
    )
    open_accounts = accounts_with_officer.filter(is_open()).select(
        "application_no",
        "cluster_name",
        *_OFFICER_COLUMNS,
        F.col("first_row").alias("row_no"),
    )
    target_dir = resolve_output_dir(spark, output_dir)
    require_distinct_output_dir(spark, input_dir, target_dir)
    planned = plan_reallocations(
        open_accounts, read_table(spark, input_dir, STAFF_ROSTER)
    )
    with replacing(spark, target_dir, ["moves", ALLOCATIONS.file_name]) as staging_dir:
        reallocations = materialize(planned, f"{staging_dir}/moves")
        apply_reallocations(sheet, reallocations).write.parquet(
            f"{staging_dir}/{ALLOCATIONS.file_name}"
        )
    return (
        spark.read.schema(planned.schema)
        .parquet(f"{target_dir}/moves")
        .select(
            "application_no",
            "cluster_name",
            "officer_emp_id",
            "new.officer_emp_id",
            "new_load",
        )
        .toDF(
            "application_no",
            "cluster_name",
            "old_officer_emp_id",
            "new_officer_emp_id",
            "new_load",
        )
    )
